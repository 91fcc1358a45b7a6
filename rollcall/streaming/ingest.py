"""Continuous ingestion of the feed's responses, upserting each URL's records.

Two checkpointed queries read the same stream of fetches:

- the quarantine: every bad fetch with its reason, written by Spark's
  exactly-once Parquet file sink;
- the roster: each micro-batch appends the records of its good fetches as new
  versions of their URLs.  A page without records leaves one row without a
  record, so that it replaces an older page too.

Readers see each URL's newest version (latest time, then larger fetch id)
through ``current_roster``; a late fetch stamped earlier than a URL's current one
changes nothing.  A micro-batch costs its own size: no state is kept, and no
earlier version is read back.  ``compact_roster`` removes superseded versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.schema import FEED_FIELDS, LEFT_PREFIX
from rollcall.sources import feed_pages as fp
from rollcall.sources.snapshot import path_exists
from rollcall.sources.stored_table import StoredTable
from rollcall.streaming.common import start

VERSION_SCHEMA = (
    "url string, fetched_at timestamp, fetch_id bigint, position int, "
    + ", ".join(f"{LEFT_PREFIX}{f} string" for f in FEED_FIELDS)
)
QUARANTINE_SCHEMA = "fetch_id bigint, url string, status int, fetched_at timestamp, reason string"


def _newest_versions(versions: DataFrame) -> DataFrame:
    """The rows of each URL's newest good fetch; one that was delivered in two micro-batches is taken once."""
    newest = versions.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id", "epoch")).alias("__m"))
    chosen = newest.select(F.col("__m.fetch_id").alias("fetch_id"), F.col("__m.epoch").alias("epoch"))
    return versions.join(chosen, ["fetch_id", "epoch"], "left_semi")


def current_roster(spark: SparkSession, roster_path: str) -> DataFrame:
    """The roster as upserted so far: the records of each URL's newest good fetch."""
    versions = StoredTable(spark, roster_path, VERSION_SCHEMA).read()
    return _newest_versions(versions).where("position is not null").select(*(LEFT_PREFIX + f for f in FEED_FIELDS))


def compact_roster(spark: SparkSession, roster_path: str) -> list[str]:
    """Compact the roster table between micro-batches, leaving each URL's newest version.

    Returns folders of earlier runs that nothing reads any more.
    """
    return StoredTable(spark, roster_path, VERSION_SCHEMA).compact(_newest_versions)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every bad fetch seen so far, with its reason."""
    if path_exists(spark, quarantine_path):
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    return spark.createDataFrame([], QUARANTINE_SCHEMA)


def ingest_stream(
    pages: DataFrame,
    roster_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 0,
) -> list[StreamingQuery]:
    """Start ingesting a stream of fetches (``fetch_id, url, fetched_at, status, body``).

    Returns the two running queries, the quarantine's and the roster's, each
    with its own checkpoint under ``checkpoint``.  The roster is compacted after
    every ``compact_every`` micro-batches (0: never).
    """
    parsed = fp.parse_fetches(pages.select("fetch_id", "url", "status", "fetched_at", "body"))
    writer = fp.bad_of(parsed).writeStream.format("parquet").option("path", quarantine_path)
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
    if trigger:
        writer = writer.trigger(**trigger)
    quarantine = writer.start()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        record = F.posexplode_outer("rows").alias("position", "record")
        rows = batch.select("url", "fetched_at", "fetch_id", record)
        fields = [fp.field("record", f).alias(LEFT_PREFIX + f) for f in FEED_FIELDS]
        table = StoredTable(batch.sparkSession, roster_path, VERSION_SCHEMA)
        table.add(rows.select("url", "fetched_at", "fetch_id", F.col("position").cast("int"), *fields), epoch_id)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            compact_roster(batch.sparkSession, roster_path)

    good = fp.good_of(parsed).select("url", "fetched_at", "fetch_id", "rows")
    roster = start(good, handle, f"{checkpoint.rstrip('/')}/roster", output_mode="append", trigger=trigger)
    return [quarantine, roster]
