"""The per-key profile table maintained incrementally from a feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators import profiles
from rollcall.sources.snapshot import persisted, snapshot
from rollcall.sources.stored_table import StoredTable, newest_by
from rollcall.streaming.common import start

COUNTS_SCHEMA = "emd5 string, entry string, rows bigint"
PROFILE_SCHEMA = "emd5 string, left_json string, right_json string"

_newest = newest_by("emd5")


def profile_stream(
    feed: DataFrame,
    registry: DataFrame,
    profile_path: str,
    counts_path: str,
    checkpoint: str,
    right_counts_path: str,
    multiplicity: str = "pairs",
    trigger: dict | None = None,
    compact_every: int = 0,
) -> StreamingQuery:
    """Start upserting the profile rows of shared keys that receive feed records.

    Each micro-batch adds its per (key, entry) counts to ``counts_path``; the
    keys it touched are then re-profiled from all their counts so far and the
    fixed right roster's counts (saved once at ``right_counts_path``), and
    written as those keys' newest profile version under ``profile_path``.  Both
    tables are compacted after every ``compact_every`` micro-batches (0: never), so
    that a micro-batch doesn't read ever more increments.
    """
    spark = feed.sparkSession
    right = snapshot(spark, lambda: profiles.entry_counts(registry), right_counts_path)
    none = F.lit(0).cast("bigint")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        counts = StoredTable(spark, counts_path, COUNTS_SCHEMA)
        with persisted(profiles.entry_counts(batch)) as (delta,):
            counts.add(delta, epoch_id)
            # The registry's entries of the touched keys, which also say which of those keys are shared.
            touched = right.join(delta.select("emd5").distinct(), "emd5", "left_semi")
            with persisted(touched.select("emd5", "entry", none.alias("m"), F.col("rows").alias("n"))) as (r,):
                left = counts.read().join(r.select("emd5"), "emd5", "left_semi").select("emd5", "entry", F.col("rows").alias("m"), none.alias("n"))
                lists = profiles.lists_of_shared(left.unionByName(r).groupBy("emd5", "entry").agg(F.sum("m").alias("m"), F.sum("n").alias("n")))
                StoredTable(spark, profile_path, PROFILE_SCHEMA).add(profiles.profile_from_lists(lists, multiplicity), epoch_id)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            compact_profiles(spark, profile_path, counts_path)

    return start(feed, handle, checkpoint, trigger=trigger)


def compact_profiles(spark: SparkSession, profile_path: str, counts_path: str) -> list[str]:
    """Compact the profile table and the counts behind it, between micro-batches.

    Returns folders of earlier runs that nothing reads any more.
    """
    total = lambda rows: rows.groupBy("emd5", "entry").agg(F.sum("rows").alias("rows"))
    unused = StoredTable(spark, profile_path, PROFILE_SCHEMA).compact(_newest)
    return unused + StoredTable(spark, counts_path, COUNTS_SCHEMA).compact(total)


def current_profile(spark: SparkSession, profile_path: str) -> DataFrame:
    """The profile table as upserted so far: each key's newest version, none if that has no texts."""
    return _newest(StoredTable(spark, profile_path, PROFILE_SCHEMA).read()).where("left_json is not null")
