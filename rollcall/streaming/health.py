"""How the feed's crawl is going, hour by hour, kept current while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.sources import feed_pages as fp
from rollcall.sources.stored_table import StoredTable, newest_by
from rollcall.streaming.common import start

COUNTS = ("n_fetches", "n_good", *(f"n_{reason}" for reason in fp.REASONS), "n_records")
HEALTH_SCHEMA = "hour timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def health_stream(pages: DataFrame, health_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start counting fetches, failures by reason and records for each hour of ``fetched_at``.

    After each micro-batch, the hours that it changed are written; read all with
    ``feed_health``.  A fetch counts in its own hour however late it comes: the state
    is one row of counts for each hour, small enough to be kept for good.
    """
    judged = fp.parse_fetches(pages.select("url", "status", "fetched_at", "body"))
    reasons = [F.count_if(F.col("reason") == reason).alias(f"n_{reason}") for reason in fp.REASONS]
    good, records = F.count_if(F.col("reason").isNull()), F.coalesce(F.sum(F.size("rows").cast("bigint")), F.lit(0))
    hourly = judged.withColumn("rows", F.coalesce("rows", F.array())).groupBy(F.window("fetched_at", "1 hour")["start"].alias("hour"))
    counts = hourly.agg(F.count("*").alias("n_fetches"), good.alias("n_good"), *reasons, records.alias("n_records"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        StoredTable(batch.sparkSession, health_path, HEALTH_SCHEMA).add(batch, epoch_id)

    return start(counts, handle, checkpoint, output_mode="update", trigger=trigger)


def feed_health(spark: SparkSession, health_path: str) -> DataFrame:
    """The counts of every hour so far."""
    return newest_by("hour")(StoredTable(spark, health_path, HEALTH_SCHEMA).read()).select("hour", *COUNTS)
