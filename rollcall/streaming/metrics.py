"""Reconciliation metrics kept current while feed records stream in.

Every metric is a running total that a micro-batch changes by an amount it
can compute from its own records:

- agreeing pairs grow by the batch's per (key, value) counts times the fixed
  right roster's counts for the same (key, value);
- NULL-key records grow by the batch's NULL-key records;
- shared and left-only keys grow by the keys seen for the first time, found
  by Spark's streaming de-duplication, whose state store holds the keys
  already seen;
- keys with an agreeing pair grow by the keys whose first agreeing record
  arrives, found the same way.

So a micro-batch costs its own size plus lookups, not a pass over all records
so far.  Totals are written per micro-batch; a replayed batch reads the
totals of the batch before it and rewrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators import compare
from rollcall.sources.snapshot import path_exists, snapshot
from rollcall.streaming.common import dealt, epoch_path, start

TOTALS_SCHEMA = (
    "n_both bigint, n_left_only bigint, same_attribute_rows bigint, left_null_key_rows bigint, "
    "n_same_keys bigint, right_keys bigint, right_null_key_rows bigint, epoch bigint"
)
# Into how many parts the records of one key fall before its repeats meet.
PARTS_OF_A_KEY = 64
_RUNNING = ("n_both", "n_left_only", "same_attribute_rows", "left_null_key_rows", "n_same_keys")


def metrics_stream(
    feed: DataFrame,
    registry: DataFrame,
    metrics_path: str,
    checkpoint: str,
    right_counts_path: str,
    attribute: str = "job",
    key: str = "emd5",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping the metrics row current for a stream of feed records.

    The fixed right roster is reduced once to per (key, value) counts and
    saved at ``right_counts_path``.  After every micro-batch the running
    totals, from which the metrics row follows, are written under
    ``metrics_path``; read the row with ``latest_metrics``.
    """
    spark = feed.sparkSession
    right = snapshot(spark, lambda: compare.value_counts(registry, key, attribute), right_counts_path)
    keyed = right.where(F.col("emd5").isNotNull())
    right_pairs = dealt(keyed.where(F.col("value").isNotNull()).select("emd5", "value", F.col("rows").alias("n")), "emd5", "value")
    right_keys = dealt(keyed.select("emd5").distinct(), "emd5").withColumn("held", F.lit(True))

    part = F.pmod(F.xxhash64(*feed.columns), F.lit(PARTS_OF_A_KEY)).alias("part")
    rows = feed.select(F.col(key).alias("emd5"), F.col(attribute).alias("value"), part)
    # Each record with an agreeing one on the right, and how many it has there.
    agreeing = rows.join(right_pairs, ["emd5", "value"])
    one, no_key = F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("string").alias("emd5")
    events = (
        rows.where(F.col("emd5").isNull()).select(F.lit("null").alias("kind"), no_key, one)
        .unionByName(agreeing.select(F.lit("pair").alias("kind"), no_key, "n"))
        .unionByName(_first_seen(rows.where(F.col("emd5").isNotNull())).select(F.lit("key").alias("kind"), "emd5", one))
        .unionByName(_first_seen(agreeing).select(F.lit("same").alias("kind"), no_key, one))
    )

    no_key_rows = right.where(F.col("emd5").isNull()).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    fixed = {"right_keys": right_keys.count(), "right_null_key_rows": no_key_rows}

    written: dict[int, dict] = {}

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # One pass over the batch: it is summed first, to a row for each first-seen key
        # and one for each other kind, and then the keys are looked up on the right.
        t = batch.groupBy("kind", "emd5").agg(F.sum("n").alias("n")).join(right_keys, "emd5", "left")
        total = lambda of: F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0))
        kind, held = F.col("kind"), F.col("held").isNotNull()
        delta = t.agg(
            total(kind == "pair").alias("pairs"),
            total((kind == "key") & held).alias("both"),
            total((kind == "key") & ~held).alias("left_only"),
            total(kind == "null").alias("nulls"),
            total(kind == "same").alias("same_keys"),
        ).first()
        earlier = [e for e in written if e < epoch_id]
        prev = written[max(earlier)] if earlier else _previous(spark, metrics_path, epoch_id)
        totals = {
            "n_both": prev["n_both"] + delta["both"],
            "n_left_only": prev["n_left_only"] + delta["left_only"],
            "same_attribute_rows": prev["same_attribute_rows"] + delta["pairs"],
            "left_null_key_rows": prev["left_null_key_rows"] + delta["nulls"],
            "n_same_keys": prev["n_same_keys"] + delta["same_keys"],
            **fixed,
        }
        schema = TOTALS_SCHEMA.rsplit(", ", 1)[0]
        out = spark.createDataFrame([tuple(totals[c.split()[0]] for c in schema.split(", "))], schema)
        out.write.mode("overwrite").parquet(epoch_path(metrics_path, epoch_id))
        # Kept for the next batch of this run; a restarted run reads the written totals.
        written[epoch_id] = totals

    return start(events, handle, checkpoint, trigger=trigger)


def _first_seen(rows: DataFrame) -> DataFrame:
    """Each ``emd5`` of a stream once, when it first comes.

    Repeats go first within the ``part`` of a key that a record falls into, so a
    key with many records is spread over the state's partitions.
    """
    return rows.select("emd5", "part").dropDuplicates(["emd5", "part"]).select("emd5").dropDuplicates(["emd5"])


def _previous(spark: SparkSession, metrics_path: str, epoch_id: int) -> dict:
    zero = {c: 0 for c in _RUNNING}
    if not path_exists(spark, metrics_path):
        return zero
    before = spark.read.schema(TOTALS_SCHEMA).parquet(metrics_path).where(F.col("epoch") < epoch_id)
    row = before.orderBy(F.desc("epoch")).limit(1).collect()
    return row[0].asDict() if row else zero


def _pct(n_both, agreeing):
    return (F.try_divide(n_both - agreeing, n_both) * F.lit(100.0)).cast("double")


def latest_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The metrics row after the newest micro-batch (no row before the first one)."""
    if not path_exists(spark, metrics_path):
        return spark.createDataFrame([], TOTALS_SCHEMA).select(*_metric_columns())
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(metrics_path)
    return rows.orderBy(F.desc("epoch")).limit(1).select(*_metric_columns())


def _metric_columns() -> list:
    return [
        "n_both",
        "n_left_only",
        (F.col("right_keys") - F.col("n_both")).alias("n_right_only"),
        "same_attribute_rows",
        (F.col("left_null_key_rows") + F.col("right_null_key_rows")).alias("null_key_rows"),
        _pct(F.col("n_both"), F.col("same_attribute_rows")).alias("pct_different"),
        _pct(F.col("n_both"), F.col("n_same_keys")).alias("pct_different_keys"),
    ]
