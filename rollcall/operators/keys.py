"""Key sets and key counts of two rosters.

Every function reduces each side to per-key counts first.  The union of both
sides is aggregated once on the key, with partial aggregation before the
shuffle, so a key that holds a large share of the rows collapses to one row
per map task instead of travelling as raw rows.  NULL keys match nothing and
are in no key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "emd5"


def tagged_keys(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One row per input record: the key and a flag for each side (``l``, ``r``)."""
    return left.select(F.col(left_key).alias(KEY), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.col(right_key).alias(KEY), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )


def key_presence(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """Per distinct non-NULL key: how many records each side holds (0 when absent)."""
    return (
        tagged_keys(left, right, left_key, right_key)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"))
    )


def distinct_keys(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One row per side and distinct non-NULL key, with side ``left`` or ``right``."""
    sides = left.select(F.lit("left").alias("side"), F.col(left_key).alias(KEY)).unionByName(
        right.select(F.lit("right").alias("side"), F.col(right_key).alias(KEY))
    )
    return sides.where(F.col(KEY).isNotNull()).distinct()


def keys_intersect(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys present on both sides."""
    p = key_presence(left, right, left_key, right_key)
    return p.where((F.col("left_rows") > 0) & (F.col("right_rows") > 0)).select(KEY)


def keys_left_except(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys present only on the left."""
    p = key_presence(left, right, left_key, right_key)
    return p.where(F.col("right_rows") == 0).select(KEY)


def keys_right_except(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys present only on the right."""
    p = key_presence(left, right, left_key, right_key)
    return p.where(F.col("left_rows") == 0).select(KEY)


def overlap_from_presence(presence: DataFrame) -> DataFrame:
    """The three overlap counts from a ``key_presence`` frame."""
    lp, rp = F.col("left_rows") > 0, F.col("right_rows") > 0
    return presence.agg(
        F.count_if(lp & rp).alias("n_both"),
        F.count_if(lp & ~rp).alias("n_left_only"),
        F.count_if(~lp & rp).alias("n_right_only"),
    )


def overlap_counts(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One row: distinct non-NULL keys in both rosters, only left, only right."""
    return overlap_from_presence(key_presence(left, right, left_key, right_key))


def key_totals(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One row: distinct non-NULL keys of the left, of the right, and of either."""
    p = key_presence(left, right, left_key, right_key)
    return p.agg(
        F.count_if(F.col("left_rows") > 0).alias("left_keys"),
        F.count_if(F.col("right_rows") > 0).alias("right_keys"),
        F.count("*").alias("either_keys"),
    )


def null_key_rows(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One row: records with a NULL key on each side and together.

    A global aggregate with no shuffle of rows: each task sends one partial count.
    """
    t = tagged_keys(left, right, left_key, right_key).where(F.col(KEY).isNull())
    out = t.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_null_key_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_null_key_rows"),
    )
    return out.withColumn("null_key_rows", F.col("left_null_key_rows") + F.col("right_null_key_rows"))


def approx_overlap_counts(
    left: DataFrame,
    right: DataFrame,
    left_key: str = KEY,
    right_key: str = KEY,
    lg_nom_entries: int = 16,
    slices: int = 64,
) -> DataFrame:
    """Estimated overlap counts from theta sketches built in one pass.

    Keys are dealt into ``slices`` by hash.  In each slice, each side's non-NULL
    keys feed a theta sketch; sketches of a slice merge across tasks without any
    shuffle of keys, each slice in a task of its own, and the slices' estimates
    add up.  That is as exact as sketches of ``slices * 2**lg_nom_entries``
    entries: up to so many keys are counted exactly, and beyond, a count that is
    a share ``s`` of the union has a relative standard error of about
    ``1 / sqrt(s * slices * 2**lg_nom_entries)``, with the defaults 1.6 % for a
    thousandth of the union.  Repeated keys do not change a sketch.
    """
    t = tagged_keys(left, right, left_key, right_key).where(F.col(KEY).isNotNull())
    sketches = t.groupBy(F.pmod(F.xxhash64(KEY), F.lit(slices)).alias("slice")).agg(
        F.theta_sketch_agg(F.when(F.col("l") == 1, F.col(KEY)), lg_nom_entries).alias("ls"),
        F.theta_sketch_agg(F.when(F.col("r") == 1, F.col(KEY)), lg_nom_entries).alias("rs"),
    )
    total = lambda sketch: F.coalesce(F.sum(F.theta_sketch_estimate(sketch).cast("double")), F.lit(0.0))
    return sketches.agg(
        total(F.theta_intersection("ls", "rs")).alias("n_both"),
        total(F.theta_difference("ls", "rs")).alias("n_left_only"),
        total(F.theta_difference("rs", "ls")).alias("n_right_only"),
    )
