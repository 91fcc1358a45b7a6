"""Data-quality reports on the two rosters' keys.

Exact key matching misses people whose key differs only in case or
surrounding spaces, and a few keys (such as the digest of an empty mail
address) can hold a large share of a roster.  These reports size both
effects without changing how keys are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.keys import key_presence

KEY = "emd5"


def fold(c: Column) -> Column:
    """The folded form of a text: lower case, without leading and trailing spaces."""
    return F.lower(F.trim(c))


def near_miss_keys(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One-sided keys that the other roster holds in another case or spacing.

    One row per distinct non-NULL key present on one side only whose folded
    form equals the folded form of at least one key of the other side:
    ``side, emd5, folded, other_side_keys`` (distinct keys of the other side
    with that folded form).  Both inputs are first reduced to distinct keys,
    so repeated keys cost one row each.
    """
    p = key_presence(left, right, left_key, right_key).withColumn("folded", fold(F.col(KEY)))
    per_fold = p.groupBy("folded").agg(
        F.count_if(F.col("left_rows") > 0).alias("left_keys"), F.count_if(F.col("right_rows") > 0).alias("right_keys")
    )
    one_sided = p.where((F.col("left_rows") == 0) | (F.col("right_rows") == 0))
    j = one_sided.join(per_fold, "folded")
    side = F.when(F.col("left_rows") > 0, F.lit("left")).otherwise(F.lit("right"))
    other = F.when(F.col("left_rows") > 0, F.col("right_keys")).otherwise(F.col("left_keys"))
    out = j.select(side.alias("side"), KEY, "folded", other.cast("bigint").alias("other_side_keys"))
    return out.where(F.col("other_side_keys") > 0)


def hot_keys(left: DataFrame, right: DataFrame, n: int = 20, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """Each side's ``n`` keys with the most records: ``side, emd5, rows, share``.

    ``share`` is the key's fraction of its side's records, NULL keys included
    in the total.  Ties are broken by key.  Each side's top ``n`` is a bounded
    top-k over per-key counts, never a sort of all keys.
    """
    def top(df: DataFrame, key: str, side: str) -> DataFrame:
        counts = df.groupBy(F.col(key).alias(KEY)).agg(F.count("*").alias("rows"))
        total = df.select(F.count("*")).scalar()
        best = counts.where(F.col(KEY).isNotNull()).orderBy(F.desc("rows"), F.asc(KEY)).limit(n)
        return best.select(F.lit(side).alias("side"), KEY, "rows", (F.col("rows") / total).alias("share"))

    return top(left, left_key, "left").unionByName(top(right, right_key, "right"))


def repeated_records(df: DataFrame, ignore: tuple[str, ...] = (), key: str = KEY) -> DataFrame:
    """Groups of records equal in every column but ``ignore``, with their size.

    One row per group of two or more such records: the shared values, and
    ``records``, the group's size.  NULLs count as equal values here, as they
    do in grouping.  Repeated records inflate a key's pair counts (``m × n``),
    so they are worth knowing before a reconciliation.  The grouping is
    partially aggregated, so a large group of copies costs one row per task.
    """
    cols = [c for c in df.columns if c not in ignore]
    return df.groupBy(*cols).agg(F.count("*").alias("records")).where(F.col("records") > 1)


def folded_overlap_counts(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """The overlap counts if keys were compared in their folded form.

    Beside ``overlap_counts`` it shows how many more people two rosters would
    share if keys differing only in case or surrounding spaces matched.
    """
    from rollcall.operators.keys import overlap_counts

    lf = left.select(fold(F.col(left_key)).alias(KEY))
    rf = right.select(fold(F.col(right_key)).alias(KEY))
    return overlap_counts(lf, rf)
