"""Attribute agreement between two rosters, without the m x n join.

A matched pair is a (left record, right record) with the same non-NULL key.
Counting pairs that agree on an attribute does not need the pairs: with
``m`` left and ``n`` right records of one (key, value), that value adds
``m * n`` agreeing pairs.  So each function aggregates the union of both
sides by (key, value), then by key, both with partial aggregation before the
shuffle.  A key that holds a large share of the rows reaches the shuffle as a
handful of partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.schema import COMPARED_ATTRIBUTES

KEY = "emd5"


def _tagged(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_attr: str, right_attr: str) -> DataFrame:
    return left.select(
        F.col(left_key).alias(KEY), F.col(left_attr).alias("value"), F.lit(1).alias("l"), F.lit(0).alias("r")
    ).unionByName(
        right.select(F.col(right_key).alias(KEY), F.col(right_attr).alias("value"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )


def key_agreement(
    left: DataFrame,
    right: DataFrame,
    attribute: str = "job",
    left_key: str = KEY,
    right_key: str = KEY,
    left_attribute: str | None = None,
) -> DataFrame:
    """Per key (the NULL key included, as one group): records per side and agreeing pairs.

    Columns: ``emd5, left_rows, right_rows, same_pairs``.  ``same_pairs`` counts
    pairs whose values are both non-NULL and exactly equal; it is 0 for the
    NULL key, which matches nothing.
    """
    t = _tagged(left, right, left_key, right_key, left_attribute or attribute, attribute)
    per_value = t.groupBy(KEY, "value").agg(F.sum("l").alias("m"), F.sum("r").alias("n"))
    return agreement_from_counts(per_value)


def value_counts(df: DataFrame, key: str = KEY, attribute: str = "job") -> DataFrame:
    """Per (key, value) record counts of one roster, the NULL key and value included."""
    return df.groupBy(F.col(key).alias(KEY), F.col(attribute).alias("value")).agg(F.count("*").alias("rows"))


def agreement_from_counts(per_value: DataFrame) -> DataFrame:
    """``key_agreement`` from per (key, value) counts ``emd5, value, m, n`` of the two sides."""
    agree = F.when(F.col(KEY).isNotNull() & F.col("value").isNotNull(), F.col("m") * F.col("n")).otherwise(F.lit(0))
    return per_value.groupBy(KEY).agg(
        F.sum("m").alias("left_rows"),
        F.sum("n").alias("right_rows"),
        F.sum(agree).alias("same_pairs"),
    )


def _pct(n_both, agreeing) -> F.Column:
    return (F.try_divide(n_both - agreeing, n_both) * F.lit(100.0)).cast("double")


def metrics_from_agreement(agreement: DataFrame) -> DataFrame:
    """The one-row metrics report from a ``key_agreement`` frame."""
    k = F.col(KEY).isNotNull()
    lp, rp = F.col("left_rows") > 0, F.col("right_rows") > 0
    counts = agreement.agg(
        F.count_if(k & lp & rp).alias("n_both"),
        F.count_if(k & lp & ~rp).alias("n_left_only"),
        F.count_if(k & ~lp & rp).alias("n_right_only"),
        F.coalesce(F.sum(F.when(k, F.col("same_pairs"))), F.lit(0)).cast("bigint").alias("same_attribute_rows"),
        F.coalesce(F.sum(F.when(~k, F.col("left_rows") + F.col("right_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(k & (F.col("same_pairs") > 0)).alias("n_same_keys"),
    )
    return counts.select(
        "n_both",
        "n_left_only",
        "n_right_only",
        "same_attribute_rows",
        "null_key_rows",
        _pct(F.col("n_both"), F.col("same_attribute_rows")).alias("pct_different"),
        _pct(F.col("n_both"), F.col("n_same_keys")).alias("pct_different_keys"),
    )


def metrics(
    left: DataFrame,
    right: DataFrame,
    attribute: str = "job",
    left_key: str = KEY,
    right_key: str = KEY,
    left_attribute: str | None = None,
) -> DataFrame:
    """One row of reconciliation metrics.

    ``n_both``, ``n_left_only``, ``n_right_only``: distinct non-NULL keys on
    both sides, only left, only right.  ``same_attribute_rows``: matched pairs
    with equal non-NULL attribute values.  ``null_key_rows``: records that can
    never match.  ``pct_different`` is (shared keys - agreeing pairs) / shared
    keys * 100, the headline figure of earlier reports, which mixes a pair count with a key
    count and can be negative when keys repeat; ``pct_different_keys`` is the
    share of shared keys without any agreeing pair.  Both are NULL when no key
    is shared.
    """
    return metrics_from_agreement(key_agreement(left, right, attribute, left_key, right_key, left_attribute))


def same_attribute_count(left: DataFrame, right: DataFrame, attribute: str = "job", **keys) -> DataFrame:
    """One row: the number of matched pairs whose attribute values are non-NULL and equal."""
    a = key_agreement(left, right, attribute, **keys)
    return a.agg(F.coalesce(F.sum("same_pairs"), F.lit(0)).cast("bigint").alias("same_attribute_rows"))


def _shared(agreement: DataFrame) -> DataFrame:
    return agreement.where(F.col(KEY).isNotNull() & (F.col("left_rows") > 0) & (F.col("right_rows") > 0))


def same_pairs_per_key(left: DataFrame, right: DataFrame, attribute: str = "job", **keys) -> DataFrame:
    """Per shared key: the number of pairs agreeing on the attribute (0 when none)."""
    a = _shared(key_agreement(left, right, attribute, **keys))
    return a.select(KEY, F.col("same_pairs").alias(f"same_{attribute}_pairs"))


def different_attribute_keys(left: DataFrame, right: DataFrame, attribute: str = "job", **keys) -> DataFrame:
    """Shared keys where no left and right record agree on the attribute, with row counts."""
    a = _shared(key_agreement(left, right, attribute, **keys))
    return a.where(F.col("same_pairs") == 0).select(KEY, "left_rows", "right_rows")


def mismatch_percent(left: DataFrame, right: DataFrame, attribute: str = "job", **keys) -> DataFrame:
    """One row: shared keys, agreeing pairs and the headline disagreement percentage."""
    m = metrics(left, right, attribute, **keys)
    return m.select("n_both", "same_attribute_rows", "pct_different")


def mismatch_percent_keys(left: DataFrame, right: DataFrame, attribute: str = "job", **keys) -> DataFrame:
    """One row: shared keys, shared keys with an agreeing pair, and the per-key percentage."""
    a = _shared(key_agreement(left, right, attribute, **keys))
    counts = a.agg(F.count("*").alias("n_both"), F.count_if(F.col("same_pairs") > 0).alias("n_same_keys"))
    return counts.select("n_both", "n_same_keys", _pct(F.col("n_both"), F.col("n_same_keys")).alias("pct_different_keys"))


def attribute_mismatch_summary(
    left: DataFrame,
    right: DataFrame,
    attributes: Sequence[str] = COMPARED_ATTRIBUTES,
    left_key: str = KEY,
    right_key: str = KEY,
    left_prefix: str = "",
    folded: bool = False,
) -> DataFrame:
    """One row per compared attribute: agreeing pairs and keys, and both percentages.

    All attributes are compared in one pass: each record is unpivoted into one
    row per attribute before the (key, attribute, value) aggregation.  With
    ``folded``, values are compared in lower case without leading and
    trailing spaces, which separates real disagreement from formatting noise;
    keys are still compared exactly.
    """
    def unpivot(df: DataFrame, key: str, prefix: str, side_l: int, side_r: int) -> DataFrame:
        pairs = ", ".join(f"'{a}', `{prefix}{a}`" for a in attributes)
        return df.select(
            F.col(key).alias(KEY),
            F.expr(f"stack({len(attributes)}, {pairs}) AS (attribute, value)"),
            F.lit(side_l).alias("l"),
            F.lit(side_r).alias("r"),
        )

    t = unpivot(left, left_key, left_prefix, 1, 0).unionByName(unpivot(right, right_key, "", 0, 1))
    t = t.where(F.col(KEY).isNotNull())
    if folded:
        t = t.withColumn("value", F.lower(F.trim(F.col("value"))))
    per_value = t.groupBy(KEY, "attribute", "value").agg(F.sum("l").alias("m"), F.sum("r").alias("n"))
    agree = F.when(F.col("value").isNotNull(), F.col("m") * F.col("n")).otherwise(F.lit(0))
    per_key = per_value.groupBy(KEY, "attribute").agg(
        F.sum("m").alias("left_rows"), F.sum("n").alias("right_rows"), F.sum(agree).alias("same_pairs")
    )
    shared = per_key.where((F.col("left_rows") > 0) & (F.col("right_rows") > 0))
    out = shared.groupBy("attribute").agg(
        F.count("*").alias("n_both"),
        F.sum("same_pairs").cast("bigint").alias("same_rows"),
        F.count_if(F.col("same_pairs") > 0).alias("same_keys"),
    )
    # An attribute with no shared key at all still gets its row, with NULL percentages.
    names = left.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    out = names.join(out, "attribute", "left").select(
        "attribute",
        F.coalesce(F.col("n_both"), F.lit(0)).cast("bigint").alias("n_both"),
        F.coalesce(F.col("same_rows"), F.lit(0)).cast("bigint").alias("same_rows"),
        F.coalesce(F.col("same_keys"), F.lit(0)).cast("bigint").alias("same_keys"),
    )
    return out.select(
        "attribute",
        "n_both",
        "same_rows",
        "same_keys",
        _pct(F.col("n_both"), F.col("same_rows")).alias("pct_different"),
        _pct(F.col("n_both"), F.col("same_keys")).alias("pct_different_keys"),
    )


# Date layouts the feed uses for birth dates, tried in this order.
FEED_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd")


def feed_date(text: str = "birthdate") -> F.Column:
    """The feed's birth-date text as a date; NULL when no layout fits or the date is impossible."""
    return F.coalesce(*(F.try_to_date(F.col(text), fmt) for fmt in FEED_DATE_FORMATS))


def birthdate_mismatch(left: DataFrame, right: DataFrame, left_key: str = KEY, right_key: str = KEY) -> DataFrame:
    """One row: how often shared people's birth dates disagree, and unreadable feed dates.

    The feed's text is read as a date first, so ``1984/06/12`` equals the
    registry's ``1984-06-12``; an unreadable or impossible date agrees with
    nothing.  Columns: ``n_both, same_pairs, same_keys, pct_different,
    pct_different_keys`` as for the other attributes, and
    ``unreadable_feed_dates``, feed records whose non-NULL text is no date.
    """
    l = left.select(F.col(left_key).alias(KEY), feed_date().cast("string").alias("birth"), F.col("birthdate"))
    r = right.select(F.col(right_key).alias(KEY), F.col("birthdate").cast("string").alias("birth"))
    agreement = _shared(key_agreement(l, r, "birth"))
    counts = agreement.agg(
        F.count("*").alias("n_both"),
        F.coalesce(F.sum("same_pairs"), F.lit(0)).cast("bigint").alias("same_pairs"),
        F.count_if(F.col("same_pairs") > 0).alias("same_keys"),
    )
    unreadable = l.select(F.count_if(F.col("birthdate").isNotNull() & F.col("birth").isNull())).scalar()
    return counts.select(
        "n_both",
        "same_pairs",
        "same_keys",
        _pct(F.col("n_both"), F.col("same_pairs")).alias("pct_different"),
        _pct(F.col("n_both"), F.col("same_keys")).alias("pct_different_keys"),
        unreadable.alias("unreadable_feed_dates"),
    )
