"""Record-level alignment of two rosters on a key.

The left roster is expected prefixed (``left_emd5, left_name, ...``) and the
right one plain (``emd5, name, ...``).  Outputs carry the right columns first,
then the left ones.

The full outer join is planned as a union of its parts: the matched pairs
(an inner join), each side's unmatched records (an anti join against the
other side's distinct keys) and the NULL-key records (no join at all).  Inner
and anti joins let adaptive execution split a skewed key's partition across
tasks, which it cannot do for a full outer join; the anti joins' build sides
are pre-aggregated to distinct keys, so repeated keys never reach them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.schema import ALIGN_COLUMNS, LEFT_PREFIX


def _names(columns: Sequence[str], prefix: str) -> tuple[list[str], list[str]]:
    return list(columns), [prefix + c for c in columns]


def _nulls_like(df: DataFrame, names: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.lit(None).cast(types[n]).alias(n) for n in names]


def join_keys(df: DataFrame, key: str) -> DataFrame:
    """The other side's distinct non-NULL keys, as the build side of an anti join.

    Repeated keys collapse before the shuffle, so a hot key on this side is
    one row.  The keys are grouped together with their length, which the key
    determines, so the grouping is unchanged; but its output is then not yet
    partitioned by the key alone, and the join shuffles it once more on the
    key.  That plain join shuffle is what adaptive execution needs to split a
    skewed partition of the other side, such as a key that a third of the
    records carry and the other roster lacks.
    """
    keys = df.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())
    return keys.select("__key", F.length("__key").alias("__len")).distinct().select("__key")


def matched(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str] = ALIGN_COLUMNS,
    prefix: str = LEFT_PREFIX,
    condition: Column | None = None,
    equal_on: Sequence[str] = (),
) -> DataFrame:
    """Every (left record, right record) pair with the same non-NULL key.

    ``equal_on`` adds attributes that must also be equal (and non-NULL) as
    further equi-join keys, so the shuffle is spread over (key, attribute)
    instead of the key alone.  ``condition`` is an extra, non-equi filter.
    """
    rcols, lcols = _names(columns, prefix)
    cond = F.col(lcols[0]) == F.col(rcols[0])
    for attr in equal_on:
        cond = cond & (F.col(prefix + attr) == F.col(attr))
    if condition is not None:
        cond = cond & condition
    return left.select(*lcols).join(right.select(*rcols), cond, "inner").select(*rcols, *lcols)


def left_only(
    left: DataFrame, right: DataFrame, columns: Sequence[str] = ALIGN_COLUMNS, prefix: str = LEFT_PREFIX
) -> DataFrame:
    """Left records whose non-NULL key no right record has; right columns NULL."""
    rcols, lcols = _names(columns, prefix)
    keys = join_keys(right, rcols[0])
    kept = left.select(*lcols).where(F.col(lcols[0]).isNotNull())
    kept = kept.join(keys, F.col(lcols[0]) == F.col("__key"), "left_anti")
    return kept.select(*_nulls_like(right, rcols), *lcols)


def right_only(
    left: DataFrame, right: DataFrame, columns: Sequence[str] = ALIGN_COLUMNS, prefix: str = LEFT_PREFIX
) -> DataFrame:
    """Right records whose non-NULL key no left record has; left columns NULL."""
    rcols, lcols = _names(columns, prefix)
    keys = join_keys(left, lcols[0])
    kept = right.select(*rcols).where(F.col(rcols[0]).isNotNull())
    kept = kept.join(keys, F.col(rcols[0]) == F.col("__key"), "left_anti")
    return kept.select(*rcols, *_nulls_like(left, lcols))


def align(
    left: DataFrame, right: DataFrame, columns: Sequence[str] = ALIGN_COLUMNS, prefix: str = LEFT_PREFIX
) -> DataFrame:
    """The full outer equi-join on the key, keeping both key columns.

    A key with ``m`` left and ``n`` right records gives ``m * n`` rows; every
    unmatched or NULL-key record appears once with the other side NULL.
    """
    rcols, lcols = _names(columns, prefix)
    left_null = left.where(F.col(lcols[0]).isNull()).select(*_nulls_like(right, rcols), *lcols)
    right_null = right.where(F.col(rcols[0]).isNull()).select(*rcols, *_nulls_like(left, lcols))
    return (
        matched(left, right, columns, prefix)
        .unionByName(left_only(left, right, columns, prefix))
        .unionByName(right_only(left, right, columns, prefix))
        .unionByName(left_null)
        .unionByName(right_null)
    )


def same_attribute(
    left: DataFrame,
    right: DataFrame,
    attribute: str = "job",
    columns: Sequence[str] = ALIGN_COLUMNS,
    prefix: str = LEFT_PREFIX,
) -> DataFrame:
    """Matched pairs whose attribute values are non-NULL and exactly equal."""
    return matched(left, right, columns, prefix, equal_on=(attribute,))


def different_attribute(
    left: DataFrame,
    right: DataFrame,
    attribute: str = "job",
    columns: Sequence[str] = ALIGN_COLUMNS,
    prefix: str = LEFT_PREFIX,
) -> DataFrame:
    """Matched pairs whose attribute values are not both non-NULL and equal."""
    differs = F.coalesce(F.col(prefix + attribute) != F.col(attribute), F.lit(True))
    return matched(left, right, columns, prefix, condition=differs)


def preview_same_attribute(
    left: DataFrame,
    right: DataFrame,
    order_by: Sequence[str],
    n: int = 20,
    attribute: str = "job",
    columns: Sequence[str] = ALIGN_COLUMNS,
    prefix: str = LEFT_PREFIX,
) -> DataFrame:
    """The first ``n`` same-attribute pairs in ``order_by`` order (key first, NULLs first).

    Only keys that have an agreeing pair can contribute, and the first ``n``
    rows come from at most the ``n`` smallest of them.  Those keys are found
    from per (key, value) counts, without the join; only their records are
    then joined and sorted, so the preview does not build every pair.
    """
    from rollcall.operators.compare import key_agreement
    from rollcall.operators.shape import preview

    key = columns[0]
    agreement = key_agreement(left, right, attribute, left_key=prefix + key, right_key=key, left_attribute=prefix + attribute)
    first = agreement.where(F.col("emd5").isNotNull() & (F.col("same_pairs") > 0)).select(F.col("emd5").alias("__key"))
    first = F.broadcast(first.orderBy("__key").limit(n))
    lp = left.join(first, F.col(prefix + key) == F.col("__key"), "left_semi")
    rp = right.join(first, F.col(key) == F.col("__key"), "left_semi")
    return preview(same_attribute(lp, rp, attribute, columns, prefix), order_by, n)
