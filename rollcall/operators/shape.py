"""Renaming, capping and previewing a roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.schema import LEFT_PREFIX


def prefix_columns(df: DataFrame, prefix: str = LEFT_PREFIX) -> DataFrame:
    """Rename every column with a side prefix, keeping order, values and rows."""
    return df.toDF(*(prefix + name for name in df.columns))


def cap(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep at most ``n`` rows for a trial run; ``n == 0`` means no cap.

    Without ``order_by`` the kept rows are arbitrary (a plain ``limit``, which
    Spark evaluates per partition before one small final gather).  With
    ``order_by`` the first ``n`` rows in ascending order, NULLs first, are
    kept, so the sample repeats between runs; Spark plans this as a top-k
    that keeps only ``n`` rows per task instead of sorting the source.
    """
    if n < 0:
        raise ValueError("the row cap must be zero or positive")
    if n == 0:
        return df
    if order_by:
        return df.orderBy(*(F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by)).limit(n)
    return df.limit(n)


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first), as a DataFrame."""
    return cap(df, n, order_by)
