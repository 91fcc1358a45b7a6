"""Every version of each record across loads, so that any earlier load can be read again.

An increment holds only what a load changed: versions that ended, and new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.stored_table import StoredTable, newest_by

VERSION = ("first_load int", "last_load int")


def versions(history: StoredTable, key: str) -> DataFrame:
    """All versions: the record, the load that brought it and the last one that held it (NULL while the latest does)."""
    return newest_by(key, "first_load")(history.read())


def add_load(history: StoredTable, records: DataFrame, key: str, load: int) -> None:
    """Adds a load of the whole table to its history.

    Records are named by ``key``, unique and never NULL.  A version goes on while all
    other columns are equal, NULL equalling NULL.
    """
    others = [c for c in records.columns if c != key]
    held = versions(history, key).where("last_load is null")
    old = held.select(F.col(key), F.struct(*others).alias("old"), "first_load")
    both = old.join(records.select(key, F.struct(*others).alias("new")), key, "full")
    both = both.where(~F.col("old").eqNullSafe(F.col("new")))
    row = lambda side, first, last: F.when(F.col(side).isNotNull(), F.struct(F.col(side).alias("record"), first.alias("first_load"), last.alias("last_load")))
    ended = row("old", F.col("first_load"), F.lit(load - 1))
    begun = row("new", F.lit(load), F.lit(None).cast("int"))
    changed = both.select(key, F.explode(F.array_compact(F.array(ended, begun))).alias("v"))
    history.add(changed.select(key, "v.record.*", "v.first_load", "v.last_load"), load)


def as_of(history: StoredTable, key: str, load: int) -> DataFrame:
    """The records of an earlier load."""
    held = (F.col("first_load") <= load) & (F.col("last_load").isNull() | (F.col("last_load") >= load))
    return versions(history, key).where(held).drop("first_load", "last_load")
