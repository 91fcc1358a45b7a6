"""What changed between two loads of the rosters.

All four tables are counted together once, for each key and ``{job: company}``
entry.  The people who moved between the rosters and the entries that their
profiles gained or lost both follow from these counts, so copies and hot keys
are taken together before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.entries import json_entry
from rollcall.operators.profiles import profile

KEY = "emd5"

# The counts of each key and entry: left (feed) and right (registry), before and after.
COUNTS = ("left_before", "right_before", "left_after", "right_after")

# What a prefixed left roster calls the columns of its profile.
LEFT_NAMES = {"left_key": "left_emd5", "left_job": "left_job", "left_company": "left_company"}


def entry_history(feed_before: DataFrame, registry_before: DataFrame, feed: DataFrame, registry: DataFrame) -> DataFrame:
    """``emd5``, ``entry`` and how many records of each table have them; records without an entry count as NULL."""
    tables = zip(COUNTS, (feed_before, registry_before, feed, registry), strict=True)
    tagged = [df.select(KEY, json_entry("job", "company").alias("entry"), *(F.lit(int(c == name)).alias(c) for c in COUNTS)) for name, df in tables]
    rows = tagged[0].union(tagged[1]).union(tagged[2]).union(tagged[3]).where(F.col(KEY).isNotNull())
    return rows.groupBy(KEY, "entry").agg(*(F.sum(c).alias(c) for c in COUNTS))


def person_states(history: DataFrame) -> DataFrame:
    """``emd5`` with ``state_before`` and ``state_after``: in ``both`` rosters, only ``left``, only ``right`` or ``none``."""

    def state(when: str):
        left, right = F.col(f"left_{when}") > 0, F.col(f"right_{when}") > 0
        return F.when(left & right, "both").when(left, "left").when(right, "right").otherwise("none").alias(f"state_{when}")

    totals = history.groupBy(KEY).agg(*(F.sum(c).alias(c) for c in COUNTS))
    return totals.select(KEY, state("before"), state("after"))


def moves(history: DataFrame) -> DataFrame:
    """How many people went from each state to each: ``state_before, state_after, n_people``."""
    return person_states(history).groupBy("state_before", "state_after").agg(F.count("*").alias("n_people"))


def profile_changes(history: DataFrame) -> DataFrame:
    """Entries that the profiles of shared people gained or lost: ``emd5, side, entry, n_before, n_after``.

    Only people in both rosters have a profile, so someone who enters or leaves the
    overlap gains or loses all entries.

    The join also compares the keys' lengths, which gives it a shuffle of its own:
    there, adaptive execution can split a hot key that only one roster has.
    """
    states = person_states(history).where("state_before = 'both' or state_after = 'both'").withColumnRenamed(KEY, "__key")
    entries = history.where("entry is not null").join(states, (F.col(KEY) == F.col("__key")) & (F.length(KEY) == F.length("__key")))
    count = lambda side, when: F.when(F.col(f"state_{when}") == "both", F.col(f"{side}_{when}")).otherwise(0).alias(f"n_{when}")
    sides = F.inline(F.array(*(F.struct(F.lit(side).alias("side"), count(side, "before"), count(side, "after")) for side in ("left", "right"))))
    return entries.select(KEY, "entry", sides).where("n_before <> n_after").select(KEY, "side", "entry", "n_before", "n_after")


def profile_updates(before: DataFrame, after: DataFrame, registry: DataFrame, keys: DataFrame) -> DataFrame:
    """What changes in the profile of some ``keys`` when the left roster does: ``emd5, change, left_json, right_json``.

    ``change`` is ``insert``, ``update`` or ``delete``; a deleted row has no texts, and
    stands for the missing one in a stored profile table.
    """
    keys = keys.where("emd5 is not null").distinct()
    only = lambda df, key: df.join(keys.withColumnRenamed("emd5", "__key"), F.col(key) == F.col("__key"), "left_semi")
    registry = only(registry, "emd5")
    row = F.struct("left_json", "right_json")
    old, new = (profile(only(df, "left_emd5"), registry, **LEFT_NAMES).select("emd5", row.alias(name)) for name, df in (("old", before), ("new", after)))
    both = old.join(new, "emd5", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select("emd5", change.alias("change"), "new.left_json", "new.right_json")
