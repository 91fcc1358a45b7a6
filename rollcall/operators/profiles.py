"""Per-key job profiles: which ``{job: company}`` entries each side holds.

Entries are counted per (key, entry) on the union of both sides before any
list is built, so repeated records and hot keys are pre-aggregated on the
map side.  Only keys present on both sides are then gathered; a key that
lives on one side only, however large, is never collected into a row.
Within a row, entries are sorted by code point, and repeats are restored
from the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.entries import json_array, json_entry, raw_entry
from rollcall.operators.align import matched
from rollcall.schema import ALIGN_COLUMNS, LEFT_PREFIX

KEY = "emd5"
MULTIPLICITIES = ("pairs", "records")


def entries(df: DataFrame, key: str = KEY, job: str = "job", company: str = "company") -> DataFrame:
    """Each record with its entry, ``{"<job>":"<company>"}`` as escaped JSON, or NULL."""
    return df.select(F.col(key), F.col(job), F.col(company), json_entry(job, company).alias("entry"))


def _entry_counts(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_job: str, left_company: str
) -> DataFrame:
    l = left.select(
        F.col(left_key).alias(KEY), json_entry(left_job, left_company).alias("entry"), F.lit(1).alias("l"), F.lit(0).alias("r")
    )
    r = right.select(F.col(right_key).alias(KEY), json_entry("job", "company").alias("entry"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    t = l.unionByName(r).where(F.col(KEY).isNotNull())
    return t.groupBy(KEY, "entry").agg(F.sum("l").alias("m"), F.sum("r").alias("n"))


def entry_lists(
    left: DataFrame,
    right: DataFrame,
    left_key: str = KEY,
    right_key: str = KEY,
    left_job: str = "job",
    left_company: str = "company",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Per shared key: sorted (entry, count) lists of each side and its record counts.

    Columns: ``emd5, left_list, right_list, left_rows, right_rows``, where a
    list holds ``struct(entry, cnt)`` sorted by entry and the row counts
    include records without an entry.  ``keys`` optionally restricts the
    result to a given set of keys (a frame with an ``emd5`` column).
    """
    counts = _entry_counts(left, right, left_key, right_key, left_job, left_company)
    return lists_from_counts(counts, keys)


def lists_from_counts(counts: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """``entry_lists`` from per (key, entry) counts ``emd5, entry, m, n`` of the two sides."""
    if keys is not None:
        counts = counts.join(keys.select(KEY), KEY, "left_semi")
    # Shared keys come from partially aggregated totals, and only their entries
    # are gathered.  The join also compares the keys' lengths: it then has a
    # shuffle of its own, in which adaptive execution can split the entries of
    # a hot key that only one side has.
    totals = counts.groupBy(F.col(KEY).alias("__key")).agg(F.sum("m").alias("left_rows"), F.sum("n").alias("right_rows"))
    totals = totals.where("left_rows > 0 and right_rows > 0")
    shared = counts.join(totals, (F.col(KEY) == F.col("__key")) & (F.length(KEY) == F.length("__key")))
    return _gathered(shared, KEY, "left_rows", "right_rows")


def lists_of_shared(counts: DataFrame) -> DataFrame:
    """``entry_lists`` from per (key, entry) counts that only hold keys of both sides."""
    return _gathered(counts, KEY, totals=(F.sum("m").alias("left_rows"), F.sum("n").alias("right_rows")))


def _gathered(counts: DataFrame, *by: str, totals: tuple[Column, ...] = ()) -> DataFrame:
    has = F.col("entry").isNotNull()
    side = lambda n: F.array_sort(F.collect_list(F.when(has & (F.col(n) > 0), F.struct(F.col("entry"), F.col(n).alias("cnt")))))
    return counts.groupBy(*by).agg(*totals, side("m").alias("left_list"), side("n").alias("right_list"))


def profile_from_lists(lists: DataFrame, multiplicity: str = "pairs") -> DataFrame:
    """Profile rows ``emd5, left_json, right_json`` from ``entry_lists`` rows."""
    le, re_ = _sides(lists, multiplicity)
    return lists.select(KEY, json_array(le).alias("left_json"), json_array(re_).alias("right_json"))


def entry_counts(df: DataFrame, key: str = KEY, job: str = "job", company: str = "company") -> DataFrame:
    """Per (non-NULL key, entry) record counts of one roster: ``emd5, entry, rows``."""
    e = df.select(F.col(key).alias(KEY), json_entry(job, company).alias("entry")).where(F.col(KEY).isNotNull())
    return e.groupBy(KEY, "entry").agg(F.count("*").alias("rows"))


def _expand(lst: Column, times: Column | None = None) -> Column:
    """Entries of a sorted (entry, cnt) list, each repeated cnt (times ``times``) times."""
    def rep(x: Column) -> Column:
        n = x["cnt"] if times is None else x["cnt"] * times
        return F.array_repeat(x["entry"], n.cast("int"))

    return F.flatten(F.transform(lst, rep))


def _sides(lists: DataFrame, multiplicity: str) -> tuple[Column, Column]:
    if multiplicity not in MULTIPLICITIES:
        raise ValueError(f"multiplicity must be one of {MULTIPLICITIES}")
    if multiplicity == "records":
        return _expand(F.col("left_list")), _expand(F.col("right_list"))
    # 'pairs': entries gathered after the join repeat once per record on the other side.
    return _expand(F.col("left_list"), F.col("right_rows")), _expand(F.col("right_list"), F.col("left_rows"))


def collect_per_key(left: DataFrame, right: DataFrame, multiplicity: str = "records", **names) -> DataFrame:
    """Per shared key: the sorted entry arrays of each side and its record counts."""
    lists = entry_lists(left, right, **names)
    le, re_ = _sides(lists, multiplicity)
    return lists.select(
        KEY, le.alias("left_entries"), re_.alias("right_entries"), F.col("left_rows").cast("bigint"), F.col("right_rows").cast("bigint")
    )


def string_agg_per_key(left: DataFrame, right: DataFrame, multiplicity: str = "records", **names) -> DataFrame:
    """Per shared key: each side's sorted entries joined by commas; empty text when none."""
    lists = entry_lists(left, right, **names)
    le, re_ = _sides(lists, multiplicity)
    return lists.select(KEY, F.array_join(le, ",").alias("left_text"), F.array_join(re_, ",").alias("right_text"))


def profile(
    left: DataFrame, right: DataFrame, multiplicity: str = "pairs", keys: DataFrame | None = None, **names
) -> DataFrame:
    """Per shared key: a JSON array of ``{job: company}`` entries for each side.

    ``multiplicity='pairs'`` gathers the entries after the join, as legacy
    exports did, so each left entry appears once per right record
    and vice versa.  ``'records'`` gives each record's entry once, the
    documented intent, and is the better choice for keys with many records.
    """
    return profile_from_lists(entry_lists(left, right, keys=keys, **names), multiplicity)


def preview_profile(left: DataFrame, right: DataFrame, n: int = 20, multiplicity: str = "pairs", **names) -> DataFrame:
    """The profile rows of the ``n`` smallest shared keys, in key order.

    The ``n`` keys are chosen first, from per-key counts, so only their
    profiles are built.
    """
    from rollcall.operators.keys import key_presence

    lk, rk = names.get("left_key", KEY), names.get("right_key", KEY)
    shared = key_presence(left, right, lk, rk).where((F.col("left_rows") > 0) & (F.col("right_rows") > 0))
    first = shared.select(KEY).orderBy(KEY).limit(n)
    return profile(left, right, multiplicity, keys=F.broadcast(first), **names).orderBy(KEY)


def raw_pairs(
    left: DataFrame, right: DataFrame, columns=ALIGN_COLUMNS, prefix: str = LEFT_PREFIX
) -> DataFrame:
    """Per matched pair: the unescaped entry text of each side, as legacy exports wrote it."""
    pairs = matched(left, right, columns, prefix)
    return pairs.select(
        F.col(columns[0]).alias(KEY),
        raw_entry(prefix + "job", prefix + "company").alias("left_raw"),
        raw_entry("job", "company").alias("right_raw"),
    )
