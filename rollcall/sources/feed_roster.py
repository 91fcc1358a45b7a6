"""The left roster as stored from crawls of the feed, page by page.

Every crawl adds its good pages; a page replaces the one that an earlier crawl
had of the same URL, and URLs that a crawl didn't fetch well keep theirs.  So a
crawl costs its own size.  An empty page is stored as one row without a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schema import FEED_FIELDS, LEFT_PREFIX
from rollcall.sources import feed_pages as fp
from rollcall.sources.stored_table import StoredTable

FIELDS = tuple(LEFT_PREFIX + f for f in FEED_FIELDS)


def roster_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "url string, position int, " + ", ".join(f"{f} string" for f in FIELDS))


def newest_pages(rows: DataFrame) -> DataFrame:
    """The rows of each URL's page from the last crawl that fetched it well."""
    last = rows.groupBy("url").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, ["url", "epoch"], "left_semi")


def records_at(table: StoredTable, crawl: int | None = None) -> DataFrame:
    """The roster with the records' ``url``, as of a crawl (the latest if not given)."""
    rows = table.read() if crawl is None else table.read().where(F.col("epoch") <= crawl)
    return newest_pages(rows).where("position is not null").select("url", *FIELDS)


def add_crawl(table: StoredTable, pages: DataFrame, quarantine_path: str) -> int:
    """Stores a crawl's good pages and writes its bad fetches to quarantine; returns the crawl's number."""
    judged = fp.classified(pages)
    fp.bad_of(judged).write.parquet(quarantine_path)
    rows = fp.current_pages(pages, judged).select("url", F.posexplode_outer("rows").alias("position", "record"))
    crawl = table.last() + 1
    table.add(rows.select("url", F.col("position").cast("int"), *(fp.field("record", f).alias(LEFT_PREFIX + f) for f in FEED_FIELDS)), crawl)
    return crawl


def changed_records(table: StoredTable, crawl: int) -> DataFrame:
    """Records of the pages that a crawl replaced, with ``rows_before`` and ``rows_after`` where these differ.

    Records are equal if all their fields are, NULL being a value; their order in a
    page does not matter.  Run it before the next compaction.
    """
    after = table.read().where(F.col("epoch") == crawl)
    before = records_at(table, crawl - 1).join(after.select("url").distinct(), "url", "left_semi")
    counted = lambda df, b, a: df.select("url", *FIELDS, F.lit(b).alias("before"), F.lit(a).alias("after"))
    rows = counted(before, 1, 0).union(counted(after.where("position is not null"), 0, 1))
    changed = rows.groupBy("url", *FIELDS).agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    return changed.where("rows_before <> rows_after")
