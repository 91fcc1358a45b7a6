"""Jobs over the feed's raw pages: parsing, quarantine and ingestion."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.tables import feed_pages
from rollcall.session import fresh_path
from rollcall.sinks.files import write_parquet
from rollcall.sources import feed_pages as fp


def quarantine_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch that cannot be ingested, with its reason."""
    return fp.quarantine(feed_pages(spark, tables_dir))


def json_envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every good fetch, with its position in the page."""
    return fp.unwrap_envelopes(feed_pages(spark, tables_dir))


def latest_fetch_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good fetch that ingestion uses for each URL."""
    return fp.latest_fetch_per_url(feed_pages(spark, tables_dir))


def envelope_row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good fetches whose stated ``num_rows`` is wrong or missing."""
    return fp.envelope_row_count_check(feed_pages(spark, tables_dir))


def ingest_pages(spark: SparkSession, pages: DataFrame, roster_path: str, quarantine_path: str) -> DataFrame:
    """Write the left roster and the quarantine, as two concurrent jobs; return the roster read back."""
    judged = fp.classified(pages)
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(write_parquet, fp.bad_of(judged), quarantine_path), pool.submit(write_parquet, fp.ingest(pages, judged=judged), roster_path)]
        for f in done:
            f.result()
    return spark.read.parquet(roster_path)


def ingest_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefixed left roster ingested from the raw pages, bad fetches set aside."""
    pages = feed_pages(spark, tables_dir)
    return ingest_pages(spark, pages, fresh_path(spark, "left_roster"), fresh_path(spark, "quarantine"))
