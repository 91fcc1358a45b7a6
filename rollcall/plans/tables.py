"""Loading the rosters from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.shape import prefix_columns

FEED_PEOPLE = "feed_people"
REGISTRY_PEOPLE = "registry_people"
FEED_PAGES = "feed_pages"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left roster's records as delivered, columns unprefixed."""
    return read_table(spark, tables_dir, FEED_PEOPLE)


def left_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left roster with every column prefixed ``left_``."""
    return prefix_columns(feed_people(spark, tables_dir))


def registry_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The right roster, one row per database record."""
    return read_table(spark, tables_dir, REGISTRY_PEOPLE)


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses of the feed's paged endpoint, one row per fetch."""
    return read_table(spark, tables_dir, FEED_PAGES)
