"""Jobs that bring stored results up to date from a later load instead of building them anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import changes, compare, history, profiles
from rollcall.operators.changes import LEFT_NAMES
from rollcall.plans.tables import feed_pages, read_table, registry_people
from rollcall.session import fresh_path
from rollcall.sinks.files import write_parquet
from rollcall.sources import feed_roster
from rollcall.sources.stored_table import StoredTable
from rollcall.streaming.profiles import PROFILE_SCHEMA


def _refreshed_roster(spark: SparkSession, tables_dir: str, out: str) -> tuple[StoredTable, int]:
    """Stores the roster of the first crawl and adds the later one; bad fetches of both go to quarantine."""
    table = feed_roster.roster_table(spark, f"{out}/left_roster")
    feed_roster.add_crawl(table, feed_pages(spark, tables_dir), f"{out}/quarantine/first")
    return table, feed_roster.add_crawl(table, read_table(spark, tables_dir, "feed_recrawl"), f"{out}/quarantine/later")


def refresh_feed_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that a later crawl changed, after updating the stored left roster with it."""
    return feed_roster.changed_records(*_refreshed_roster(spark, tables_dir, fresh_path(spark, "refresh")))


def update_profiles_from_recrawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile rows that a later crawl inserts, updates or deletes, applied to the stored profile.

    Only people whose feed records changed are profiled again.
    """
    out = fresh_path(spark, "recrawl")
    roster, crawl = _refreshed_roster(spark, tables_dir, out)
    registry = registry_people(spark, tables_dir)
    before, after = feed_roster.records_at(roster, crawl - 1), feed_roster.records_at(roster)
    profile = StoredTable(spark, f"{out}/profile", PROFILE_SCHEMA)
    profile.add(profiles.profile(before, registry, **LEFT_NAMES), crawl - 1)
    keys = feed_roster.changed_records(roster, crawl).select(F.col("left_emd5").alias("emd5"))
    updates = spark.read.parquet(write_parquet(changes.profile_updates(before, after, registry, keys), f"{out}/updates"))
    profile.add(updates.drop("change"), crawl)
    write_parquet(compare.metrics(after, registry, left_key="left_emd5", left_attribute="left_job"), f"{out}/metrics")
    return updates


HISTORY_COLUMNS = ("person_id", "emd5", "name", "job", "company")


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each registry record, with the first and the last load that held it."""
    schema = "person_id bigint, emd5 string, name string, job string, company string"
    table = StoredTable(spark, fresh_path(spark, "registry_history"), ", ".join((schema, *history.VERSION)))
    for load, name in enumerate(("registry_people_before", "registry_people"), start=1):
        history.add_load(table, read_table(spark, tables_dir, name).select(*HISTORY_COLUMNS), "person_id", load)
    return history.versions(table, "person_id")
