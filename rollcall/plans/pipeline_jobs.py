"""End-to-end jobs over a folder of tables: the batch run and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import profiles
from rollcall.operators.shape import prefix_columns
from rollcall.plans import reconcile as rec
from rollcall.plans.feed_jobs import ingest_pages
from rollcall.plans.tables import feed_pages, feed_people, registry_people
from rollcall.schema import FEED_FIELDS
from rollcall.session import fresh_path
from rollcall.sinks.files import read_csv, write_single_csv
from rollcall.sources.snapshot import save_table, snapshot

PROFILE_SCHEMA = "emd5 string, left_json string, right_json string"

# Trial-sample order of the left roster: every field, so the first rows are fixed.
LEFT_SAMPLE_ORDER = FEED_FIELDS


def reconcile_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job with snapshots on: metrics row; profile CSV and preview written."""
    out = fresh_path(spark, "reconcile")
    result = rec.run(
        spark,
        lambda: feed_people(spark, tables_dir),
        lambda: registry_people(spark, tables_dir),
        export_path=f"{out}/profile_csv",
        snapshot_dir=f"{out}/snapshots",
        cache=True,
        preview_path=f"{out}/preview_same_job",
    )
    return result.metrics


def reconcile_limited(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The batch job on arbitrary trial samples of ``n`` rows per source."""
    out = fresh_path(spark, "reconcile_limited")
    result = rec.run(
        spark, lambda: feed_people(spark, tables_dir), lambda: registry_people(spark, tables_dir),
        export_path=f"{out}/profile_csv", limit=n,
    )
    return result.metrics


def reconcile_limited_ordered(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The batch job on repeatable trial samples: the first ``n`` rows of each source."""
    out = fresh_path(spark, "reconcile_limited_ordered")
    result = rec.run(
        spark, lambda: feed_people(spark, tables_dir), lambda: registry_people(spark, tables_dir),
        export_path=f"{out}/profile_csv", limit=n, left_order=LEFT_SAMPLE_ORDER, right_order=["person_id"],
    )
    return result.metrics


def export_profile_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs profile written as one headerless CSV file, read back."""
    path = fresh_path(spark, "profile_csv")
    prof = profiles.profile(feed_people(spark, tables_dir), registry_people(spark, tables_dir), multiplicity="pairs")
    write_single_csv(prof, path, order_by=["emd5"])
    return read_csv(spark, path, PROFILE_SCHEMA)


def reconcile_from_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw pages: ingest, quarantine, then reconcile with the registry."""
    out = fresh_path(spark, "reconcile_pages")
    left = ingest_pages(spark, feed_pages(spark, tables_dir), f"{out}/left_roster", f"{out}/quarantine")
    right = registry_people(spark, tables_dir)
    result = rec.reconcile(left, right)
    write_single_csv(result.profile, f"{out}/profile_csv", order_by=["emd5"])
    return result.metrics


def sink_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefixed left roster saved as a named table at an explicit location."""
    path = fresh_path(spark, "left_roster_table")
    name = "left_roster_" + path.rsplit("-", 1)[-1]
    return save_table(prefix_columns(feed_people(spark, tables_dir)), name, path)


def snapshot_feed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefixed left roster read through its snapshot: a miss writes it, a hit reads it."""
    path = fresh_path(spark, "feed_snapshot")

    def load() -> DataFrame:
        return prefix_columns(feed_people(spark, tables_dir))

    snapshot(spark, load, path, enabled=True)
    return snapshot(spark, load, path, enabled=True)
