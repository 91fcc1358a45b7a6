"""Jobs about people over a folder of tables: master records, people without a usable key, changes between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import changes, linkage, people
from rollcall.plans.tables import feed_people, read_table, registry_people
from rollcall.session import fresh_path, saved
from rollcall.sinks.files import write_parquet


def unify_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per person, written as a table; records that name nobody are set aside."""
    feed, registry = feed_people(spark, tables_dir), registry_people(spark, tables_dir)
    out = fresh_path(spark, "people")
    write_parquet(people.nameless(feed, registry), f"{out}/nameless")
    return spark.read.parquet(write_parquet(people.unify_people(feed, registry), f"{out}/master"))


def match_without_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry records of people whom the key can't match, by name and birth date."""
    return people.match_without_key(feed_people(spark, tables_dir), registry_people(spark, tables_dir))


def resolve_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person of every record, also without or with several keys; records that name nobody are set aside."""
    feed, registry = feed_people(spark, tables_dir), registry_people(spark, tables_dir)
    write_parquet(linkage.unresolvable(feed, registry), f"{fresh_path(spark, 'resolved')}/nameless")
    return linkage.resolve_people(feed, registry)


def link_by_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored registry candidates for unmatched feed records; what each attribute proves is written as a table."""
    feed, registry = feed_people(spark, tables_dir), registry_people(spark, tables_dir)
    evidence = saved(linkage.attribute_evidence(feed, registry), "evidence")
    return linkage.link_by_evidence(feed, registry, evidence)


def job_title_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which registry job titles go with each feed job title among shared people."""
    return people.title_crosswalk(feed_people(spark, tables_dir), registry_people(spark, tables_dir))


def _entry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and profile entry, how many records each roster held at the earlier and the later load."""
    before = (read_table(spark, tables_dir, f"{name}_before") for name in ("feed_people", "registry_people"))
    return changes.entry_history(*before, feed_people(spark, tables_dir), registry_people(spark, tables_dir))


def profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile entries that shared people gained or lost between two loads of the rosters."""
    return changes.profile_changes(_entry_history(spark, tables_dir))


def reconcile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people moved between the rosters from one load to the next; their profile changes are written."""
    out = fresh_path(spark, "changes")
    history = spark.read.parquet(write_parquet(_entry_history(spark, tables_dir), f"{out}/history"))
    write_parquet(changes.profile_changes(history), f"{out}/profile_changes")
    return changes.moves(history)
