"""Jobs over the two roster tables of a folder, one per reported result.

Each job takes the session and the folder holding ``feed_people.parquet``
and ``registry_people.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import align, compare, keys, profiles, quality, shape
from rollcall.plans.tables import feed_people, left_roster, registry_people
from rollcall.schema import PREVIEW_ORDER



def join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rosters aligned on the key by a full outer join."""
    return align.align(left_roster(spark, tables_dir), registry_people(spark, tables_dir))


def filter_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pairing of a feed record with a registry record of the same key."""
    return align.matched(left_roster(spark, tables_dir), registry_people(spark, tables_dir))


def filter_left_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records whose key the registry does not hold."""
    return align.left_only(left_roster(spark, tables_dir), registry_people(spark, tables_dir))


def filter_right_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry records whose key the feed does not hold."""
    return align.right_only(left_roster(spark, tables_dir), registry_people(spark, tables_dir))


def filter_same_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs holding exactly the same job title."""
    return align.same_attribute(left_roster(spark, tables_dir), registry_people(spark, tables_dir), "job")


def different_job_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs whose job titles are not exactly equal."""
    return align.different_attribute(left_roster(spark, tables_dir), registry_people(spark, tables_dir), "job")


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return feed_people(spark, tables_dir), registry_people(spark, tables_dir)


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct keys of each roster, one row per side and key."""
    return keys.distinct_keys(*_sides(spark, tables_dir))


def keys_intersect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys in both rosters."""
    return keys.keys_intersect(*_sides(spark, tables_dir))


def keys_left_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys only in the feed roster."""
    return keys.keys_left_except(*_sides(spark, tables_dir))


def keys_right_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys only in the registry roster."""
    return keys.keys_right_except(*_sides(spark, tables_dir))


def overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct people are in both rosters, and in only one."""
    return keys.overlap_counts(*_sides(spark, tables_dir))


def key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per side for every key of either roster."""
    return keys.key_presence(*_sides(spark, tables_dir))


def key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of each roster and of either."""
    return keys.key_totals(*_sides(spark, tables_dir))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that can never match because their key is NULL."""
    return keys.null_key_rows(*_sides(spark, tables_dir))


def approx_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap counts estimated from theta sketches in one pass."""
    return keys.approx_overlap_counts(*_sides(spark, tables_dir))


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row reconciliation metrics on job titles."""
    return compare.metrics(*_sides(spark, tables_dir), "job")


def same_attribute_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs with exactly equal job titles, counted as pairs."""
    return compare.same_attribute_count(*_sides(spark, tables_dir), "job")


def same_job_pairs_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared key, the number of pairs agreeing on the job title."""
    return compare.same_pairs_per_key(*_sides(spark, tables_dir), "job")


def mismatch_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline percentage of shared people with different job titles."""
    return compare.mismatch_percent(*_sides(spark, tables_dir), "job")


def mismatch_percent_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of shared people with no agreeing job title, over distinct keys."""
    return compare.mismatch_percent_keys(*_sides(spark, tables_dir), "job")


def different_job_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared people for whom the rosters never agree on a job title."""
    return compare.different_attribute_keys(*_sides(spark, tables_dir), "job")


def attribute_mismatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreement on name, job and company among shared people."""
    return compare.attribute_mismatch_summary(*_sides(spark, tables_dir))


def json_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed record's job and company as a one-member JSON object."""
    return profiles.entries(feed_people(spark, tables_dir))


def collect_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared key, the entries of every record on each side."""
    return profiles.collect_per_key(*_sides(spark, tables_dir), multiplicity="records")


def string_agg_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared key, each side's entries joined by commas."""
    return profiles.string_agg_per_key(*_sides(spark, tables_dir), multiplicity="records")


def concat_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched pair, the unescaped entry text of legacy exports."""
    return profiles.raw_pairs(left_roster(spark, tables_dir), registry_people(spark, tables_dir))


def profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared key, JSON arrays of entries with pair multiplicity (one entry per matched pair)."""
    return profiles.profile(*_sides(spark, tables_dir), multiplicity="pairs")


def profile_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared key, JSON arrays with one entry per record."""
    return profiles.profile(*_sides(spark, tables_dir), multiplicity="records")


def preview_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty profile rows in key order."""
    return profiles.preview_profile(*_sides(spark, tables_dir), n=20)


def preview_same_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty same-job pairs in a fixed order."""
    return align.preview_same_attribute(left_roster(spark, tables_dir), registry_people(spark, tables_dir), PREVIEW_ORDER, 20)


def prefix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed roster with every column prefixed ``left_``."""
    return left_roster(spark, tables_dir)


def limit_source(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The feed roster capped at ``n`` arbitrary rows; 0 means no cap."""
    return shape.cap(feed_people(spark, tables_dir), n)


def limit_source_ordered(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The registry roster capped at its first ``n`` rows by row id."""
    return shape.cap(registry_people(spark, tables_dir), n, ["person_id"])


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sided keys the other roster holds in another case or spacing."""
    return quality.near_miss_keys(*_sides(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty keys with the most records on each side, with their share."""
    return quality.hot_keys(*_sides(spark, tables_dir), n=20)


def attribute_mismatch_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreement on name, job and company once case and surrounding spaces are ignored."""
    return compare.attribute_mismatch_summary(*_sides(spark, tables_dir), folded=True)


# Columns a database re-import changes: the row id and the change time.
REIMPORT_CHANGES = ("person_id", "updated_at")


def registry_reimports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows repeated by a re-import: equal in all but row id and change time."""
    return quality.repeated_records(registry_people(spark, tables_dir), ignore=REIMPORT_CHANGES)


def feed_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records delivered more than once, equal in every field including the id."""
    return quality.repeated_records(feed_people(spark, tables_dir))


def birthdate_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often shared people's birth dates disagree once the feed's text is read as a date."""
    return compare.birthdate_mismatch(*_sides(spark, tables_dir))


def folded_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap counts with keys compared in lower case without surrounding spaces."""
    return quality.folded_overlap_counts(*_sides(spark, tables_dir))
