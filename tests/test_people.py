"""People without a usable key, master records and title pairs on rosters that the tests make up."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import people
from tests.test_skew import tight_skew

FEED = "id string, emd5 string, name string, birthdate string, job string, company string, address string, sex string"
REGISTRY = "person_id bigint, emd5 string, name string, birthdate date, job string, company string, address string, sex string, updated_at timestamp"
BORN, T = dt.date(1980, 2, 29), dt.datetime(2024, 1, 1)


def feed_rows(spark, rows):
    names = [c.split()[0] for c in FEED.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FEED)


def registry_rows(spark, rows):
    names = [c.split()[0] for c in REGISTRY.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REGISTRY)


def test_names_are_compared_by_their_words(spark):
    names = {"Ana M. Ruiz": "ana ruiz", " ana RUIZ\t": "ana ruiz", "É. Änne": "änne", "A. B": None, "": None, None: None, "Jo Li": "jo li", "J2 7 .": "j2 7 ."}
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in frame.select(people.compared_name()).collect()] == list(names.values())


def test_match_without_key(spark):
    feed = feed_rows(spark, [
        {"id": "1", "emd5": None, "name": "Ana M. Ruiz", "birthdate": "1980/02/29"},
        {"id": "1", "emd5": None, "name": "ana ruiz", "birthdate": "1980-02-29"},
        {"id": "2", "emd5": "unknown", "name": "ANA RUIZ", "birthdate": "1980-02-29"},
        {"id": "3", "emd5": "k1", "name": "Ana Ruiz", "birthdate": "1980-02-29"},
        {"id": "4", "emd5": None, "name": "Ana Ruiz", "birthdate": "1981-02-29"},
        {"id": None, "emd5": "K1", "name": "Ruiz Ana", "birthdate": "1980-02-29"},
        {"id": "5", "emd5": None, "name": "A.", "birthdate": "1980-02-29"},
    ])
    registry = registry_rows(spark, [
        {"person_id": 1, "emd5": "k1", "name": "Ana Ruiz", "birthdate": BORN},
        {"person_id": 2, "emd5": None, "name": "Ana X Ruiz", "birthdate": BORN},
        {"person_id": 3, "emd5": "k3", "name": "B.", "birthdate": BORN},
        {"person_id": 4, "emd5": "k4", "name": None, "birthdate": BORN},
    ])
    got = sorted(map(tuple, people.match_without_key(feed, registry).collect()), key=str)
    assert got == [("1", None, 1, "k1"), ("1", None, 2, None), ("2", "unknown", 1, "k1"), ("2", "unknown", 2, None)]


def test_a_very_common_name_is_split_over_tasks(spark, tight_skew):
    i = F.col("id")
    name = F.when(i % 3 == 0, "Common Name").otherwise(F.concat(F.lit("Name "), F.md5(i.cast("string"))))
    feed = spark.range(60_000).select(F.md5(i.cast("string")).alias("id"), F.sha2(i.cast("string"), 512).alias("emd5"), name.alias("name"), F.lit("1980-02-29").alias("birthdate"))
    registry = registry_rows(spark, [{"person_id": k, "emd5": f"k{k}", "name": "common name", "birthdate": BORN} for k in range(3)])
    pairs = people.match_without_key(feed, registry)
    assert len(pairs.collect()) == 60_000
    assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()


def test_each_attribute_of_a_person_is_chosen_on_its_own(spark):
    feed = feed_rows(spark, [
        {"emd5": "a", "job": "Cook", "sex": "F", "birthdate": "1980/02/29"},
        {"emd5": "a", "job": "Baker", "sex": "M", "birthdate": "1980-02-29"},
        {"emd5": "a", "job": "Cook", "sex": "M", "birthdate": "1979-01-01", "company": "Feed Co"},
        {"emd5": "b", "job": "b", "birthdate": "1981-02-29"}, {"emd5": "b", "job": "B"}, {"emd5": "b", "job": ""},
        {"emd5": None, "job": "x", "id": "7"}, {"emd5": people.EMPTY_MAIL, "job": "x", "id": "8"},
    ])
    registry = registry_rows(spark, [
        {"person_id": 1, "emd5": "a", "name": "Old", "address": "first", "updated_at": T},
        {"person_id": 2, "emd5": "a", "name": "Tie", "address": "", "updated_at": T},
        {"person_id": 9, "emd5": "a", "name": "Undated", "company": None, "updated_at": None},
        {"person_id": 3, "emd5": "c"}, {"person_id": 4, "emd5": None, "birthdate": BORN},
    ])
    got = {r.emd5: tuple(r)[1:] for r in people.unify_people(feed, registry).collect()}
    assert got == {
        "a": ("Tie", "Cook", "Feed Co", "first", BORN, "M", True, True),
        "b": (None, "B", None, None, None, None, True, False),
        "c": (None, None, None, None, None, None, False, True),
    }
    set_aside = {(r.roster, r.record_id, r.birthdate) for r in people.nameless(feed, registry).collect()}
    assert set_aside == {("left", "7", None), ("left", "8", None), ("right", "4", BORN)}


def test_exchanging_the_rosters_exchanges_the_titles(spark):
    feed = feed_rows(spark, [{"emd5": k, "job": j} for k, j in [("a", "Cook"), ("a", "Cook"), ("a", "Chef"), ("b", "Cook"), ("b", None), ("c", "Cook"), ("d", "")]])
    registry = registry_rows(spark, [{"emd5": k, "job": j} for k, j in [("a", "Cook"), ("a", "Chef"), ("b", "Boss"), ("c", None), ("d", ""), ("e", "Cook")]])
    got = {(r.left_job, r.right_job): (r.n_people, r.share) for r in people.title_crosswalk(feed, registry).collect()}
    assert got == {("Cook", "Cook"): (1, 0.5), ("Cook", "Chef"): (1, 0.5), ("Cook", "Boss"): (1, 0.5), ("Chef", "Cook"): (1, 1.0), ("Chef", "Chef"): (1, 1.0), ("", ""): (1, 1.0)}
    turned = {(r.right_job, r.left_job): r.n_people for r in people.title_crosswalk(registry, feed).collect()}
    assert turned == {pair: n for pair, (n, _) in got.items()}
