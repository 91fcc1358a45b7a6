"""Who a record belongs to without a trustworthy key, on small rosters that the tests make up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators import linkage
from rollcall.operators.components import connected_components
from rollcall.operators.people import EMPTY_MAIL
from tests.test_people import BORN, feed_rows, registry_rows
from tests.test_skew import tight_skew


def test_components_equal_a_plain_search(spark):
    rng = random.Random(7)
    links = [(f"n{rng.randrange(400):03}", f"n{rng.randrange(400):03}") for _ in range(260)]
    links += [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(150)] + links[:20]
    root = {n: n for link in links for n in link}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {n: top(n) for n in linked}


def test_a_person_is_followed_through_keys_and_names(spark):
    feed = feed_rows(spark, [
        {"id": "1", "emd5": "k9", "name": "Ana M. Ruiz", "birthdate": "1980/02/29"},
        {"id": "2", "emd5": None, "name": "ana ruiz", "birthdate": "1980-02-29"},
        {"id": "2", "emd5": None, "name": "ana ruiz", "birthdate": "1980-02-29"},
        {"id": "3", "emd5": "k9", "name": "Ana Vega", "birthdate": "1980-02-29"},
        {"id": "4", "emd5": EMPTY_MAIL, "name": "Bo Li", "birthdate": "1980-02-29"},
        {"id": "5", "emd5": EMPTY_MAIL, "name": "Bo Li", "birthdate": "1980-02-30"},
        {"id": None, "emd5": "alone"},
    ])
    registry = registry_rows(spark, [
        {"person_id": 1, "emd5": "k1", "name": "ANA VEGA", "birthdate": BORN},
        {"person_id": 2, "emd5": "K9", "name": "Cy", "birthdate": BORN},
        {"person_id": 3, "emd5": None, "name": "B.", "birthdate": BORN},
    ])
    got = sorted(((r.side, r.record_id, r.person) for r in linkage.resolve_people(feed, registry).collect()), key=str)
    assert got == [
        ("left", "1", "k1"), ("left", "2", "k1"), ("left", "2", "k1"), ("left", "3", "k1"), ("left", "4", "bo li 1980-02-29"),
        ("left", None, "alone"), ("right", "1", "k1"), ("right", "2", "K9"),
    ]
    aside = {tuple(r) for r in linkage.unresolvable(feed, registry).collect()}
    assert aside == {("left", "5", EMPTY_MAIL), ("right", "3", None)}


def test_only_names_with_several_keys_are_followed(spark, monkeypatch):
    feed = feed_rows(spark, [{"id": str(n), "emd5": f"k{n}", "name": f"Ana R{n}", "birthdate": "1980-02-29"} for n in range(50)])
    registry = registry_rows(spark, [
        {"person_id": 1, "emd5": "k0", "name": "Ana R1", "birthdate": BORN},
        {"person_id": 2, "emd5": None, "name": "Ana R1", "birthdate": BORN},
        {"person_id": 3, "emd5": None, "name": "Ana R7", "birthdate": BORN},
    ])
    followed = []
    monkeypatch.setattr(linkage, "connected_components", lambda links: followed.append(links.count()) or connected_components(links))
    person = {(r.side, r.record_id): r.person for r in linkage.resolve_people(feed, registry).collect()}
    assert followed == [2]
    assert person == {("left", str(n)): f"k{n if n != 1 else 0}" for n in range(50)} | {("right", "1"): "k0", ("right", "2"): "k0", ("right", "3"): "k7"}


def test_empty_rosters_give_no_people_and_even_evidence(spark):
    feed, registry = feed_rows(spark, []), registry_rows(spark, [])
    assert linkage.resolve_people(feed, registry).isEmpty()
    evidence = linkage.attribute_evidence(feed, registry)
    assert {tuple(r)[1:] for r in evidence.collect()} == {(0.5, 0.5, 0.0, 0.0)}
    assert linkage.link_by_evidence(feed, registry, evidence).isEmpty()


def test_evidence_is_learned_from_matched_people(spark):
    feed = feed_rows(spark, [{"emd5": "a", "sex": "F"}, {"emd5": "a", "sex": "F"}, {"emd5": "b", "sex": "M"}, {"emd5": EMPTY_MAIL, "sex": "M"}, {"emd5": "c", "sex": ""}])
    registry = registry_rows(spark, [{"person_id": 1, "emd5": "a", "sex": "F"}, {"person_id": 2, "emd5": "b", "sex": "F"}, {"person_id": 3, "emd5": EMPTY_MAIL, "sex": "M"}])
    sex = {r.attribute: r for r in linkage.attribute_evidence(feed, registry).collect()}["sex"]
    # Of 3 pairs with a common key 2 agree; of all 12 pairs, 2 x 2 agree on F and 2 on M.
    m, u = 3 / 5, 7 / 14
    assert tuple(sex)[1:] == pytest.approx((m, u, math.log2(m / u), math.log2((1 - m) / (1 - u))))


def test_evidence_shuffles_short_digests(spark):
    # Made-up records of long addresses and keys; a key and value run together to the same text as another.
    people = [{"emd5": f"{n:0500}", "address": f"{n:0500}"} for n in range(2000)] + [{"emd5": "ab", "address": "c"}]
    feed, registry = feed_rows(spark, people), registry_rows(spark, [{"person_id": n, **p} for n, p in enumerate(people[:-1])] + [{"person_id": 9999, "emd5": "a", "address": "bc"}])
    evidence = linkage.attribute_evidence(feed, registry)
    address = {r.attribute: r for r in evidence.collect()}["address"]
    assert (address.m, address.u) == pytest.approx((2001 / 2002, 2001 / (2001 * 2001 + 2)))
    assert "md5(" in evidence._jdf.queryExecution().optimizedPlan().toString()


def test_candidates_agree_on_two_of_three(spark):
    ana = {"name": "Ana Ruiz", "address": "1 Elm St", "sex": "F"}
    feed = feed_rows(spark, [
        {"id": "1", "emd5": None, "birthdate": "1980-02-29", **ana},
        {"id": "1", "emd5": None, "birthdate": "1980-02-29", "job": "Cook", **ana},
        {"id": "2", "emd5": EMPTY_MAIL, "birthdate": "1999-01-01", **ana},
        {"id": "3", "emd5": "known", "birthdate": "1980-02-29", **ana},
    ])
    registry = registry_rows(spark, [
        {"person_id": 1, "emd5": "known", "birthdate": BORN, "job": "Cook", **ana},
        {"person_id": 2, "emd5": EMPTY_MAIL, "birthdate": BORN, **ana, "name": "Ann Ruiz"},
        {"person_id": 3, "emd5": None, "birthdate": None, **ana, "address": "2 Elm St"},
    ])
    weights = {"name": (16.0, -1.0), "birthdate": (8.0, -2.0), "address": (4.0, -3.0), "sex": (1.0, -4.0), "job": (2.0, -5.0), "company": (32.0, -6.0)}
    evidence = spark.createDataFrame([(a, *w) for a, w in weights.items()], "attribute string, agree_weight double, differ_weight double")
    got = {(r.left_id, r.left_emd5, r.person_id): r.score for r in linkage.link_by_evidence(feed, registry, evidence).collect()}
    assert got == {("1", None, 1): 31.0, ("1", None, 2): 12.0, ("2", EMPTY_MAIL, 1): 19.0}


def test_a_key_of_many_records_is_split_over_tasks(spark, tight_skew):
    i = F.col("id")
    key = F.when(i % 3 == 0, "hot").otherwise(F.md5(i.cast("string")))
    feed = spark.range(60_000).select(F.sha2(i.cast("string"), 512).alias("id"), key.alias("emd5"), F.concat(F.lit("Name "), F.md5((i % 900).cast("string"))).alias("name"), F.lit("1980-02-29").alias("birthdate"))
    resolved = linkage.resolve_people(feed, registry_rows(spark, [{"person_id": 1, "emd5": "hot"}]))
    assert len(resolved.collect()) == 60_001
    assert "skew=true" in resolved._jdf.queryExecution().executedPlan().toString()
