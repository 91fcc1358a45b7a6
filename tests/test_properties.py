"""Laws checked on generated rosters against plain Python brute force."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.operators import compare, keys, profiles

KEYS = st.sampled_from(["k1", "k2", "K1", "k1 ", "k3", "", None])
JOBS = st.sampled_from(["Chef", "chef", 'Co "X"', "a\\b", "Zoë", "", None])
RECORDS = st.lists(st.tuples(KEYS, JOBS, JOBS), min_size=0, max_size=12)
SCHEMA = "emd5 string, job string, company string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_metrics(left, right):
    lk = {k for k, _, _ in left if k is not None}
    rk = {k for k, _, _ in right if k is not None}
    both = lk & rk
    same = sum(1 for a in left for b in right if a[0] is not None and a[0] == b[0] and a[1] is not None and a[1] == b[1])
    same_keys = {a[0] for a in left for b in right if a[0] is not None and a[0] == b[0] and a[1] is not None and a[1] == b[1]}
    nulls = sum(1 for r in left + right if r[0] is None)
    pct = None if not both else (len(both) - same) / len(both) * 100
    pct_k = None if not both else (len(both) - len(same_keys)) / len(both) * 100
    return len(both), len(lk - rk), len(rk - lk), same, nulls, pct, pct_k


def entry(job, company):
    if job is None or company is None:
        return None
    return json.dumps({job: company}, ensure_ascii=False, separators=(",", ":"))


def brute_profile(left, right):
    out = {}
    for k in {a[0] for a in left} & {b[0] for b in right} - {None}:
        pairs = [(a, b) for a in left for b in right if a[0] == k and b[0] == k]
        le = sorted(e for e in (entry(a[1], a[2]) for a, _ in pairs) if e is not None)
        re_ = sorted(e for e in (entry(b[1], b[2]) for _, b in pairs) if e is not None)
        out[k] = ("[" + ",".join(le) + "]", "[" + ",".join(re_) + "]")
    return out


def close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) < 1e-9


@SETTINGS
@given(RECORDS, RECORDS)
def test_metrics_equal_brute_force(spark, left, right):
    l, r = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    got = tuple(compare.metrics(l, r).first())
    want = brute_metrics(left, right)
    assert got[:5] == want[:5]
    assert close(got[5], want[5]) and close(got[6], want[6])


@SETTINGS
@given(RECORDS, RECORDS)
def test_overlap_laws(spark, left, right):
    l, r = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    o = keys.overlap_counts(l, r).first()
    s = keys.overlap_counts(r, l).first()
    t = keys.key_totals(l.repartition(3), r.repartition(2)).first()
    assert o.n_both + o.n_left_only == t.left_keys
    assert (s.n_both, s.n_left_only, s.n_right_only) == (o.n_both, o.n_right_only, o.n_left_only)
    assert t.either_keys == o.n_both + o.n_left_only + o.n_right_only


@SETTINGS
@given(RECORDS, RECORDS)
def test_profile_equals_brute_force_and_parses(spark, left, right):
    l, r = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    got = {row.emd5: (row.left_json, row.right_json) for row in profiles.profile(l, r).collect()}
    assert got == brute_profile(left, right)
    for lj, rj in got.values():
        assert isinstance(json.loads(lj), list) and isinstance(json.loads(rj), list)


@SETTINGS
@given(RECORDS, RECORDS)
def test_records_profile_keeps_one_entry_per_record(spark, left, right):
    l, r = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    for row in profiles.collect_per_key(l, r).collect():
        want = Counter(e for e in (entry(j, c) for k, j, c in left if k == row.emd5) if e is not None)
        assert Counter(row.left_entries) == want
        assert row.left_rows == sum(1 for k, _, _ in left if k == row.emd5)
