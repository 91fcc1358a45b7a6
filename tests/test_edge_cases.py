"""Duplicates, NULLs, case and escaping on a small hand-made pair of rosters."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall.operators import align, compare, keys, profiles
from rollcall.operators.shape import prefix_columns
from rollcall.sinks.files import read_csv, write_single_csv

SCHEMA = "emd5 string, job string, company string, name string"

# Made-up (key, job, company) records of each side; NULL keys never match.
LEFT = [
    ("a", "Chef", "Acme"),
    ("b", "Chef", "Acme"),
    ("c", "Pilot", "Aero"),
    ("c", "Nurse", "Care, Inc"),
    ("d", "Clerk", "One"),
    ("d", "Clerk", "Two"),
    ("e", None, "Acme"),
    ("f", "Tutor", 'The "Hub"'),
    ("g", "chef", "Acme"),
    (None, "Ghost", "Acme"),
]
RIGHT = [
    ("b", "Chef", "Bistro"),
    ("c", "Judge", "Court"),
    ("d", "Clerk", "Three"),
    ("d", "Clerk", "Four"),
    ("e", None, "Acme"),
    ("f", "Actor", None),
    ("g", "Chef", "Acme"),
    ("h", "Baker", "Oven"),
    ("h", "Baker", "Oven"),
    (None, "Ghost", "Acme"),
]

PAIRS = {
    "b": ('[{"Chef":"Acme"}]', '[{"Chef":"Bistro"}]'),
    "c": ('[{"Nurse":"Care, Inc"},{"Pilot":"Aero"}]', '[{"Judge":"Court"},{"Judge":"Court"}]'),
    "d": (
        '[{"Clerk":"One"},{"Clerk":"One"},{"Clerk":"Two"},{"Clerk":"Two"}]',
        '[{"Clerk":"Four"},{"Clerk":"Four"},{"Clerk":"Three"},{"Clerk":"Three"}]',
    ),
    "e": ("[]", "[]"),
    "f": ('[{"Tutor":"The \\"Hub\\""}]', "[]"),
    "g": ('[{"chef":"Acme"}]', '[{"Chef":"Acme"}]'),
}


def frame(spark, rows):
    return spark.createDataFrame([(k, j, c, f"name-{i}") for i, (k, j, c) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def sides(spark):
    return frame(spark, LEFT), frame(spark, RIGHT)


def test_profile_pairs(sides):
    got = {r.emd5: (r.left_json, r.right_json) for r in profiles.profile(*sides, multiplicity="pairs").collect()}
    assert got == PAIRS


def test_profile_records(sides):
    got = {r.emd5: (r.left_json, r.right_json) for r in profiles.profile(*sides, multiplicity="records").collect()}
    want = dict(PAIRS)
    want["c"] = ('[{"Nurse":"Care, Inc"},{"Pilot":"Aero"}]', '[{"Judge":"Court"}]')
    want["d"] = ('[{"Clerk":"One"},{"Clerk":"Two"}]', '[{"Clerk":"Four"},{"Clerk":"Three"}]')
    assert got == want


def test_every_profile_value_parses_as_a_json_array(sides):
    for r in profiles.profile(*sides).collect():
        for text in (r.left_json, r.right_json):
            assert isinstance(json.loads(text), list)


def test_metrics(sides):
    m = compare.metrics(*sides).first()
    assert (m.n_both, m.n_left_only, m.n_right_only, m.same_attribute_rows, m.null_key_rows) == (6, 1, 1, 5, 2)
    assert m.pct_different == pytest.approx(100 / 6)
    assert m.pct_different_keys == pytest.approx(400 / 6)


def test_percent_can_be_negative_with_repeated_keys(sides):
    left, right = (s.where(F.col("emd5") == "d") for s in sides)
    m = compare.metrics(left, right).first()
    assert m.pct_different == pytest.approx(-300.0)
    assert m.pct_different_keys == pytest.approx(0.0)


def test_percent_is_null_without_shared_keys(sides):
    left, right = (s.where(F.col("emd5").isin("a", "h")) for s in sides)
    m = compare.metrics(left, right).first()
    assert (m.n_both, m.pct_different, m.pct_different_keys) == (0, None, None)


def test_overlap_and_swapping_sides(sides):
    o = keys.overlap_counts(*sides).first()
    s = keys.overlap_counts(*reversed(sides)).first()
    assert (o.n_both, o.n_left_only, o.n_right_only) == (6, 1, 1)
    assert (s.n_both, s.n_left_only, s.n_right_only) == (o.n_both, o.n_right_only, o.n_left_only)


def test_null_jobs_never_match_and_case_matters(sides):
    left, right = sides
    same = align.same_attribute(prefix_columns(left), right).collect()
    assert sorted(r.emd5 for r in same) == ["b", "d", "d", "d", "d"]
    different = align.different_attribute(prefix_columns(left), right).collect()
    assert {r.emd5 for r in different} == {"c", "e", "f", "g"}


def test_full_outer_join_parts(sides):
    left, right = sides
    aligned = align.align(prefix_columns(left), right)
    # 10 matched pairs, a, h twice, and one NULL-key record per side.
    assert aligned.count() == 15
    # The NULL-key records are the only rows with no key on either side.
    assert aligned.where(F.col("emd5").isNull() & F.col("left_emd5").isNull()).count() == 2


def test_csv_lines(spark, sides):
    path = tempfile.mkdtemp(prefix="rollcall-test-") + "/export"
    prof = profiles.profile(*sides)
    write_single_csv(prof, path, order_by=["emd5"])
    write_single_csv(prof, path, order_by=["emd5"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert 'b,"[{\\"Chef\\":\\"Acme\\"}]","[{\\"Chef\\":\\"Bistro\\"}]"' in lines
    assert "e,[],[]" in lines
    back = read_csv(spark, path, "emd5 string, left_json string, right_json string")
    assert {r.emd5: (r.left_json, r.right_json) for r in back.collect()} == PAIRS


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up values that need quoting or escaping in CSV and JSON.
    rows = [
        ("k1", 'quote " inside', "back\\slash"),
        ("k2 ", " lead and trail ", ""),
        ("", "comma, and\nnewline", '\\"mixed\\"'),
    ]
    df = spark.createDataFrame(rows, "emd5 string, left_json string, right_json string")
    path = tempfile.mkdtemp(prefix="rollcall-test-") + "/export"
    write_single_csv(df, path)
    back = read_csv(spark, path, "emd5 string, left_json string, right_json string")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_json_entry_escaping(spark):
    # Made-up job and company values covering the escaping rules.
    rows = [("a/b", "Zoë\tTab"), ('Say "hi"', "C:\\path"), ("", ""), ("x", None)]
    df = spark.createDataFrame([("k", j, c) for j, c in rows], "emd5 string, job string, company string")
    out = [r.entry for r in profiles.entries(df).collect()]
    assert out[0] == '{"a/b":"Zoë\\tTab"}'
    assert out[1] == '{"Say \\"hi\\"":"C:\\\\path"}'
    assert out[2] == '{"":""}'
    assert out[3] is None
    for text, (j, c) in zip(out[:3], rows[:3]):
        assert json.loads(text) == {j: c}
