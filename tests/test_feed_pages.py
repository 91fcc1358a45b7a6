"""Classification and unwrapping of raw feed responses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.sources import feed_pages as fp

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

# Made-up responses: (fetch_id, url, minutes after T0, status, body).
PAGES = [
    (1, "u1", 0, 200, '{"rows":[{"id":1,"job":"A","x":2},{"id":2}],"num_rows":2}'),
    (2, "u2", 1, 200, '{\n "num_rows": 1,\n "rows": [\n  {"id": "7", "name": "\\u00e9lan", "job": null, "sex": true}\n ]\n}'),
    (3, "u3", 2, 200, '{"rows":[],"num_rows":0}'),
    (4, "u4", 3, 200, '{"rows":[{"id":1},{"id":'),
    (5, "u5", 4, 200, '{"error":"busy"}'),
    (6, "u6", 5, 503, '{"error":"busy"}'),
    (7, "u7", 6, 502, "<html><body>Bad Gateway</body></html>"),
    (8, "u8", 7, 504, None),
    (9, "u9", 8, 200, "   "),
    (10, "u10", 9, 200, '{"rows":[1,2]}'),
    (11, "u11", 10, 200, '{"rows":"abc"}'),
    (12, "u12", 11, 200, "<html>oops</html>"),
    (13, "u1", 20, 200, '{"rows":[{"id":3,"job":"B"}],"num_rows":5}'),
    (14, "u1", -30, 200, '{"rows":[{"id":4,"job":"late"}]}'),
    (15, "u3", 30, 503, ""),
    (16, "u13", 12, 200, '{"rows":[{"id":9}]} trailing'),
    (17, "u14", 13, 200, '{"rows":[{"id":5},null]}'),
    (18, "u2", 1, 200, '{"rows":[{"id":"8"}],"num_rows":1}'),
    (19, "u15", 14, 200, '{"rows":[{"id":6}]} {"rows":[]}'),
    (20, "u16", 15, 200, '  {"rows":[{"id":7}]}\n'),
]

REASONS = {
    4: "malformed",
    5: "no_rows",
    6: "http_status",
    7: "http_status",
    8: "http_status",
    9: "empty_body",
    10: "no_rows",
    11: "no_rows",
    12: "malformed",
    15: "http_status",
    16: "malformed",
    17: "no_rows",
    19: "malformed",
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(f, u, T0 + dt.timedelta(minutes=m), s, b) for f, u, m, s, b in PAGES]
    return spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, status int, body string")


def test_quarantine_reasons(pages):
    got = {r.fetch_id: r.reason for r in fp.quarantine(pages).collect()}
    assert got == REASONS


def test_good_fetches_are_the_rest(pages):
    good = {r.fetch_id for r in fp.good_fetches(pages).collect()}
    assert good == {f for f, *_ in PAGES} - set(REASONS)


def test_unwrap_fields(pages):
    recs = {(r.fetch_id, r.position): r for r in fp.unwrap_envelopes(pages).collect()}
    assert recs[(1, 0)].id == "1" and recs[(1, 0)].job == "A"
    assert recs[(1, 1)].id == "2" and recs[(1, 1)].job is None
    r = recs[(2, 0)]
    assert (r.id, r.name, r.job, r.sex) == ("7", "élan", None, "true")
    assert not any(f == 3 for f, _ in recs)


def test_latest_fetch_per_url(pages):
    got = {r.url: (r.fetch_id, r.n_good) for r in fp.latest_fetch_per_url(pages).collect()}
    # u1: fetch 13 is latest; 14 arrived late with an earlier stamp.  u2: tie on time, larger id wins.
    assert got["u1"] == (13, 3)
    assert got["u2"] == (18, 2)
    assert got["u3"] == (3, 1)
    assert "u4" not in got and "u6" not in got


def test_ingest_reads_each_url_once(pages):
    ids = sorted(r.left_id for r in fp.ingest(pages).collect())
    assert ids == ["3", "7", "8"]


def test_envelope_row_count_check(pages):
    got = {r.fetch_id: (r.num_rows, r.row_count) for r in fp.envelope_row_count_check(pages).collect()}
    assert got == {13: (5, 1), 14: (None, 1), 20: (None, 1)}


def page(spark, bodies):
    rows = [(i, f"u{i}", T0, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, status int, body string")


def test_text_after_the_value_is_malformed(spark):
    # Made-up bodies; in the first, the body's own bracket could close an added one.
    bodies = ['{"rows":[{"id":1}]}] garbage', '{"rows":[{"id":1}]}]', '{"rows":[]},{"rows":[]}', '{"rows":[]} // note', '{"rows":[{"id":1}]} \t\r\n']
    reasons = {r.fetch_id: r.reason for r in fp.quarantine(page(spark, bodies)).collect()}
    assert reasons == dict.fromkeys(range(4), "malformed")


def test_only_strict_json_is_good(spark):
    # Made-up bodies with the reason that each is set aside for.
    bodies = {
        "{'rows':[{'id':1}]}": "malformed",
        """{"rows":[{"id":1}],'num_rows':1}""": "malformed",
        '{"rows":[{"name":"a\tb"}]}': "malformed",
        '{"rows":[{"name":"\\x"}]}': "malformed",
        '{"rows":[{"id":01}]}': "malformed",
        '{"rows":[{"id":NaN}]}': "malformed",
        '{"rows":[{"id":1},]}': "malformed",
        '{"error":"a\tb"}': "malformed",
        "{'error':1}": "malformed",
        "null": "no_rows",
        " 5 ": "no_rows",
        '"text"': "no_rows",
        "[{}]": "no_rows",
        '{"rows":null}': "no_rows",
    }
    reasons = {r.fetch_id: r.reason for r in fp.quarantine(page(spark, list(bodies) + ['{"rows":[{"name":"it\'s"}]}'])).collect()}
    assert reasons == dict(enumerate(bodies.values()))


def test_nested_values_keep_their_numbers(spark):
    body = '{"rows":[{"address":{"a":1.50,"b":["x",2e3]},"id":1.50,"job":"\\u0001","name":"1.50"}]}'
    got = fp.unwrap_envelopes(page(spark, [body])).first()
    assert (got.address, got.id, got.job, got.name) == ('{"a":1.50,"b":["x",2e3]}', "1.50", "\1", "1.50")


def test_repeated_members_and_exact_numbers(spark):
    # Made-up records with all forms of numbers, beside text that looks like them.
    digits = "123456789012345678901234567890123456789012345678"
    values = ["1.50", "1e3", "-0.0", "1.0", "2E-7", digits, "12", "true"]
    records = ", ".join(f'{{"id": {v}, "id": {v}, "job": "a \\" : 1.50, \\\\", "name": "n:1.50"}}' for v in values)
    got = fp.unwrap_envelopes(page(spark, [f'{{"num_rows":8,"num_rows":8,"rows":[{records}]}}'])).orderBy("position").collect()
    assert [r.id for r in got] == values
    assert {(r.job, r.name) for r in got} == {('a " : 1.50, \\', "n:1.50")}


def test_a_very_large_page_is_good(spark):
    # 150 MB in one made-up page.
    record = '{"id":1,"name":"' + "x" * 1000 + '"}'
    records = F.array_repeat(F.lit(record), F.col("id").cast("int") + 150_000)
    body = F.concat(F.lit('{"rows":['), F.array_join(records, ","), F.lit("]}"))
    pages = spark.range(1).select(
        F.col("id").alias("fetch_id"), F.lit("u").alias("url"), F.lit(T0).alias("fetched_at"), F.lit(200).alias("status"), body.alias("body")
    )
    assert fp.quarantine(pages).count() == 0
    assert fp.ingest(pages).count() == 150_000
