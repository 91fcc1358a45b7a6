"""Feed ingestion on generated responses against a plain Python reading of the same bodies."""

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.schema import FEED_FIELDS
from rollcall.sources import feed_pages as fp

T0 = dt.datetime(2026, 3, 2)
TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=8)
VALUE = st.one_of(st.none(), TEXT, st.integers(-(10**12), 10**12), st.booleans())
RECORD = st.dictionaries(st.sampled_from(FEED_FIELDS + ("phone",)), VALUE, max_size=9)


@st.composite
def body(draw):
    """A made-up response body: good, cut off mid-record on purpose, an error object, blank, or bad rows."""
    kind = draw(st.sampled_from(["good", "good", "good", "cut", "error", "empty", "not_object_rows"]))
    records = draw(st.lists(RECORD, max_size=4))
    doc = {"rows": records, "num_rows": draw(st.integers(0, 5))}
    if draw(st.booleans()):
        doc = {"num_rows": doc["num_rows"], "rows": records}
    text = json.dumps(doc, indent=draw(st.sampled_from([None, 1])), ensure_ascii=draw(st.booleans()))
    if kind == "cut":
        return text[: draw(st.integers(1, max(1, len(text) - 2)))]
    if kind == "error":
        return '{"error":"busy"}'
    if kind == "empty":
        return draw(st.sampled_from(["", "  ", None]))
    if kind == "not_object_rows":
        return json.dumps({"rows": [1, "x"]})
    return text


PAGES = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 50), st.sampled_from([200, 200, 200, 503]), body()), max_size=8)


def python_good(status, text):
    if status != 200 or text is None or not text.strip(" \t\n\r"):
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("rows"), list):
        return None
    if not all(isinstance(r, dict) for r in doc["rows"]):
        return None
    return doc["rows"]


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PAGES)
def test_ingest_matches_python(spark, pages):
    rows = [(i + 1, u, T0 + dt.timedelta(minutes=m), s, b) for i, (u, m, s, b) in enumerate(pages)]
    df = spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, status int, body string")
    latest = {}
    for fid, url, at, status, text in rows:
        recs = python_good(status, text)
        if recs is not None and (url not in latest or (at, fid) > latest[url][0]):
            latest[url] = ((at, fid), recs)
    want = Counter(tuple(as_text(r.get(f)) for f in FEED_FIELDS) for _, recs in latest.values() for r in recs)
    got = Counter(tuple(r) for r in fp.ingest(df).collect())
    assert got == want
    bad = {r.fetch_id for r in fp.quarantine(df).collect()}
    assert bad == {fid for fid, _, _, status, text in rows if python_good(status, text) is None}
