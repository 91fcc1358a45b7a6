"""What changed between two loads: laws on the tables, and stored tables that are brought up to date."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from rollcall.operators import changes, compare, history, profiles
from rollcall.plans.tables import feed_pages, feed_people, read_table, registry_people
from rollcall.sources import feed_roster, stored_table
from rollcall.sources.stored_table import StoredTable, newest_by
from rollcall.streaming.ingest import compact_roster, current_roster, ingest_stream
from rollcall.streaming.profiles import PROFILE_SCHEMA, compact_profiles, current_profile, profile_stream
from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tests.test_streaming import split_files

PAGES = "fetch_id bigint, url string, fetched_at timestamp, status int, body string"


@pytest.fixture(scope="module")
def loads(spark):
    d = str(data_dir() / "sf0.001")
    return [read_table(spark, d, f"{name}_before") for name in ("feed_people", "registry_people")], [feed_people(spark, d), registry_people(spark, d)]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="rollcall-test-")


def test_moves_add_up_to_the_metrics(loads):
    before, after = loads
    rows = changes.moves(changes.entry_history(*before, *after)).collect()
    metrics = compare.metrics(*after).first()
    total = lambda state: sum(r.n_people for r in rows if r.state_after == state)
    assert (total("both"), total("left"), total("right")) == (metrics.n_both, metrics.n_left_only, metrics.n_right_only)


def test_exchanging_the_loads_exchanges_the_counts(loads):
    before, after = loads
    forth = changes.profile_changes(changes.entry_history(*before, *after)).collect()
    back = changes.profile_changes(changes.entry_history(*after, *before)).collect()
    assert forth and {(*r[:3], r.n_after, r.n_before) for r in forth} == {tuple(r) for r in back}


def test_history_gives_back_every_load(spark, loads):
    table = StoredTable(spark, scratch(), "person_id bigint, emd5 string, name string, job string, company string, " + ", ".join(history.VERSION))
    states = [load[1].select("person_id", "emd5", "name", "job", "company") for load in loads]
    for number, state in enumerate((*states, states[1], states[0]), start=1):  # the third changes nothing, the fourth goes back
        history.add_load(table, state, "person_id", number)
        if number == 2:
            second = rows_of_spark(history.versions(table, "person_id"))
        if number == 3:
            assert rows_of_spark(history.versions(table, "person_id")) == second
    for number, state in ((1, states[0]), (2, states[1]), (3, states[1]), (4, states[0])):
        assert rows_of_spark(history.as_of(table, "person_id", number)) == rows_of_spark(state)


def crawl(spark, fetches):
    """Made-up fetches: url, ids of the page's records (None: an error)."""
    body = lambda ids: None if ids is None else '{"rows":[' + ",".join(f'{{"id":{i}}}' for i in ids) + "]}"
    rows = [(k, url, dt.datetime(2026, 3, 2), 503 if ids is None else 200, body(ids)) for k, (url, ids) in enumerate(fetches)]
    return spark.createDataFrame(rows, PAGES)


def test_a_later_crawl_replaces_only_pages_fetched_well(spark):
    out = scratch()
    table = feed_roster.roster_table(spark, f"{out}/roster")
    feed_roster.add_crawl(table, crawl(spark, [("kept", [1, 1]), ("failed", [2]), ("emptied", [3]), ("edited", [4, 5, 5]), ("moved", [6, 7])]), f"{out}/q0")
    later = feed_roster.add_crawl(table, crawl(spark, [("failed", None), ("emptied", []), ("edited", [5, 8]), ("moved", [7, 6]), ("new", [9])]), f"{out}/q1")
    changed = {(r.url, r.left_id): (r.rows_before, r.rows_after) for r in feed_roster.changed_records(table, later).collect()}
    assert changed == {("emptied", "3"): (1, 0), ("edited", "4"): (1, 0), ("edited", "5"): (2, 1), ("edited", "8"): (0, 1), ("new", "9"): (0, 1)}
    want = [("edited", "5"), ("edited", "8"), ("failed", "2"), ("kept", "1"), ("kept", "1"), ("moved", "6"), ("moved", "7"), ("new", "9")]
    current = lambda: sorted((r.url, r.left_id) for r in feed_roster.records_at(table).collect())
    assert current() == want
    assert [(r.url, r.reason) for r in spark.read.parquet(f"{out}/q1").collect()] == [("failed", "http_status")]
    table.compact(feed_roster.newest_pages)
    assert current() == want


def test_profile_updates_lead_from_the_earlier_to_the_later_profile(spark):
    d, out = str(data_dir() / "sf0.001"), scratch()
    table, registry = feed_roster.roster_table(spark, f"{out}/roster"), registry_people(spark, d)
    for number, name in enumerate(("feed_pages", "feed_recrawl")):
        feed_roster.add_crawl(table, read_table(spark, d, name), f"{out}/q{number}")
    before, after = feed_roster.records_at(table, 0), feed_roster.records_at(table)
    keys = feed_roster.changed_records(table, 1).selectExpr("left_emd5 as emd5")
    updates = changes.profile_updates(before, after, registry, keys)
    stored = StoredTable(spark, f"{out}/profile", PROFILE_SCHEMA)
    stored.add(profiles.profile(before, registry, **changes.LEFT_NAMES), 0)
    want = rows_of_spark(profiles.profile(after, registry, **changes.LEFT_NAMES))
    for epoch in (1, 2):  # applying them again changes nothing
        stored.add(updates.drop("change"), epoch)
        assert rows_of_spark(current_profile(spark, f"{out}/profile")) == want


def files(path: str) -> int:
    return sum(1 for p in Path(path).rglob("*.parquet") if p.is_file())


def test_compaction_keeps_what_readers_see(spark):
    table = StoredTable(spark, scratch(), "k string, v int")
    newest = newest_by("k")
    assert table.read().collect() == [] and table.compact(newest) == []
    for epoch in range(4):
        table.add(spark.createDataFrame([("a", epoch), (f"b{epoch}", 1)], "k string, v int"), epoch)
    earlier, many = rows_of_spark(newest(table.read())), files(table.path)
    assert table.compact(newest) == [] and rows_of_spark(newest(table.read())) == earlier and files(table.path) < many
    few = files(table.path)
    table.compact(newest)
    table.add(spark.createDataFrame([("a", -1)], "k string, v int"), 3)  # a replay of a compacted increment
    assert rows_of_spark(newest(table.read())) == earlier and files(table.path) == few
    # An interrupted compaction has no completion marker.
    Path(f"{table.path}/states/epoch=9").mkdir()
    assert rows_of_spark(newest(table.read())) == earlier


def test_compaction_leaves_folders_of_earlier_runs(spark, monkeypatch):
    table = StoredTable(spark, scratch(), "k string, v int")
    table.add(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    monkeypatch.setattr(stored_table, "_written", set())
    assert table.compact(newest_by("k")) == [f"{table.path}/increments/epoch=0"]
    assert Path(f"{table.path}/increments/epoch=0").is_dir() and table.read().count() == 1


def test_streams_resume_after_compactions(spark):
    d, base = str(data_dir() / "sf0.001"), scratch()
    feed, pages, registry = feed_people(spark, d), feed_pages(spark, d), registry_people(spark, d)
    sources = [(split_files(feed, "id"), feed.schema), (split_files(pages, "fetch_id"), pages.schema)]
    for trigger in ({"once": True}, {"availableNow": True}):
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src) for src, schema in sources]
        running = [profile_stream(streams[0], registry, f"{base}/profile", f"{base}/counts", f"{base}/ck1", f"{base}/right", trigger=trigger, compact_every=2)]
        running += ingest_stream(streams[1], f"{base}/roster", f"{base}/quarantine", f"{base}/ck2", trigger, compact_every=3)
        for q in running:
            q.awaitTermination()
        many = files(f"{base}/profile") + files(f"{base}/counts"), files(f"{base}/roster")
        compact_profiles(spark, f"{base}/profile", f"{base}/counts")
        compact_roster(spark, f"{base}/roster")
        assert files(f"{base}/profile") + files(f"{base}/counts") <= many[0] and files(f"{base}/roster") <= many[1]
    assert rows_of_spark(current_profile(spark, f"{base}/profile")) == rows_of_spark(profiles.profile(feed, registry))
    from rollcall.sources import feed_pages as fp

    assert rows_of_spark(current_roster(spark, f"{base}/roster")) == rows_of_spark(fp.ingest(pages))
