"""Streaming jobs equal their batch results, also after a stop and restart."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall.operators import compare, profiles
from rollcall.plans.tables import feed_pages, feed_people, registry_people
from rollcall.sources import feed_pages as fp
from rollcall.streaming.common import dealt
from rollcall.streaming.ingest import current_roster, ingest_stream, read_quarantine
from rollcall.streaming.metrics import latest_metrics, metrics_stream
from rollcall.streaming.profiles import current_profile, profile_stream
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return str(data_dir() / "sf0.001")


def split_files(df, order_by, files=4):
    path = tempfile.mkdtemp(prefix="rollcall-test-") + "/source"
    df.repartitionByRange(files, order_by).sortWithinPartitions(order_by).write.parquet(path)
    return path


def run_in_two_parts(spark, src, schema, start):
    """One micro-batch, stop, then restart from the checkpoint and drain the rest."""
    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    for trigger in ({"once": True}, {"availableNow": True}):
        running = start(stream(), trigger)
        for q in running if isinstance(running, list) else [running]:
            q.awaitTermination()


def test_ingest_stream_restart(spark, tables):
    pages = feed_pages(spark, tables)
    base = tempfile.mkdtemp(prefix="rollcall-test-")
    src = split_files(pages, "fetch_id")
    run_in_two_parts(
        spark, src, pages.schema,
        lambda s, trig: ingest_stream(s, f"{base}/roster", f"{base}/quarantine", f"{base}/ck", trig),
    )
    assert rows_of_spark(current_roster(spark, f"{base}/roster")) == rows_of_spark(fp.ingest(pages))
    assert rows_of_spark(read_quarantine(spark, f"{base}/quarantine")) == rows_of_spark(fp.quarantine(pages))


def test_a_newer_page_without_records_replaces_an_older_one(spark):
    # Made-up fetches, one for each micro-batch.
    schema = "fetch_id bigint, url string, fetched_at timestamp, status int, body string"
    t = dt.datetime(2026, 3, 2)
    fetches = [(1, "a", t, 200, '{"rows":[{"id":1}]}'), (2, "b", t, 200, '{"rows":[{"id":2}]}'), (3, "a", t + dt.timedelta(hours=1), 200, '{"rows":[]}')]
    fetches.append((4, "a", t - dt.timedelta(hours=1), 200, '{"rows":[{"id":4}]}'))
    base = tempfile.mkdtemp(prefix="rollcall-test-")
    src = split_files(spark.createDataFrame(fetches, schema), "fetch_id")
    run_in_two_parts(spark, src, schema, lambda s, trig: ingest_stream(s, f"{base}/roster", f"{base}/quarantine", f"{base}/ck", trig))
    assert [r.left_id for r in current_roster(spark, f"{base}/roster").collect()] == ["2"]


def test_metrics_stream_restart(spark, tables):
    feed, reg = feed_people(spark, tables), registry_people(spark, tables)
    base = tempfile.mkdtemp(prefix="rollcall-test-")
    src = split_files(feed, "id")
    run_in_two_parts(
        spark, src, feed.schema,
        lambda s, trig: metrics_stream(s, reg, f"{base}/metrics", f"{base}/ck", f"{base}/right", trigger=trig),
    )
    assert rows_of_spark(latest_metrics(spark, f"{base}/metrics")) == rows_of_spark(compare.metrics(feed, reg))


def test_profile_stream_restart(spark, tables):
    feed, reg = feed_people(spark, tables), registry_people(spark, tables)
    base = tempfile.mkdtemp(prefix="rollcall-test-")
    src = split_files(feed, "id")
    run_in_two_parts(
        spark, src, feed.schema,
        lambda s, trig: profile_stream(s, reg, f"{base}/profile", f"{base}/counts", f"{base}/ck", f"{base}/right", trigger=trig),
    )
    got = current_profile(spark, f"{base}/profile")
    assert rows_of_spark(got) == rows_of_spark(profiles.profile(feed, reg))
    assert got.count() == got.select("emd5").distinct().count()


def test_lists_of_shared_keys_need_no_lookup_of_the_keys(spark):
    counts = spark.createDataFrame([("a", "x", 2, 0), ("a", None, 1, 1), ("a", "y", 1, 3), ("b", "x", 0, 1), ("b", "z", 1, 0)], "emd5 string, entry string, m bigint, n bigint")
    lists = profiles.lists_of_shared(counts)
    assert rows_of_spark(lists.select("emd5", "left_rows", "right_rows", "left_list", "right_list")) == rows_of_spark(
        profiles.lists_from_counts(counts).select("emd5", "left_rows", "right_rows", "left_list", "right_list")
    )
    assert lists._jdf.queryExecution().executedPlan().toString().count("Join") == 0


def test_a_micro_batch_does_not_move_the_fixed_table(spark):
    fixed = dealt(spark.range(1_000).select(F.col("id").cast("string").alias("emd5")), "emd5")
    batch = spark.range(0, 2_000, 3).select(F.col("id").cast("string").alias("emd5"))
    both = batch.join(fixed.hint("merge"), "emd5")
    assert both._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1
    assert both.count() == 334
    fixed.unpersist()


def test_a_key_of_many_records_is_spread_over_the_state(spark, tmp_path):
    i = F.col("id")
    rows = spark.range(3_000).select(F.when(i % 3 > 0, "hot").otherwise(F.md5(i.cast("string"))).alias("emd5"), F.lit("Cook").alias("job"), i.cast("string").alias("name"))
    rows.repartition(2).write.parquet(f"{tmp_path}/feed")
    registry = spark.createDataFrame([("hot", "Cook"), ("other", "Cook")], "emd5 string, job string")
    feed = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed")
    metrics_stream(feed, registry, f"{tmp_path}/metrics", f"{tmp_path}/check", f"{tmp_path}/right", trigger={"availableNow": True}).awaitTermination()
    row = latest_metrics(spark, f"{tmp_path}/metrics").first()
    assert (row.n_both, row.n_left_only, row.n_right_only, row.same_attribute_rows) == (1, 1_000, 1, 2_000)
    state = [spark.read.format("statestore").option("operatorId", k).load(f"{tmp_path}/check") for k in range(4)]
    held = [s.where("key.emd5 = 'hot'").select("partition_id").distinct().count() for s in state]
    assert sorted(held)[:2] == [1, 1] and sorted(held)[2] > 4
