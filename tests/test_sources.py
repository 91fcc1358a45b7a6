"""Readers, snapshots, tables and the executor-side URL fetch."""

import io
import json
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.schema import FEED_FIELDS
from rollcall.sources import http
from rollcall.sources.files import read_json_records, read_parquet
from rollcall.sources.http import fetch_urls
from rollcall.sources.snapshot import is_complete, persisted, save_table, snapshot


def scratch() -> str:
    return tempfile.mkdtemp(prefix="rollcall-test-")


def test_json_records_with_fixed_schema(spark):
    folder = scratch()
    # Made-up records: numeric id, missing and extra fields, escapes.
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        json.dump([{"id": 12, "name": "Zoë \"Z\"", "x": 1}, {"id": "x7", "job": "a\\b\nc"}], fh)
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as fh:
        fh.write("[]")
    df = read_json_records(spark, f"{folder}/*.json")
    assert df.columns == list(FEED_FIELDS)
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert (rows[0].id, rows[0].name, rows[0].job) == ("12", 'Zoë "Z"', None)
    assert (rows[1].id, rows[1].job) == ("x7", "a\\b\nc")


def test_numbers_of_json_records_are_read_once(spark):
    path = os.path.join(scratch(), "a.json")
    # Made-up records whose numbers keep their text, in a file of many lines.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("[\n" + ",\n".join(f'{{"id": {n}, "sex": 1.50,\n "job": "a"}}' for n in range(20_000)) + "\n]\n")
    read = lambda: sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics() if s.getScheme() == "file")
    before = read()
    df = read_json_records(spark, path)
    assert df.where("sex = '1.50'").selectExpr("count(distinct id)").first()[0] == 20_000
    assert read() - before < 3 * os.path.getsize(path)
    assert df.count() == 20_000


def test_parquet_pattern_skips_markers(spark):
    folder = scratch() + "/snap"
    spark.range(10).repartition(3).write.parquet(folder)
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    assert read_parquet(spark, f"{folder}/*.parquet").count() == 10


def test_snapshot_miss_hit_refresh_and_incomplete(spark):
    path = scratch() + "/snap"
    calls = []

    def load(n):
        def f():
            calls.append(n)
            return spark.range(n)
        return f

    assert snapshot(spark, load(5), path, enabled=False).count() == 5
    assert not os.path.exists(path)
    assert snapshot(spark, load(5), path).count() == 5
    assert is_complete(spark, path)
    assert snapshot(spark, load(7), path).count() == 5
    assert calls == [5, 5]
    assert snapshot(spark, load(7), path, refresh=True).count() == 7
    assert calls == [5, 5, 7]
    # A stopped run leaves data without the completion marker: a miss.
    os.remove(os.path.join(path, "_SUCCESS"))
    assert snapshot(spark, load(3), path).count() == 3
    assert is_complete(spark, path)


def test_save_table_modes(spark):
    path = scratch() + "/table"
    df = spark.range(4).withColumnRenamed("id", "left_id")
    assert save_table(df, "rollcall_test_table", path).count() == 4
    with pytest.raises(Exception):
        save_table(df, "rollcall_test_table", path)
    assert save_table(df.union(df), "rollcall_test_table", path, mode="overwrite").count() == 8


def test_persisted_releases_everything(spark):
    a, b = spark.range(3), spark.range(4)
    with persisted(a, b) as (pa_, pb):
        assert pa_.count() + pb.count() == 7
        assert pa_.is_cached and pb.is_cached
    assert not a.is_cached and not b.is_cached


def test_fetch_urls_reads_every_body(spark):
    folder = scratch()
    # Made-up bodies, one cut off mid-record.
    bodies = {1: '{"rows":[{"id":1}],"num_rows":1}', 2: '{"rows":[{"id":', 3: "é ünïcode"}
    for k, body in bodies.items():
        with open(os.path.join(folder, f"{k}.json"), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    urls = spark.createDataFrame([(k, f"file://{folder}/{k}.json") for k in bodies], "fetch_id bigint, url string")
    got = {r.fetch_id: r.body for r in fetch_urls(urls, partitions=3).collect()}
    assert got == bodies


def test_fetch_urls_fails_on_unreachable_url(spark):
    urls = spark.createDataFrame([(1, f"file://{scratch()}/missing.json")], "fetch_id bigint, url string")
    with pytest.raises(Exception, match="cannot fetch"):
        fetch_urls(urls).collect()


def test_fetch_urls_fails_on_an_error_status_and_holds_few_bodies(monkeypatch):
    class Answer(io.BytesIO):
        status = 200

    asked = []

    def open_url(url, timeout):
        asked.append(url)
        answer = Answer(b"body of " + url.encode())
        answer.status = 503 if url == "busy" else 200
        return answer

    monkeypatch.setattr("urllib.request.urlopen", open_url)
    fetch = http._fetch_batches("url", 1.0, 4)
    found = fetch(iter([pa.RecordBatch.from_pydict({"url": [f"u{k}" for k in range(10)]})]))
    assert next(found).column("body").to_pylist() == [f"body of u{k}" for k in range(4)]
    assert len(asked) == 4
    assert sum(part.num_rows for part in found) == 6
    with pytest.raises(RuntimeError, match="503"):
        list(fetch(iter([pa.RecordBatch.from_pydict({"url": ["u", "busy"]})])))


def test_csv_export_in_several_ordered_files(spark):
    from rollcall.sinks.files import read_csv, write_single_csv

    path = scratch() + "/export"
    df = spark.range(1000).selectExpr("lpad(cast(id AS string), 4, '0') AS emd5", "'[]' AS left_json", "'[]' AS right_json")
    write_single_csv(df, path, order_by=["emd5"], files=4)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(parts) == 4
    keys = []
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as fh:
            keys += [line.split(",")[0] for line in fh.read().splitlines()]
    assert keys == sorted(keys) and len(keys) == 1000
    assert read_csv(spark, path, "emd5 string, left_json string, right_json string").count() == 1000


def _tasks(spark, group, run) -> list[int]:
    """How many tasks each stage had of the jobs that ``run`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    run()
    tracker = spark.sparkContext.statusTracker()
    infos = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return [info.numTasks for info in infos if info]


def test_one_csv_file_is_in_order_and_read_by_many_tasks(spark):
    from rollcall.sinks.files import read_csv, write_single_csv

    path, schema = scratch() + "/export", "emd5 string, left_json string"
    # Made-up rows; a backslash stands before a quote, and at a field's end.
    df = spark.range(20_000).selectExpr("md5(cast(id AS string)) AS emd5", r"""concat('["a\\"b\\', id, '\\')  AS left_json""")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        write_single_csv(df, path, order_by=["emd5"])
        assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
        back = read_csv(spark, path, schema)
        assert max(_tasks(spark, "read", lambda: back.write.format("noop").mode("overwrite").save())) > 2
        keys = [row.emd5 for row in spark.read.schema(schema).csv(path).coalesce(1).collect()]
        assert keys == sorted(keys)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_the_task_that_writes_one_csv_file_sorts_nothing(spark):
    from rollcall.sinks.files import _in_one_partition

    rows = _in_one_partition(spark.range(1000).selectExpr("1000 - id AS n"), ["n"])
    assert "Sort" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.rdd.getNumPartitions() == 1
    assert [row.n for row in rows.collect()] == list(range(1, 1001))
