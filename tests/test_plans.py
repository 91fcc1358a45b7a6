"""Plan shapes: no Python in the hot path, no m x n join behind counts, pruned scans."""

import pytest

from rollcall.plans import roster_jobs
from rollcall.plans.feed_jobs import ingest_feed_pages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

COUNT_JOBS = [
    "overlap_counts", "metrics_report", "same_attribute_count", "mismatch_percent", "mismatch_percent_keys",
    "key_totals", "key_presence", "null_key_rows", "distinct_keys", "attribute_mismatch_summary",
]


@pytest.mark.parametrize("name", COUNT_JOBS + ["profile_json", "join_full_outer", "filter_same_attribute"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(roster_jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def joins(node):
    found = [node] if "Join" in node.nodeName() else []
    for c in children(node):
        found += joins(c)
    return found


def aggregated_before_scan(node) -> bool:
    """Whether every path from ``node`` down to a table scan passes an aggregate."""
    name = node.nodeName()
    if "Aggregate" in name:
        return True
    if "Scan" in name:
        return False
    return all(aggregated_before_scan(c) for c in children(node))


def spark_plan(df):
    return df._jdf.queryExecution().sparkPlan()


@pytest.mark.parametrize(
    "name",
    [n for n in COUNT_JOBS if n != "attribute_mismatch_summary"],
)
def test_counts_need_no_join(spark, sf001, name):
    assert joins(spark_plan(getattr(roster_jobs, name)(spark, sf001))) == []


@pytest.mark.parametrize("name", ["attribute_mismatch_summary", "preview_profile", "profile_json", "profile_json_records", "collect_per_key", "string_agg_per_key"])
def test_joins_only_see_aggregated_rows(spark, sf001, name):
    found = joins(spark_plan(getattr(roster_jobs, name)(spark, sf001)))
    assert found
    for j in found:
        assert all(aggregated_before_scan(c) for c in children(j)) or "Broadcast" in j.nodeName() and aggregated_before_scan(
            children(j)[1]
        ), j.toString()


def test_scans_read_only_needed_columns(spark, sf001):
    text = roster_jobs.overlap_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<emd5:string>" in text or "struct<emd5:string>" in text


def test_ingest_job_is_python_free(spark, sf001):
    assert not any(node in plan(ingest_feed_pages(spark, sf001)) for node in PYTHON_NODES)
