"""Trial caps, previews, prefixes and the shared work folder."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators.shape import cap, prefix_columns, preview
from rollcall.session import fresh_path, work_dir


def test_cap_zero_means_no_cap_and_negative_is_refused(spark):
    df = spark.range(50)
    assert cap(df, 0).count() == 50
    assert cap(df, 7).count() == 7
    with pytest.raises(ValueError):
        cap(df, -1)


def test_ordered_cap_takes_the_first_rows_nulls_first(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "v int")
    assert [r.v for r in cap(df, 3, ["v"]).collect()] == [None, 1, 2]
    assert [r.v for r in preview(df, ["v"], n=2).collect()] == [None, 1]


def test_prefix_keeps_order_and_values(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    p = prefix_columns(df)
    assert p.columns == ["left_x", "left_y"]
    assert tuple(p.first()) == ("a", None)


def test_work_folder_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(folder)


def test_arbitrary_cap_is_one_sample_for_every_use(spark):
    from rollcall.plans.reconcile import trial_sample

    df = spark.range(10_000).repartition(8).withColumn("r", F.rand())
    sample = trial_sample(df, 100, None)
    first = sorted(r.id for r in sample.collect())
    assert first == sorted(r.id for r in sample.collect())
    assert len(first) == 100
