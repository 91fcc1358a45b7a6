"""A key holding a third of a roster: results stay exact and hot partitions are split."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators import align, compare, keys, profiles
from rollcall.operators.shape import prefix_columns

N = 120_000


@pytest.fixture(scope="module")
def skewed(spark):
    i = F.col("id")
    # Made-up rosters: every third left record carries the key "hot", which the right side holds three times.
    left = spark.range(N).select(
        F.when(i % 3 == 0, F.lit("hot")).otherwise(F.md5(i.cast("string"))).alias("emd5"),
        F.concat(F.lit("n"), i.cast("string")).alias("name"),
        F.concat(F.lit("job"), (i % 5).cast("string")).alias("job"),
        F.lit("Co").alias("company"),
    )
    right = spark.range(N).select(
        F.when(i < 3, F.lit("hot")).otherwise(F.md5((i * 7).cast("string"))).alias("emd5"),
        F.lit("r").alias("name"),
        F.concat(F.lit("job"), (i % 4).cast("string")).alias("job"),
        F.lit("Co").alias("company"),
    )
    return left, right


@pytest.fixture()
def tight_skew(spark):
    """Thresholds small enough that test-sized data counts as skewed."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def brute_pairs(left, right):
    lc = left.groupBy("emd5").count().withColumnRenamed("count", "m")
    rc = right.groupBy("emd5").count().withColumnRenamed("count", "n")
    return lc.join(rc, "emd5").agg(F.sum(F.col("m") * F.col("n"))).first()[0]


def test_matched_pairs_split_the_hot_partition(spark, skewed, tight_skew):
    left, right = skewed
    m = align.matched(prefix_columns(left), right)
    rows = m.collect()
    assert len(rows) == brute_pairs(left, right)
    assert "skew=true" in m._jdf.queryExecution().executedPlan().toString()


def test_left_only_splits_the_hot_partition(spark, skewed, tight_skew):
    left, right = skewed
    lo = align.left_only(prefix_columns(left), right.where(F.col("emd5") != "hot"))
    rows = lo.collect()
    assert len(rows) == left.join(right.where(F.col("emd5") != "hot"), "emd5", "left_anti").count()
    assert "skew=true" in lo._jdf.queryExecution().executedPlan().toString()


def test_metrics_under_skew(spark, skewed):
    left, right = skewed
    m = compare.metrics(left, right).first()
    o = keys.overlap_counts(left, right).first()
    same = left.alias("l").join(right.alias("r"), (F.col("l.emd5") == F.col("r.emd5")) & (F.col("l.job") == F.col("r.job"))).count()
    assert (m.n_both, m.n_left_only, m.n_right_only) == tuple(o)
    assert m.same_attribute_rows == same


def test_records_profile_of_the_hot_key(spark, skewed):
    left, right = skewed
    row = profiles.collect_per_key(left, right).where(F.col("emd5") == "hot").first()
    assert row.left_rows == N // 3 and row.right_rows == 3
    assert len(row.left_entries) == N // 3
    assert row.left_entries == sorted(row.left_entries)


def test_profiles_never_gather_a_hot_key_of_one_side(spark, skewed, tight_skew):
    left, right = skewed
    # All entries of the hot key differ, and are longer than the others.
    digest = F.md5(F.monotonically_increasing_id().cast("string"))
    left = left.withColumn("job", F.when(F.col("emd5") == "hot", F.concat(digest, F.reverse(digest), F.sha1(digest))).otherwise(F.col("job")))
    right = right.where(F.col("emd5") != "hot")
    p = profiles.profile(left, right)
    assert len(p.collect()) == left.select("emd5").distinct().join(right.select("emd5").distinct(), "emd5").count()
    text = p._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in text and "Window" not in text
