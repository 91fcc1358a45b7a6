"""Sketch-based overlap estimates stay within their error bound beyond exact range."""

import math

from pyspark.sql import functions as F

from rollcall.operators.keys import approx_overlap_counts


def test_estimates_beyond_the_exact_range(spark):
    i = F.col("id")
    # Made-up rosters: keys 0..299,999 on the left, 200,000..449,999 on the right, each key twice on the left.
    left = spark.range(0, 600_000).select(F.md5((i % 300_000).cast("string")).alias("emd5"))
    right = spark.range(200_000, 450_000).select(F.md5(i.cast("string")).alias("emd5"))
    est = approx_overlap_counts(left, right, lg_nom_entries=14).first()
    for name, exact in (("n_both", 100_000), ("n_left_only", 200_000), ("n_right_only", 150_000)):
        assert math.isclose(est[name], exact, rel_tol=0.05), (name, est[name])
    swapped = approx_overlap_counts(right, left, lg_nom_entries=14).first()
    assert swapped.n_left_only == est.n_right_only and swapped.n_right_only == est.n_left_only


def test_a_small_overlap_of_large_rosters(spark):
    # Made-up rosters that share a thousandth of their keys.
    i = F.col("id")
    left = spark.range(0, 2_002_000).select(F.md5(i.cast("string")).alias("emd5"))
    right = spark.range(1_998_000, 4_000_000).select(F.md5(i.cast("string")).alias("emd5"))
    est = approx_overlap_counts(left, right, lg_nom_entries=14).first()
    assert math.isclose(est.n_left_only, 1_998_000, rel_tol=0.05)
    est = approx_overlap_counts(left, right).first()
    assert math.isclose(est.n_both, 4_000, rel_tol=0.05)
