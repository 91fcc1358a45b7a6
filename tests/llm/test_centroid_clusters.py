import hashlib
import math
import random

import numpy as np
import pytest

from rollcall.llm import centroid_clusters as cc


def plain_clusters(rows, clusters, rounds, dimensions):
    """All vectors compared with all centroids."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=digest)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for k in set(found):
            own = [v for (_, v), f in zip(kept, found, strict=True) if f == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted(((i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in kept), key=str)


def test_equals_comparing_all_centroids(spark):
    rng = random.Random(3)
    # Few different values give many ties; some rows repeat an id, a vector or both.
    rows = [(k // 2, [rng.choice([-0.5, -0.25, 0.0, 0.3]) for _ in range(4)]) for k in range(150)]
    rows += rows[:20] + [(None, [0.1, 0.2, 0.3, 0.4]), (900, [1e300, 0.0, 0.0, 0.0][1:]), (901, None), (902, []), (903, [None, 0.0, 0.0, 0.0]), (904, [math.nan, 0.0, 0.0, 0.0]), (905, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(v, i, "x") for i, v in rows], "embedding array<double>, vec_id long, cluster string")
    got = cc.cluster_vectors(table, clusters=7, rounds=3, dimensions=4).collect()
    want = plain_clusters(rows, 7, 3, 4)
    assert sorted(((r.id, r.cluster, r.distance, r.centroid) for r in got), key=str) == want
    inertia = {k: sum(d for _, c, d, _ in want if c == k) for k in range(7)}
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values()) for r in got)


def test_fewer_vectors_than_clusters_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert cc.cluster_vectors(spark.createDataFrame([], schema)).collect() == []
    one = cc.cluster_vectors(spark.createDataFrame([(5, [0.5] * 64)], schema)).collect()
    assert [(r.id, r.cluster, r.distance, r.inertia, r.centroid) for r in one] == [(5, 0, 0, 0, [32] * 64)]


def test_huge_components_are_capped(spark):
    rows = [(1, [1e300] * 64), (2, [-1e300] * 64)]
    got = cc.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=1, rounds=0).collect()
    assert sorted(r.distance for r in got) == [0, 64 * (2 * cc.LARGEST) ** 2]


@pytest.mark.parametrize("k", [1, 2, 16, 40])
def test_search_finds_the_smallest_of_equally_near(k):
    rng = np.random.default_rng(k)
    vectors, centroids = rng.integers(-2, 3, (3000, 3)), rng.integers(-2, 3, (k, 3))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    found, distance = cc.nearest(vectors, centroids)
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()
