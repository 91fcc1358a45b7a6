"""Clusters of vectors around centroids, computed in whole numbers so that reruns agree exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.session import saved

# Components beyond this count as this, so that four times a squared distance still fits 64 bits.
LARGEST = 1 << 26


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and the squared distance, by Orchard's search.

    Every centroid has a list of all centroids, nearest first.  A vector starts
    with centroid 0 and walks along its list.  Whenever it meets a closer one, it
    goes on with that one's list, from the start.  It stops at the first centroid
    that is more than twice as far from the current one as the vector is: by the
    triangle inequality, neither that one nor any later one can be as close.
    Centroids already compared are marked, and no distance is computed twice.
    All vectors take their steps together.
    """
    between = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    lists = np.argsort(between, axis=1, kind="stable")
    found = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(1)
    place = np.zeros(len(vectors), np.int64)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        at = found[walking]
        other = lists[at, place[walking]]
        near = between[at, other] <= 4 * distance[walking]
        walking, other = walking[near], other[near]
        place[walking] += 1
        new = ~visited[walking, other]
        compared, other = walking[new], other[new]
        visited[compared, other] = True
        to_other = ((vectors[compared] - centroids[other]) ** 2).sum(1)
        closer = (to_other < distance[compared]) | ((to_other == distance[compared]) & (other < found[compared]))
        moved = compared[closer]
        found[moved], distance[moved], place[moved] = other[closer], to_other[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return found, distance


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def whole_vectors(table: DataFrame, dimensions: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector``, each component ``x`` as ``floor(scale * x)``.

    Rows whose vector is null, has another number of components, or holds a
    null or non-finite one, are left out.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("vector"), dimensions).astype(np.float64)
            finite = np.isfinite(values).all(1)  # nulls have become NaN
            whole = np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * dimensions, whole.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(finite)), lists], ["id", "vector"])

    schema = T.StructType([rows.schema["id"], T.StructField("vector", T.ArrayType(T.IntegerType()))])
    return rows.where(F.size("vector") == dimensions).mapInArrow(convert, schema)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays.

    Tasks send one sum for each centroid and component, whatever their number of vectors.
    """
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            values = _matrix(batch.column("vector"), dimensions).astype(np.int64)
            cluster = nearest(values, centroids)[0]
            np.add.at(total, cluster, values)
            count += np.bincount(cluster, minlength=k)
        number, component = np.indices((k, dimensions), np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([number, component, total.reshape(-1), count.repeat(dimensions)], ["cluster", "component", "total", "count"])

    summed = vectors.select("vector").mapInArrow(sums, "cluster int, component int, total long, count long")
    centroids = centroids.copy()
    for cluster, component, total, count in summed.groupBy("cluster", "component").agg(F.sum("total"), F.sum("count")).collect():
        if count:
            centroids[cluster, component] = total // count
    return centroids


def cluster_vectors(
    table: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assigns vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving these.

    Vectors are taken as whole numbers (``whole_vectors``, which also says which
    rows are left out).  The first centroids are the vectors whose seeded id has the
    smallest hashes; a null id counts as empty text, and of equal ids the smaller
    vector comes first.  With fewer vectors there are fewer clusters, and none
    without any vector.

    Returns a row for each vector: ``id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (the distances' sum over the cluster and
    over all; null beyond 64 bits) and ``centroid`` (the final one's components).
    Only the centroids and their sums reach the driver.
    """
    spark = table.sparkSession
    vectors = saved(whole_vectors(table, dimensions, scale, id_column, vector_column), "vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(hashed, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(first) else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("vector"), dimensions).astype(np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), cluster.astype(np.int32), distance], ["id", "cluster", "distance"])

    schema = T.StructType([vectors.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = saved(vectors.mapInArrow(assign, schema), "assigned")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance").alias("inertia"))
    numbered = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    # One row for each cluster, so broadcasting it is safe at any size.
    described = inertia.join(numbered, "cluster").crossJoin(total)
    return assigned.join(F.broadcast(described), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
