"""Reusable Parquet snapshots of a source, warehouse tables, and shared persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Marker file the Parquet committer writes last, when every task has committed.
COMPLETION_MARKER = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished snapshot, that is, one with its completion marker.

    A folder left by a stopped run has data files but no marker, and counts as
    a miss.
    """
    return path_exists(spark, f"{path.rstrip('/')}/{COMPLETION_MARKER}")


def snapshot(
    spark: SparkSession,
    load: Callable[[], DataFrame],
    path: str,
    enabled: bool = True,
    refresh: bool = False,
) -> DataFrame:
    """Read a source through a Parquet snapshot at ``path``.

    With ``enabled`` off, ``load()`` is returned and ``path`` is not touched.
    Otherwise a complete snapshot is read back without calling ``load`` at
    all, unless ``refresh`` asks for a reload.  On a miss or a refresh the
    source is loaded once, written to ``path`` (replacing whatever is there)
    and the result is read back from the snapshot, so every later use reads
    the snapshot instead of the source.
    """
    if not enabled:
        return load()
    if not refresh and is_complete(spark, path):
        return spark.read.parquet(path)
    load().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as the named Parquet table stored at ``path``; return the table.

    The default mode fails when the table exists; ``overwrite`` replaces its
    contents.  An explicit location lets ``overwrite`` succeed even over a
    leftover folder the catalog does not know.
    """
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


@contextmanager
def persisted(*dfs: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> Iterator[list[DataFrame]]:
    """Keep intermediates for several outputs, and release every one of them afterwards."""
    kept = [df.persist(level) for df in dfs]
    try:
        yield kept
    finally:
        for df in kept:
            df.unpersist()
