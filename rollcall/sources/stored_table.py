"""Tables that grow by numbered increments and are compacted now and then.

A table is a folder.  Each increment (a micro-batch, or a load) is written
under ``increments/epoch=<number>``, and a compaction writes the state after all
increments up to a number under ``states/epoch=<number>``.  Spark's completion
marker is written last, so a folder counts as a whole or not at all.  Readers take
the newest state and the increments after it, and see the table before or after
a compaction, never a part of either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.snapshot import is_complete, path_exists

# Folders written by this process.  Only these may be removed by a compaction.
_written: set[str] = set()


class StoredTable:
    """The table in the folder ``path``, with the columns of ``schema`` and ``epoch``, the number of each row's increment."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _folders(self, kind: str) -> dict[int, str]:
        """The complete folders of a kind by their number."""
        base = f"{self.path}/{kind}"
        if not path_exists(self.spark, base):
            return {}
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [status.getPath().getName() for status in found]
        numbered = {int(name.removeprefix("epoch=")): f"{base}/{name}" for name in names if name.startswith("epoch=")}
        return {epoch: path for epoch, path in sorted(numbered.items()) if is_complete(self.spark, path)}

    def compacted_to(self) -> int:
        """The number of the last increment that a compaction took in; -1 before the first."""
        return max(self._folders("states"), default=-1)

    def last(self) -> int:
        """The number of the newest increment, compacted or not; -1 for an empty table."""
        return max(self.compacted_to(), *self._folders("increments"), -1)

    def _write(self, rows: DataFrame, kind: str, epoch: int) -> None:
        path = f"{self.path}/{kind}/epoch={epoch}"
        rows.write.mode("overwrite").parquet(path)  # over what an interrupted attempt left
        _written.add(path)

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Writes an increment.  One that is replayed replaces itself, or changes nothing once it is compacted."""
        if epoch > self.compacted_to():
            self._write(rows, "increments", epoch)

    def read(self) -> DataFrame:
        """The rows of the newest state and of the increments after it."""
        state = self.compacted_to()
        parts = [("states", [path for epoch, path in self._folders("states").items() if epoch == state])]
        parts.append(("increments", [path for epoch, path in self._folders("increments").items() if epoch > state]))
        reader = lambda kind: self.spark.read.schema(f"{self.schema}, epoch bigint").option("basePath", f"{self.path}/{kind}")
        frames = [reader(kind).parquet(*paths) for kind, paths in parts if paths]
        if not frames:
            return self.spark.createDataFrame([], f"{self.schema}, epoch bigint")
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Replaces all increments by one state, ``merge`` of the rows so far; without new increments, nothing changes.

        Run it between two micro-batches.  Folders that it supersedes are removed if
        this process wrote them.  Those of earlier runs are never read again; they
        are returned, and whoever runs the job decides when they go.  A reader that
        began before the switch and finds its files gone fails and can read again.
        """
        state, last = self.compacted_to(), self.last()
        if last > state:
            self._write(merge(self.read()).drop("epoch"), "states", last)
        old = [path for epoch, path in self._folders("states").items() if epoch < last]
        old += [path for epoch, path in self._folders("increments").items() if epoch <= last]
        for path in old:
            if path in _written:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
                _written.remove(path)
        return [path for path in old if path_exists(self.spark, path)]


def newest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A ``merge`` that keeps the row of the last increment for each value of the keys."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, "epoch")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "epoch").alias("__row"))
        return newest.select(*keys, "__row.*").select(*(c for c in rows.columns if c != "epoch"))

    return merge
