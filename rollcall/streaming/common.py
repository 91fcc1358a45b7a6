"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def epoch_path(base: str, epoch_id: int) -> str:
    """The folder of one micro-batch's output under ``base``."""
    return f"{base.rstrip('/')}/epoch={epoch_id}"


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """A fixed table dealt out and sorted by ``keys`` once, for the lookups of every micro-batch.

    A join on the keys then moves only the micro-batch.  The rows stay on the executors' disks
    as long as the session; a lost part is made again.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartition(partitions, *keys).sortWithinPartitions(*keys).persist(StorageLevel.DISK_ONLY)
    kept.count()  # Spark only knows how the rows lie once they are there
    return kept


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` as the ``foreachBatch`` sink of ``stream`` with a checkpoint."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()
