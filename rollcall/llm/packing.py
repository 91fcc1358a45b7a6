"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.word_encoder import encoded


class OpenBins:
    """Bins by the room left in them, under a segment tree.

    Leaf ``r`` of the tree says whether a bin with exactly ``r`` free places
    exists, so the tightest bin that takes a piece is the first set leaf from
    the piece's length on, found in time logarithmic in the capacity.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_: int, room: int) -> None:
        self._bins[room].append(bin_)
        node = self._leaves + room
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (bin, its room), or None if no open bin has the room."""
        node = self._leaves + length
        while not self._any[node]:
            while node & 1:  # a right child: go up until a right sibling exists
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._leaves
        bin_ = self._bins[room].pop()
        if not self._bins[room]:
            self._any[node] = 0
            while (node := node >> 1) and not (self._any[2 * node] or self._any[2 * node + 1]):
                self._any[node] = 0
        return bin_, room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """(bin, offset in it) of each length by best fit, longest first; the number of bins."""
    open_bins, places, used = OpenBins(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = open_bins.take_tightest(lengths[i])
        if found is None:
            found = used, capacity
            used += 1
        bin_, room = found
        places[i] = bin_, capacity - room
        if room > lengths[i]:
            open_bins.add(bin_, room - lengths[i])
    return places, used


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_at_once: int = 6_000_000,
    spread: bool = True,
) -> DataFrame:
    """Packs every document's tokens into sequences of at most ``capacity`` tokens.

    A document is its ids and then ``end_id``.  Only documents longer than a
    sequence are cut, into full pieces and a last, shorter one.  Each piece
    gives a row: ``id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids`` (32-bit little-endian), ``sequence_id`` and
    ``offset`` (its place in the sequence; the pieces of a sequence leave no gap).

    Documents are first dealt over the tasks and lined up by a hash.  Each task
    packs ``tokens_at_once`` at a time, which bounds its memory; every such
    stretch has the whole corpus's mix of lengths, wherever long and short
    documents are stored, so thousands of sequences are packed together, of
    which at most a few stay partly empty.  Without ``spread``, documents are
    packed with those stored near them, which keeps a training order.

    A null text is an empty one: a piece that holds only the end id.  Repeated
    rows and null ids are packed like any others; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if spread:
        # With the text and the partition in the hash, null or repeated ids don't all go to one task.
        turn = F.xxhash64("id", "text", F.spark_partition_id())
        rows = rows.withColumn("turn", turn).repartition("turn").sortWithinPartitions("turn").drop("turn")
    width = 4 * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() << 36
        ids: list = []
        texts: list[bytes] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            pieces = [(i, k, text[k * width : (k + 1) * width]) for i, text in zip(ids, texts, strict=True) for k in range(-(-len(text) // width))]
            places, used = best_fit([len(piece) // 4 for _, _, piece in pieces], capacity)
            for at in range(0, len(pieces), 4096):
                part, place = pieces[at : at + 4096], places[at : at + 4096]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([i for i, _, _ in part], id_type),
                        pa.array([k for _, k, _ in part], pa.int32()),
                        pa.array([k * capacity for _, k, _ in part], pa.int64()),
                        pa.array([len(piece) // 4 for _, _, piece in part], pa.int64()),
                        pa.array([piece for _, _, piece in part], pa.binary()),
                        pa.array([first_sequence + b for b, _ in place], pa.int64()),
                        pa.array([offset for _, offset in place], pa.int64()),
                    ],
                    names,
                )
            first_sequence += used

        for batch in batches:
            id_type = batch.column("id").type
            keys = batch.column("id").to_pylist()
            for i, text in zip(keys, encoded(vocabulary, (t.as_py() for t in batch.column("text")), end_id), strict=True):
                ids.append(i)
                texts.append(text)
                size += len(text) // 4
                if size >= tokens_at_once:
                    yield from packed()
                    ids, texts, size = [], [], 0
        if ids:
            yield from packed()

    schema = T.StructType(
        [
            rows.schema["id"],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    names = schema.names
    return rows.mapInArrow(pack, schema)
