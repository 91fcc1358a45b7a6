"""Files of token ids, each id in as few bits as the vocabulary needs.

A file holds the ids of whole documents one after another::

    magic | blocks | Arrow table: id, n_tokens | Arrow table: block offsets | footer

Each block has ``BLOCK`` ids (the last one fewer), packed low bits first.  All
blocks but the last have the same length and their offsets are stored, so any
id can be found without reading what stands before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rollcall.llm.word_encoder import encoded

MAGIC = b"IDBITS01"
BLOCK = 1 << 16
_FOOTER = struct.Struct("<BQQQ")  # bits of an id, ids, offset and length of the tables


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits (at most 32 bits) in ``bits`` bits each, low bits first."""
    rows = -(-len(ids) // 8)
    eights = np.zeros((rows, 8), np.uint64)
    eights.reshape(-1)[: len(ids)] = ids
    out = np.zeros((rows, bits), np.uint8)  # eight ids fill exactly `bits` bytes
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = eights[:, k] << np.uint64(shift)
        for at in range(byte, (k * bits + bits - 1) // 8 + 1):
            out[:, at] |= (value & np.uint64(255)).astype(np.uint8)
            value >>= np.uint64(8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from number ``start`` on, as 32-bit integers."""
    first = start * bits // 8
    last = -(-(start + count) * bits // 8)
    padded = np.frombuffer(data[first:last] + bytes(8), np.uint8)
    # Every byte position seen as the start of a 64-bit number.
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    at = np.arange(start, start + count, dtype=np.int64) * bits - 8 * first
    return ((words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def _as_stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class IdFileWriter:
    """Writes documents' ids to an open binary stream, a block at a time."""

    def __init__(self, stream, bits: int, id_type: pa.DataType):
        self._stream, self._bits, self._type = stream, bits, id_type
        self._ids: list = []
        self._lengths: list[int] = []
        self._offsets: list[int] = []
        self._waiting: list[np.ndarray] = []
        self._waiting_ids = 0
        self._at = stream.write(MAGIC) or len(MAGIC)

    def add(self, id_, ids: np.ndarray) -> None:
        self._ids.append(id_)
        self._lengths.append(len(ids))
        self._waiting.append(ids)
        self._waiting_ids += len(ids)
        if self._waiting_ids >= BLOCK:
            self._write(BLOCK)

    def _write(self, least: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, "<u4")
        at = 0
        while len(ids) - at >= max(least, 1):
            block = pack_bits(ids[at : at + BLOCK], self._bits)
            self._offsets.append(self._at)
            self._stream.write(block)
            self._at += len(block)
            at += BLOCK
        self._waiting, self._waiting_ids = [ids[at:].copy()], max(0, len(ids) - at)

    def close(self) -> int:
        """Writes the last block and the tables; returns the number of ids."""
        self._write(1)
        total = sum(self._lengths)
        documents = _as_stream(pa.table({"id": pa.array(self._ids, self._type), "n_tokens": pa.array(self._lengths, pa.int64())}))
        blocks = _as_stream(pa.table({"offset": pa.array(self._offsets, pa.int64())}))
        self._stream.write(documents + blocks)
        self._stream.write(_FOOTER.pack(self._bits, total, self._at, len(documents)))
        return total


class IdFile:
    """Reads documents' ids from a random-access file written by ``IdFileWriter``."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        self.bits, self.n_ids, at, length = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        tables = file.read_at(size - _FOOTER.size - at, at)
        documents = pa.ipc.open_stream(tables[:length]).read_all()
        self.ids = documents.column("id").to_pylist()
        self.lengths = documents.column("n_tokens").to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1].astype(np.int64)
        self._offsets = [*pa.ipc.open_stream(tables[length:]).read_all().column("offset").to_pylist(), at]
        self._block: tuple[int, bytes] = -1, b""

    def _read_block(self, k: int) -> bytes:
        if self._block[0] != k:
            self._block = k, self._file.read_at(self._offsets[k + 1] - self._offsets[k], self._offsets[k])
        return self._block[1]

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from number ``start`` of the file on."""
        parts = [np.zeros(0, "<u4")]
        while count > 0:
            block, within = divmod(start, BLOCK)
            n = min(count, BLOCK - within)
            parts.append(unpack_bits(self._read_block(block), self.bits, within, n))
            start, count = start + n, count - n
        return np.concatenate(parts)

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's document number ``k``."""
        return self.read(int(self.starts[k]), int(self.lengths[k]))


def write_id_files(
    docs: DataFrame,
    vocabulary: str,
    vocabulary_size: int,
    folder: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encodes all texts and writes their ids in ascending order of ``id``.

    ``folder`` is a new folder that all executors reach, as a path or a URI
    that ``pyarrow`` can write to.  Each range of ids becomes one file.  A task
    writes under a name of its own and renames the file when it is complete,
    so a lost or repeated task leaves no broken file.

    Returns the written list of files: ``file``, ``start`` (ids in the files
    before it), ``n_ids`` and ``n_docs``.  A null text is an empty one, of which
    only the end id is written.  Null ids come first, repeated rows stand
    together; an empty table gives an empty list.
    """
    bits = max(1, (max(vocabulary_size, end_id + 1) - 1).bit_length())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                context = TaskContext.get()
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"ids-{context.partitionId():06d}.bin"
                unfinished = f"{root}/.{name}.{context.taskAttemptId()}"
                stream = store.open_output_stream(unfinished)
                writer = IdFileWriter(stream, bits, batch.column("id").type)
                n_docs = 0
            keys = batch.column("id").to_pylist()
            for key, ids in zip(keys, encoded(vocabulary, (t.as_py() for t in batch.column("text")), end_id), strict=True):
                writer.add(key, np.frombuffer(ids, "<u4"))
            n_docs += len(keys)
        if writer is not None:
            n_ids = writer.close()
            stream.close()
            store.move(unfinished, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "n_ids": [n_ids], "n_docs": [n_docs]})

    # Written once, so that reading the list never writes the files again.
    listing = f"{folder}/files.parquet"
    ordered.mapInArrow(write, "file string, n_ids long, n_docs long").write.parquet(listing)
    files = docs.sparkSession.read.parquet(listing)
    # One row per file; files are named in the order of their ids.
    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("file", F.coalesce(before, F.lit(0)).alias("start"), "n_ids", "n_docs")


def read_id_files(spark: SparkSession, files: DataFrame, folder: str, id_type: T.DataType) -> DataFrame:
    """The documents of the listed files: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as opened:
                    file = IdFile(opened)
                    for at in range(0, len(file.ids), 256):
                        ks = range(at, min(at + 256, len(file.ids)))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([file.ids[k] for k in ks], to_arrow),
                                pa.array([row["start"] + int(file.starts[k]) for k in ks], pa.int64()),
                                pa.array([int(file.lengths[k]) for k in ks], pa.int64()),
                                pa.array([file.document(k).tobytes() for k in ks], pa.binary()),
                            ],
                            ["id", "start", "n_tokens", "ids"],
                        )

    to_arrow = to_arrow_type(id_type)
    schema = T.StructType([T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, schema)
