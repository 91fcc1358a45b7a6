"""Near-duplicate documents by sketches, bands and exact comparison."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.word_hashes import mixed, word_hashes
from rollcall.operators.components import connected_components
from rollcall.session import saved

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The set of ``width``-word sequences of a text, as sorted hashes.

    A text with fewer words is one sequence; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for k in range(width):
        total += words[k : k + last] * _ODD[k]
    ordered = np.sort(mixed(total))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Fast similarity sketches: a row of ``bins`` numbers for each set.

    In each of the first ``bins`` rounds, every element is hashed to a bin and a
    value; in the next ``bins`` rounds, all elements go to one bin, a different
    one each time, so no bin stays empty.  A bin keeps its smallest value of the
    first round that reached it.  Two sets agree in a bin with a probability of
    their Jaccard similarity, and the share of equal bins is as concentrated
    around it as with independent permutations, while a large set takes a few
    rounds instead of one for each bin.
    """
    found = np.full((len(sets), bins), _UNSET)
    flat = found.reshape(-1)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    seeds = mixed(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    for turn in range(2 * bins):
        if not len(elements):
            break
        value = mixed(elements ^ seeds[turn])
        bin_ = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(flat, owner * bins + bin_, np.uint64(turn) << np.uint64(50) | value >> np.uint64(14))
        open_ = (found == _UNSET).any(1)
        if not open_[owner].all():
            left = open_[owner]
            owner, elements = owner[left], elements[left]
    return found


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of a sketch's numbers; equal bands have equal keys."""
    rows = sketch.shape[1] // bands
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for k in range(rows):
        keys = mixed(keys * _ODD[1] + sketch[:, k::rows][:, :bands])
    return keys


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that it is linked with, directly or through others.

    Sets are linked if their intersection has at least ``percent`` hundredths
    of their union.  All pairs are compared exactly, by multiplying matrices of
    which element is in which set.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = counts[elements] > 1  # others are in no intersection
    owner, elements = owner[shared], elements[shared]
    order = np.argsort(elements, kind="stable")
    owner, elements = owner[order], elements[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    at = 0
    while at < len(elements):
        upto = np.searchsorted(elements, elements[at] + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[at:upto], elements[at:upto] - elements[at]] = 1
        common += held @ held.T
        at = upto
    near = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(near, True)
    return first_reachable(near)


def first_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, which includes every row itself, the first row it reaches."""
    first = np.arange(len(near))
    while True:
        lower = np.where(near, first[None], len(near)).min(1)
        if (lower == first).all():
            return first
        first = lower


def likely_links(sketched: DataFrame, percent: int, together: int) -> DataFrame:
    """Links (``a``, ``b``) between the rows that agree in a band and look nearly as similar as ``percent``.

    ``sketched`` has ``id``, ``bands`` and ``digits``, the low byte of each sketch
    number.  Sharing a band says little: among many pages of one template, some always
    do.  So within each band, all pairs are compared by their share of equal digits,
    which may fall short of ``percent`` by five standard errors.  A band that more
    than ``together`` rows share is cut into blocks, compared two by two.  Every
    comparison returns at most one link for each row.
    """
    in_band = sketched.select("id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / together).cast("int").alias("blocks"))
    rows = in_band.join(shared, "band").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Should two cells get the same number, they are only compared together.
    cell = F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))
    id_type = sketched.schema["id"].dataType

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            cells, ids = table.column("cell").to_numpy(), table.column("id").combine_chunks()
            digits = np.frombuffer(b"".join(table.column("digits").to_pylist()), np.uint8).reshape(len(ids), -1)
            p, n = percent / 100, digits.shape[1]
            least = n * (p - 5 * (p * (1 - p) / n) ** 0.5)
            cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
            a, b = [], []
            for start, end in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                if end - start > 1:
                    own = digits[start:end]
                    first = first_reachable(np.stack([(own == row).sum(1) >= least for row in own]))
                    moved = np.flatnonzero(first != np.arange(len(own)))
                    a.append(moved + start)
                    b.append(first[moved] + start)
            a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
            return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cells = held.column("cell").to_numpy()
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
            if whole:
                yield links(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield links(held)

    # Most bands are shared by none, so digits only follow for the rest.
    cells = rows.select(cell.alias("cell"), "id").join(sketched.select("id", "digits"), "id").select("cell", "id", "digits").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))


def near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    bands: int = 30,
    rows: int = 6,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    together: int = 256,
) -> DataFrame:
    """Groups of documents whose word sequences are nearly the same.

    Two documents are linked if the intersection of their sets of ``width``-word
    sequences has at least ``percent`` hundredths of the union.  Returns a row
    per document: ``id``, ``n_shingles`` (the set's size), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own id).

    Equal sets are taken together first, so copies cost nothing further on.
    Of the others, those that agree in one of ``bands`` bands of ``rows`` sketch
    numbers and have similar sketches (``likely_links``) form candidate groups; with
    the defaults, a pair at 85 % is missed about twice in a million.  Within a candidate group all pairs are compared exactly,
    in blocks of ``together`` sets, and each comparison returns at most one link
    per set, so results grow with the documents, not with the pairs.

    Texts without words, and null ones, have an empty set and are linked with
    nothing.  Null ids belong to no component of their
    own and are never kept.
    """
    rows_ = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(t.as_py(), width) for t in part.column("text")]
                found = sketches(sets, bands * rows)
                keys, digits = band_keys(found, bands), found.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([k.view(np.int64) if len(s) else None for k, s in zip(keys, sets, strict=True)], pa.list_(pa.int64())),
                        pa.array([d.tobytes() for d in digits], pa.binary()),
                    ],
                    ["id", "n_shingles", "same", "bands", "digits"],
                )

    schema = T.StructType([rows_.schema["id"], T.StructField("n_shingles", T.LongType()), T.StructField("same", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("digits", T.BinaryType())])
    sketched = saved(rows_.mapInArrow(sketch, schema), "sketches")

    # Of equal sets, the one with the smallest id stands for all.
    distinct = saved(sketched.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("digits").alias("digits")), "distinct")
    candidates = connected_components(likely_links(distinct, percent, together))

    # Candidate groups, in blocks of a bounded number of sets and of sequences.
    candidates = candidates.join(distinct.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = candidates.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / together, F.sum("n_shingles") / 1_000_000)).cast("int").alias("blocks"))
    members = candidates.join(blocks, "component").select(F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = rows_.join(members, "id").withColumn("other", other)
    cells = cells.select("id", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            first = linked(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            found = np.flatnonzero(first != np.arange(len(first)))
            return pa.RecordBatch.from_arrays([pa.array([ids[k] for k in found], id_type), pa.array([ids[first[k]] for k in found], id_type)], ["a", "b"])

        for batch in batches:
            id_type = batch.column("id").type
            for *key, id_, text in zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "id")), batch.column("text"), strict=True):
                if key != cell:
                    if len(ids) > 1:
                        yield links()
                    cell, ids, sets = key, [], []
                ids.append(id_)
                sets.append(shingles(text.as_py(), width))
        if len(ids) > 1:
            yield links()

    cell = ["component", "low", "high"]
    id_type = rows_.schema["id"].dataType
    links = cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))
    components = connected_components(links)

    groups = distinct.select("same", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return sketched.join(groups, "same", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))
