"""Groups of documents whose similarity fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.long_texts import word_lists
from rollcall.operators.components import connected_components
from rollcall.session import saved

BITS = 64
# The anchors of a part are the words of a linear code with so many parity bits.
PARITY = 4
# Which of the eight bits each byte value has, the highest first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def sequence_hashes(text: str | None, width: int, seed: int) -> Iterator[np.ndarray]:
    """XXH64 of all ``width``-word sequences of a text, repeats included, A-Z as a-z, some at a time.

    A text with fewer words is one sequence; one without words has none.
    """
    words, any_yet = [], False
    for more in word_lists((text or "").encode().lower()):  # of bytes: ASCII letters only
        words += more
        if len(words) >= width:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1]
            spans = zip(starts.tolist(), (ends[width - 1 :] - 1).tolist(), strict=True)
            yield np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], np.uint64)
            any_yet = True
            words = words[len(words) - width + 1 :]
    if words and not any_yet:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), seed)], np.uint64)


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The text's fingerprint: each bit is 1 if more than half of its sequences' hashes have it."""
    seen, total = np.zeros((8, 256), np.int64), 0
    for hashes in sequence_hashes(text, width, seed):
        as_bytes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        seen += np.bincount((as_bytes + _BYTE_OFFSETS).reshape(-1), minlength=2048).reshape(8, 256)
        total += len(hashes)
    ones = (seen @ _BITS_OF_BYTE).reshape(-1)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def parts_of(limit: int) -> list[tuple[int, int, int]]:
    """Three parts of a fingerprint: first bit, number of bits, and how many of them may differ.

    If two fingerprints differ in at most ``limit`` bits, then in at least one
    part they differ in no more bits than it allows: else they would differ in
    one more than allowed in each, which is over ``limit`` together.
    """
    allowed = [(limit + 1 + k) // 3 - 1 for k in (2, 1, 0)]
    spans = zip((0, 22, 43), (22, 21, 21), allowed, strict=True)
    return [span for span in spans if span[2] >= 0]


def parity_masks(bits: int) -> list[int]:
    """Which bits each parity covers: bit ``k`` is in those that the binary digits of ``k % 15 + 1`` name."""
    return [sum(1 << k for k in range(bits) if (k % 15 + 1) >> j & 1) for j in range(PARITY)]


def flips(bits: int, reach: int) -> list[list[int]]:
    """For each parity pattern, the sets of at most ``reach`` bits whose flipping leads to an anchor, smallest first."""
    masks = parity_masks(bits)
    found: list[list[int]] = [[] for _ in range(1 << PARITY)]
    for n in range(reach + 1):
        for chosen in combinations(range(bits), n):
            flip = sum(1 << k for k in chosen)
            found[sum(((flip & mask).bit_count() & 1) << j for j, mask in enumerate(masks))].append(flip)
    return found


def near_anchors(fingerprints: DataFrame, limit: int) -> DataFrame:
    """Each fingerprint at every anchor near it: ``part``, ``anchor``, ``print`` and ``home``.

    In each part, the anchors are a covering code: flipping at most one bit (the
    covering radius) leads to an anchor, the fingerprint's ``home``.  Another
    fingerprint that differs from it in no more bits than the part allows is
    within the radius and that number of the same anchor, and is copied to all such
    anchors.  So the two meet there.
    """
    placed = []
    for first, bits, allowed in parts_of(limit):
        value = F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
        parity = reduce(Column.__add__, [(F.bit_count(F.col("value").bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(parity_masks(bits))])
        table = F.lit(flips(bits, 1 + allowed))
        copies = fingerprints.select("print", value.alias("value")).select("print", "value", F.posexplode(F.get(table, parity)).alias("place", "flip"))
        placed.append(copies.select(F.lit(first).alias("part"), F.col("value").bitwiseXOR(F.col("flip")).alias("anchor"), "print", (F.col("place") == 0).alias("home")))
    return reduce(DataFrame.union, placed)


def linked_prints(cells: np.ndarray, prints: np.ndarray, home: np.ndarray, limit: int, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the fingerprints of each cell (rows in the order of ``cells``) that differ in at most ``limit`` bits.

    Each one at home is compared with the whole cell, about ``at_once`` pairs at a
    time.  What these link is returned as one link of each fingerprint to the
    first of its group, so links grow with the fingerprints, not with the pairs.
    """
    start = np.searchsorted(cells, cells, "left")
    size = np.searchsorted(cells, cells, "right") - start
    homes = np.flatnonzero(home & (size > 1))
    pairs = np.cumsum(size[homes])
    at = 0
    while at < len(homes):
        upto = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + at_once, "right")))
        some = homes[at:upto]
        a = np.repeat(some, size[some])
        ends = np.cumsum(size[some])
        b = np.arange(len(a)) - np.repeat(ends - size[some], size[some]) + start[a]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= limit
        a, b = a[near], b[near]
        first = np.arange(len(prints))
        while True:
            low = np.minimum(first[a], first[b])
            if (first[a] == first[b]).all():
                break
            np.minimum.at(first, a, low)
            np.minimum.at(first, b, low)
            first = first[first]
        moved = np.flatnonzero(first != np.arange(len(first)))
        yield prints[moved], prints[first[moved]]
        at = upto


def print_links(fingerprints: DataFrame, limit: int, together: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``print``) differing in at most ``limit`` bits.

    Fingerprints are compared at each anchor.  Those of an anchor with more than
    ``together`` are dealt into blocks, and every two blocks form a cell of
    their own, so a crowded anchor is spread over the cluster.
    """
    placed = near_anchors(fingerprints, limit)
    crowded = placed.groupBy("part", "anchor").agg(F.ceil(F.count("*") / together).cast("int").alias("blocks")).where("blocks > 1")
    # There are at most 2^18 + 2 * 2^17 anchors, so broadcasting some is safe at any size.
    placed = placed.join(F.broadcast(crowded), ["part", "anchor"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Should two cells get the same number, they are only compared together.
    cell = F.xxhash64("part", "anchor", F.least("block", "other"), F.greatest("block", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.int64, np.uint64, bool)
        held = [np.zeros(0, kind) for kind in kinds]

        def links(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for a, b in linked_prints(*rows, limit):
                yield pa.RecordBatch.from_arrays([a.view(np.int64), b.view(np.int64)], ["a", "b"])

        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy(zero_copy_only=False)]
            held = [np.concatenate(both) for both in zip(held, new, strict=True)]
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0  # the last cell may go on
            if whole:
                yield from links([column[:whole] for column in held])
                held = [column[whole:] for column in held]
        yield from links(held)

    cells = placed.select(cell.alias("cell"), "print", "home").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(compare, "a long, b long")


def group_by_fingerprint(
    docs: DataFrame, limit: int = 4, width: int = 4, seed: int = 42, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprints of whole texts, and groups of documents whose fingerprints are alike.

    Documents are linked if their fingerprints (see ``fingerprint``) differ in at
    most ``limit`` of 64 bits.  Returns a row per document: ``id``, ``fingerprint``
    (16 hex digits) and ``component_id`` (the smallest id reachable over links).

    Texts without words, and null ones, have the fingerprint zero and are linked
    like any other.  Equal fingerprints are taken together before comparing, so
    copies cost nothing further on.  Null ids take part, but name no group: one of
    null ids only has a null ``component_id``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), width, seed) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), found.view(np.int64)], ["id", "print"])

    schema = T.StructType([rows.schema["id"], T.StructField("print", T.LongType())])
    printed = saved(rows.mapInArrow(prints, schema), "fingerprints")
    distinct = saved(printed.groupBy("print").agg(F.min("id").alias("first")), "distinct")
    components = connected_components(print_links(distinct, limit))
    grouped = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(named, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), BITS // 4, "0"))
    return printed.join(named, "print").select("id", digits.alias("fingerprint"), "component_id")
