import os
import random

import numpy as np
import pytest

from rollcall.llm import near_duplicates as nd
from rollcall.operators.components import connected_components


def plain_groups(docs: list[tuple[int, str | None]], percent: int) -> dict[int, int]:
    """Components by comparing all pairs of sets of word sequences."""
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and find(a) != find(b):
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: find(i) for i in ids}


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    docs: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "One  TWO"), (1005, "one two three")]
    for k in range(12):
        base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([4, 30, 200, 400])))
        text = base
        for j in range(12):
            docs.append((20 * k + j, text))
            # Either always from the first text, or a chain of small edits.
            text = edited(rng, base if k % 2 else text, rng.randrange(6))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    expected = plain_groups(docs, 85)
    for together in (256, 3):
        rows = nd.near_duplicates(frame, together=together).collect()
        assert {r["id"]: r["component_id"] for r in rows} == expected
        assert all(r["kept"] == (r["id"] == r["component_id"]) for r in rows)
    assert {r["n_shingles"] for r in rows if r["id"] in (1000, 1001, 1002)} == {0}


def test_real_documents(spark):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet"
    docs = spark.read.parquet(path)
    expected = plain_groups([(r["doc_id"], r["text"]) for r in docs.collect()], 85)
    assert {r["id"]: r["component_id"] for r in nd.near_duplicates(docs).collect()} == expected


def test_sketches_estimate_similarity_and_leave_no_bin_empty():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 2**63, 600).astype(np.uint64)
    one, other = np.unique(numbers[:500]), np.unique(numbers[100:])
    found = nd.sketches([one, other, one[:1]], 512)
    assert not (found == nd._UNSET).any()
    assert (found[0] == found[1]).mean() == pytest.approx(400 / 600, abs=0.08)


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string, component string, band int"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c", "", 1), (7, "a b c", "", 1), (7, "a b c", "", 1), (9, "x y", None, None)]
    found = sorted((r["id"] or 0, r["component_id"], r["kept"]) for r in nd.near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, 7, False), (7, 7, True), (7, 7, True), (9, 9, True)]


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(2).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(200)} | {500: 500, 501: 500}


def test_pages_of_one_template_form_no_large_group(spark):
    rng = random.Random(11)
    shared = " ".join(f"t{k}" for k in range(100))
    rows = [(k, shared + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(100))) for k in range(2000)]
    sets = [nd.shingles(text) for _, text in rows]
    found = nd.sketches(sets, 180)
    frame = spark.createDataFrame([(i, k.view(np.int64).tolist(), bytearray(d.tobytes())) for (i, _), k, d in zip(rows, nd.band_keys(found, 30), found.astype(np.uint8), strict=True)], "id long, bands array<long>, digits binary")
    assert nd.likely_links(frame, 85, 256).count() == 0


def test_nearly_all_pairs_at_the_threshold_are_found(spark):
    rng = random.Random(12)
    rows = []
    for k in range(400):  # pairs that share 85 to 88 % of their sequences
        words = [f"w{rng.randrange(10**6)}" for _ in range(304)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[22:] + [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([20, 22, 24]))]))]
    got = {r["id"]: r["component_id"] for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = plain_groups(rows, 85)
    linked = [i for i in want if want[i] != i]
    assert len(linked) > 300 and sum(got[i] == want[i] for i in linked) / len(linked) >= 0.99 and all(got[i] in (i, want[i]) for i in got)
