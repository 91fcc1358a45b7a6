import random
import re

import numpy as np
import xxhash

from rollcall.llm import simhash_groups as sg


def plain_fingerprint(text):
    """Bit by bit, as the definition says."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    sequences = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in sequences]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], limit: int) -> list[int]:
    """For each fingerprint the first one reachable, comparing all pairs."""
    values, first = np.array(prints, np.uint64), list(range(len(prints)))
    for k, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= limit):
            a, b = first[k], first[j]
            first = [min(a, b) if x in (a, b) else x for x in first]
    return first


def test_fingerprints_of_whole_texts():
    rng = random.Random(1)
    long = " ".join(f"w{rng.randrange(10**5)}" for _ in range(50_000))
    for text in [None, "", " \n\t", "one", "One  two\x0bTHREE", "a b c d", "É é Ä x y z", "same " * 50, long]:
        assert sg.fingerprint(text) == plain_fingerprint(text)


def test_sequences_across_stretches_of_a_text(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(3000))
    whole = np.concatenate(list(sg.sequence_hashes(text, 4, 42)))
    monkeypatch.setattr(sg, "word_lists", lambda data: (data[k : k + 1] for data in [data.split()] for k in range(len(data))))
    assert (np.concatenate(list(sg.sequence_hashes(text, 4, 42))) == whole).all()


def linked_to(spark, prints, limit, **options):
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in sorted(set(prints))], "print long")
    links = {(r.a, r.b) for r in sg.print_links(frame, limit, **options).collect()}
    as_unsigned = lambda x: int(np.int64(x).view(np.uint64))
    return {(as_unsigned(a), as_unsigned(b)) for a, b in links}


def components(nodes, links):
    first = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((first[a], first[b]))
        first = {n: low if f == high else f for n, f in first.items()}
    return first


def test_no_pair_of_near_fingerprints_is_missed(spark):
    rng = random.Random(7)
    prints = [0, 2**64 - 1]
    for _ in range(60):  # pairs at 3 to 6 bits, and chains of them
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5])):
            prints.append(value)
            for bit in rng.sample(range(64), rng.choice([3, 4, 5, 6])):
                value ^= 1 << bit
    for limit in (0, 3, 4, 5):
        nodes = sorted(set(prints))
        want = [nodes[k] for k in plain_components(nodes, limit)]
        assert list(components(nodes, linked_to(spark, prints, limit)).values()) == want


def test_crowded_anchors_are_split_and_give_few_links(spark):
    rng = random.Random(9)
    base = rng.getrandbits(64)
    prints = sorted({base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(900)})
    links = linked_to(spark, prints, 4, together=100)
    assert set(components(prints, links).values()) == {prints[0]}
    assert len(links) < 60 * len(prints)  # all pairs would be 400 for each


def test_groups_of_documents(spark):
    rng = random.Random(4)
    rows = [(50, None), (40, ""), (60, " \n"), (None, "x y z"), (9, "X y  Z"), (None, "lonely words here")]
    for k in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 300, 2000]))]
        for j in range(6):
            rows.append((1000 - 10 * k - j, " ".join(words)))
            words[rng.randrange(len(words))] = "edited"
    rows += rows[:8]
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, fingerprint string, component_id int")
    got = sg.group_by_fingerprint(docs).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    first = plain_components(prints, 4)
    ids = {f: min((i for (i, _), g in zip(rows, first, strict=True) if g == f and i is not None), default=None) for f in first}
    want = [(i, f"{p:016x}", ids[f]) for (i, _), p, f in zip(rows, prints, first, strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert sg.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).collect() == []
