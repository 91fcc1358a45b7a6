import random
import re
from collections import Counter

from rollcall.llm import source_divergence as sd


def plain_divergence(docs, min_documents, top):
    """Every term of every document counted on its own, and every pair of sources compared over all terms."""
    docs = [tuple(x or "" for x in row) for row in docs]
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    rows = []
    for lang in {lang for lang, _, _ in docs}:
        own = [(source, terms(text)) for at, source, text in docs if at == lang]
        having = Counter(t for _, found in own for t in set(found))
        kept = [t for t, n in having.items() if n >= min_documents]

        def shares(of, own=own, kept=kept):
            count = Counter(t for source, found in own if source in of for t in found)
            total = sum(count[t] for t in kept)
            return count, {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {source for source, _ in own}
        each, overall = {s: shares({s}) for s in sources}, shares(sources)[1]
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            count, share = each[s]
            pairs = [(-sum(apart(share[t], each[o][1][t]) for t in kept), o.encode()) for o in sources - {s}]
            typical = [(-apart(share[t], overall[t]), t.encode()) for t in kept if count[t] and share[t] > overall[t]]
            for part, items, limit in (("pair", pairs, None), ("term", typical, top)):
                rows += [(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(sorted(items)[:limit])]
    return sorted(rows)


def frame(spark, docs):
    # Columns of the same names as those of the result or of steps towards it.
    return spark.createDataFrame([(1, *row, 2.0) for row in docs], "rank int, lang string, source string, text string, count double")


def test_equals_counting_every_document(spark):
    rng = random.Random(2)
    words = ["the", "The", "naïve", "ÉCLAIR", "x1y", "don't", "中文", "a b", "…"] + [f"w{chr(97 + k)}{chr(97 + k // 5)}" for k in range(25)]
    docs = [(rng.choice(["en", "de", None, ""]), rng.choice(["web", "Web", "books", None, "é"]), " ".join(rng.choices(words, k=rng.choice([0, 1, 30])))) for _ in range(250)]
    docs += [("en", "web", "copied text of one source"), ("en", "books", "copied text of one source")] * 40
    docs += [("en", "silent", None), ("fr", "one", "too few documents"), ("fr", "two", None), ("it", "alone", "solo")]
    for min_documents, top in ((10, 10), (1, 3)):
        got = sd.source_divergence(frame(spark, docs), min_documents, top)
        assert sorted(map(tuple, got.collect())) == plain_divergence(docs, min_documents, top)


def test_each_distinct_text_is_passed_on_once(spark):
    docs = frame(spark, [("en", "a", "x")] * 50 + [("en", "b", "x"), ("en", "b", "y"), ("de", "a", "x")])
    got = {(r.lang, r.text): sorted(map(tuple, r.sources)) for r in sd.collapsed_texts(docs).collect()}
    assert got == {("en", "x"): [("a", 50), ("b", 1)], ("en", "y"): [("b", 1)], ("de", "x"): [("a", 1)]}


def test_tasks_pass_on_entries_before_they_hold_too_many(spark):
    docs = frame(spark, [("en", "ab"[k % 2], f"every w{chr(97 + k % 26)}{chr(97 + k // 26)}") for k in range(100)])
    rows = sd.term_counts(sd.collapsed_texts(docs), held=5).collect()
    counts = {(r.source, r.term): (r["count"], r.documents) for r in rows}
    assert counts["a", "every"] == (50, 50) and len(rows) == len(counts) == 102


def test_a_long_text(spark):
    text = "long text " * 600_000  # several stretches
    rows = sd.term_counts(sd.collapsed_texts(frame(spark, [("en", "a", text)]))).collect()
    assert {r.term: (r["count"], r.documents) for r in rows} == {"long": (600_000, 1), "text": (600_000, 1)}


def test_no_documents(spark):
    assert sd.source_divergence(frame(spark, [])).collect() == []
