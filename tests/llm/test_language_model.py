import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import language_model as lm

WORDS = "the a cat dog sat ran on under mat log and then slept".split()


def corpus(n: int) -> list[tuple[int, str | None]]:
    """Made-up sentences in which some words follow each other often."""
    rng = np.random.default_rng(3)
    follow = {w: rng.choice(WORDS, 3) for w in WORDS}
    docs: list[tuple[int, str | None]] = []
    for i in range(n):
        word, words = str(rng.choice(WORDS)), []
        for _ in range(int(rng.integers(1, 60))):
            words.append(word)
            word = str(rng.choice(follow[word] if rng.random() < 0.8 else WORDS))
        docs.append((i, " ".join(words).capitalize()))
    return [*docs, (n, None), (n + 1, ""), (n + 2, " \n\t"), (n + 3, "unknownword é É")]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"END"]


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(300), spark.createDataFrame(corpus(300), "doc_id long, text string")


@pytest.mark.parametrize("block_bytes", [2_000, 10_000_000])
def test_scores_equal_plain_counting(docs, block_bytes):
    plain, frame = docs
    learn = F.col("doc_id") % 4 != 0
    rows, answers = lm.count_ngrams(frame, learn, block_bytes=block_bytes)
    model = lm.learn_weights(rows, answers, every=1)
    words, pairs, contexts = Counter(), Counter(), Counter()
    for i, text in plain:
        if i % 4:
            found = tokens(text)
            words.update(found)
            pairs.update(zip([b"START", *found], found))
            contexts.update([b"START", *found[:-1]])
    n, v = sum(words.values()), len(words)
    assert (model.n_tokens, model.n_words) == (n, v)
    got = {r["id"]: r for r in lm.score_documents(frame, learn).collect()}
    model = lm.learn_weights(*lm.count_ngrams(frame, learn))
    assert len(got) == len(plain)
    for i, text in plain:
        found = tokens(text)
        base = sum(math.log10((words[t] + 0.1) / (n + 0.1 * (v + 1))) for t in found)
        score = 0.0
        for before, t in zip([b"START", *found], found):
            c = contexts[before]
            w = model.weights[0 if not c else int(math.log2(c)) + 1]
            score += math.log10(w[0] * (pairs[before, t] / c if c else 0) + w[1] * words[t] / n + w[2] / (v + 1))
        row = got[i]
        assert (row["learned"], row["n_tokens"], row["train_tokens"]) == (bool(i % 4), len(found), n)
        assert row["n_known"] == sum(words[t] > 0 for t in found)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(score)
    held_out = [r for r in got.values() if not r["learned"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_documents_of_all_blocks_are_held_out(docs, monkeypatch):
    seen = []
    monkeypatch.setattr(lm, "expectation_maximisation", lambda bucket, by_pair, by_word, n, n_words: seen.append(n.sum()))
    for block_bytes in (2_000, 10_000_000):
        lm.learn_weights(*lm.count_ngrams(docs[1], F.lit(True), block_bytes=block_bytes))
    assert seen[0] == seen[1] > 0


def test_weights_add_up_and_follow_the_better_estimate():
    # Pairs predict the tokens of bucket 5 well, and those of bucket 2 not at all.
    weights = lm.expectation_maximisation(np.array([5, 5, 2]), np.array([-2, -3, 1]), np.array([-20, -20, -8]), np.array([90, 90, 90]), 1000)
    assert np.allclose(weights.sum(1), 1)
    assert weights[5][0] > 0.9 and weights[2][1] > 0.9 and weights[0][0] == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, id string, block int")
    assert lm.score_documents(empty, F.lit(True)).count() == 0


def test_nothing_to_learn_from_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 6), (None, "c", 7)], "doc_id long, text string, block int")
    rows = lm.score_documents(docs, F.lit(False)).collect()
    assert [r["n_known"] for r in rows] == [0, 0, 0]
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in rows)
