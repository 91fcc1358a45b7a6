"""A bigram model with deleted interpolation, counted and applied over the cluster.

Documents are dealt into blocks.  A block asks for the counts of its distinct
words and word pairs, sorted by hash and cut into ranges; the tasks that sum up
a range answer each block in the order of its question.  So a word or pair
travels once for each block, not for each time it stands in a text, and no task
ever holds all counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.word_hashes import mixed, word_hashes
from rollcall.session import saved

#: Stand for the end of a text, which is a token, and for its start, which isn't.
END, START = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD1B54A32D192ED03)
WORDS, PAIRS = 0, 1
#: Contexts are told apart by the power of two of their frequency.
BUCKETS = 48
#: Probabilities are sorted into this many steps for each power of ten.
STEPS = 8


def numbered(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and each one's place among them.

    Sorting numbers alone is far faster than sorting places by them.  So places
    are put into the low bits, and only if that confuses numbers with the same
    high bits, places are sorted after all.
    """
    if not len(x):
        return x, np.zeros(0, np.int64)
    bits = np.uint64(len(x).bit_length())
    order = (np.sort(x >> bits << bits | np.arange(len(x), dtype=np.uint64)) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    if (x[order[1:]] < x[order[:-1]]).any():
        order = np.argsort(x)
    ordered = x[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.empty(len(x), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


class Tokens:
    """All tokens of some texts as numbers: ``words`` and ``pairs`` are distinct, ``word`` and ``pair`` say which each token is and ends."""

    def __init__(self, texts: list[str | None]):
        hashed = [word_hashes(t) for t in texts]
        self.lengths = np.array([len(h) + 1 for h in hashed], np.int64)
        tokens = np.concatenate([part for h in hashed for part in (h, [END])]) if hashed else np.zeros(0, np.uint64)
        before = np.roll(tokens, 1)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before[self.starts] = START
        self.words, self.word = numbered(tokens)
        self.pairs, self.pair = numbered(mixed(before + mixed(tokens)))

    def counts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the texts chosen by a mask have each word and each pair."""
        chosen = np.repeat(texts, self.lengths)
        return np.bincount(self.word[chosen], minlength=len(self.words)), np.bincount(self.pair[chosen], minlength=len(self.pairs))

    def context_counts(self, word_counts: np.ndarray, n_documents: int) -> np.ndarray:
        """How often each token's context occurs in training: the word before it, or a text's start."""
        found = np.roll(word_counts[self.word], 1)
        found[self.starts] = n_documents
        return found


def _packed(sorted_numbers: np.ndarray) -> bytes:
    """Differences of sorted numbers, byte by byte, of which the high ones are zero and compress well."""
    return np.diff(sorted_numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(-1), dtype=np.uint64)


@dataclass
class Interpolation:
    """Totals of the training tokens, and for each context bucket the weights of pairs, words and chance."""

    n_tokens: int
    n_words: int
    n_documents: int
    weights: np.ndarray  # (BUCKETS, 3)


def count_ngrams(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 10_000_000, range_bytes: int = 20_000_000) -> tuple[DataFrame, DataFrame]:
    """Counts words and pairs of the documents for which ``learn`` holds.

    Returns the documents with their blocks, and the written answers to these.
    ``block_bytes`` is the text that a task holds at once, and ``range_bytes`` the
    text whose words or pairs one task sums up.  Texts are dealt into blocks by
    id and text, so null or repeated ids don't gather.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks, ranges = max(1, -(-size // block_bytes)), max(1, -(-size // range_bytes))
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).alias("block")
    )

    def ask(block: pa.Table) -> pa.Table:
        found: dict = {k: [] for k in ("block", "kind", "range", "keys", "counts")}
        tokens = Tokens(block.column("text").to_pylist())
        for kind, keys, counts in zip((WORDS, PAIRS), (tokens.words, tokens.pairs), tokens.counts(block.column("learn").to_numpy()), strict=True):
            # Hashes are even, so equal ranges of them hold about as many keys.
            cuts = np.searchsorted(keys, np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)).tolist() + [len(keys)]
            for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if start < end:
                    for name, value in zip(found, (block.column("block")[0].as_py(), kind, k, _packed(keys[start:end]), counts[start:end].astype(np.uint32).tobytes()), strict=True):
                        found[name].append(value)
        return pa.table(found, schema=pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("range", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(questions: pa.Table) -> pa.Table:
        keys = [_unpacked(k) for k in questions.column("keys").to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        totals = [[0] * len(keys) for _ in range(2)]
        every, place = numbered(np.concatenate(keys))
        del keys
        counts = np.bincount(place, np.concatenate([np.frombuffer(c, np.uint32) for c in questions.column("counts").to_pylist()]), len(every)).astype(np.uint64)
        totals[0][0], totals[1][0] = int(counts.sum()), int((counts > 0).sum())
        return pa.table(
            {
                "block": questions.column("block"),
                "kind": questions.column("kind"),
                "range": questions.column("range"),
                "counts": pa.array([c.tobytes() for c in np.split(counts[place], ends)], pa.binary()),
                "n": pa.array(totals[0], pa.int64()),
                "n_distinct": pa.array(totals[1], pa.int64()),
            }
        )

    asked = rows.groupBy("block").applyInArrow(ask, "block long, kind int, range long, keys binary, counts binary")
    answers = asked.groupBy("kind", "range").applyInArrow(answer, "block long, kind int, range long, counts binary, n long, n_distinct long")
    return rows, saved(answers, "counts")


def _counts_of(answers: pa.Table, kind: int) -> np.ndarray:
    rows = sorted((r["range"], r["counts"]) for r in answers.select(["kind", "range", "counts"]).to_pylist() if r["kind"] == kind)
    return np.frombuffer(b"".join(c for _, c in rows), np.uint64).astype(np.float64)


def _parts(pair: np.ndarray, context: np.ndarray, word: np.ndarray, n_tokens: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context bucket, and the estimates from pair and word counts."""
    bucket = np.minimum(BUCKETS - 1, np.log2(np.maximum(context, 0.5)).astype(np.int64) + (context > 0))
    return bucket, pair / np.maximum(context, 1), word / max(n_tokens, 1)


def learn_weights(rows: DataFrame, answers: DataFrame, every: int = 1) -> Interpolation:
    """Learns the mixture's weights by expectation-maximisation.

    In each ``every``-th block (by default in all), a tenth of the training documents is held out:
    their pairs are the held-out counts, and are judged by the counts of all
    other documents of the corpus.  What the driver gets is a table of how often
    each combination of bucket and (rounded) estimates occurs, whose size
    doesn't grow with the corpus.
    """
    totals = answers.where(F.col("kind") == WORDS).agg(F.sum("n"), F.sum("n_distinct")).first()
    n_tokens, n_words = (int(x or 0) for x in totals)
    n_documents = rows.where("learn").count()

    def tally(block: pa.Table, known: pa.Table) -> pa.Table:
        tokens = Tokens(block.column("text").to_pylist())
        chosen = block.column("held").to_numpy()
        own_words, own_pairs = tokens.counts(chosen)
        word_counts, pair_counts = _counts_of(known, WORDS) - own_words, _counts_of(known, PAIRS) - own_pairs
        held = np.repeat(chosen, tokens.lengths)
        context = tokens.context_counts(word_counts, n_documents - int(chosen.sum()))[held]
        others = n_tokens - int(held.sum())
        bucket, by_pair, by_word = _parts(pair_counts[tokens.pair[held]], context, word_counts[tokens.word[held]], others)
        step = lambda p: np.where(p > 0, np.round(STEPS * np.log10(np.maximum(p, 1e-30))), 1).astype(np.int64)
        cells, n = np.unique(np.stack([bucket, step(by_pair), step(by_word)], 1), axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "by_pair": cells[:, 1], "by_word": cells[:, 2], "n": n.astype(np.int64)})

    held_out = F.col("block") % every == 0
    held = F.col("learn") & (F.pmod(F.xxhash64("id", "text", F.lit("held out")), F.lit(10)) == 0)
    cells = rows.where(held_out).withColumn("held", held).groupBy("block").cogroup(answers.where(held_out).groupBy("block")).applyInArrow(tally, "bucket long, by_pair long, by_word long, n long")
    table = cells.groupBy("bucket", "by_pair", "by_word").agg(F.sum("n").alias("n")).orderBy("bucket", "by_pair", "by_word").toPandas()
    return Interpolation(n_tokens, n_words, n_documents, expectation_maximisation(*(table[c].to_numpy() for c in ("bucket", "by_pair", "by_word", "n")), n_words))


def expectation_maximisation(bucket: np.ndarray, by_pair: np.ndarray, by_word: np.ndarray, n: np.ndarray, n_words: int, rounds: int = 50) -> np.ndarray:
    """Weights of (pair, word, chance) for each bucket that make the held-out counts most likely.

    A bucket is joined by one pretended event, shared out like the average of all
    buckets, so that buckets without held-out counts have sensible weights.
    """
    value = lambda step: np.where(step > 0, 0.0, 10.0 ** (step / STEPS))
    estimates = np.stack([value(by_pair), value(by_word), np.full(len(n), 1 / (n_words + 1))], 1)
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (n / shares.sum(1))[:, None]
        sums = np.zeros((BUCKETS, 3))
        np.add.at(sums, bucket, shares)
        average = (sums.sum(0) + 1e-3) / (sums.sum() + 3e-3)
        weights = (sums + average) / (sums + average).sum(1, keepdims=True)
    weights[0] = [0.0, *(weights[0][1:] / weights[0][1:].sum())]  # a context that was never seen
    return weights


def score_documents(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", smoothing: float = 0.1) -> DataFrame:
    """The model's log10 probability of every whole text.

    Tokens are words, A-Z as a-z, and then one end.  The model mixes three
    estimates of a token: how often it follows the word before it, how often it
    occurs at all, and an equal chance for each known word and one for all
    unknown ones.  The weights depend on how often the word before occurs.

    Returns ``id``, ``learned`` (whether the model saw the text), ``n_tokens``,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (under word counts with
    additive ``smoothing`` alone) and ``score``.  A null text is an empty one,
    whose only token is its end.  Without training documents, all tokens are
    unknown.  Repeated rows count as often as they occur.
    """
    rows, answers = count_ngrams(docs, learn, id_column, text_column)
    model = learn_weights(rows, answers)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        tokens = Tokens(block.column("text").to_pylist())
        word_counts, pair_counts = _counts_of(known, WORDS), _counts_of(known, PAIRS)
        own = word_counts[tokens.word]
        bucket, by_pair, by_word = _parts(pair_counts[tokens.pair], tokens.context_counts(word_counts, model.n_documents), own, model.n_tokens)
        weights = model.weights[bucket]
        chance = weights[:, 0] * by_pair + weights[:, 1] * by_word + weights[:, 2] / (model.n_words + 1)
        base = np.log10((own + smoothing) / (model.n_tokens + smoothing * (model.n_words + 1)))
        return pa.table(
            {
                "id": block.column("id"),
                "learned": block.column("learn"),
                "n_tokens": tokens.lengths,
                "n_known": np.add.reduceat((own > 0).astype(np.int64), tokens.starts),
                "train_tokens": np.full(len(tokens.lengths), model.n_tokens, np.int64),
                "base_score": np.add.reduceat(base, tokens.starts),
                "score": np.add.reduceat(np.log10(chance), tokens.starts),
            }
        )

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
