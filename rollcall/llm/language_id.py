"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 24
DIMENSIONS = 8


def windows(texts: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts as rows of ``length`` bytes, the last one filled with zeros.

    Returns the rows, the number of the text that each row is from, and how
    many of its bytes are text.
    """
    counts = np.array([-(-len(t) // length) for t in texts], np.int64)
    rows = np.frombuffer(b"".join(t.ljust(n * length, b"\0") for t, n in zip(texts, counts.tolist(), strict=True)), np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), length)
    ends = np.cumsum(counts)[counts > 0] - 1
    filled[ends] = np.array([len(t) for t in texts])[counts > 0] - (counts[counts > 0] - 1) * length
    return rows.reshape(-1, length), owner, filled


@dataclass
class ByteConvNet:
    """Byte embedding, filters of several widths, ReLU, max pooling over the window, softmax."""

    languages: list[str]
    embedding: np.ndarray  # (256, DIMENSIONS)
    filters: list[np.ndarray]  # for each width: (width * DIMENSIONS, FILTERS)
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], seed: int = 7) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        draw = lambda rows, columns: (rng.standard_normal((rows, columns)) * np.sqrt(2 / rows)).astype(np.float32)
        features = len(WIDTHS) * FILTERS
        return cls(
            languages,
            rng.standard_normal((256, DIMENSIONS)).astype(np.float32),
            [draw(w * DIMENSIONS, FILTERS) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            draw(features, len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list]:
        """Pooled features, and for each width where each filter's maximum stood."""
        pooled, places = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            # A filter's answer to a byte at a place is a row of a 256-row table,
            # so a convolution is a sum of table look-ups.
            tables = [self.embedding @ filters[k * DIMENSIONS : (k + 1) * DIMENSIONS] for k in range(width)]
            last = rows.shape[1] - width + 1
            answers = tables[0][rows[:, :last]]
            for k in range(1, width):
                answers += tables[k][rows[:, k : k + last]]
            place = answers.argmax(1)
            places.append(place)
            pooled.append(np.maximum(np.take_along_axis(answers, place[:, None], 1)[:, 0] + bias, 0))
        return np.concatenate(pooled, 1), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        parts = [self._features(rows[at : at + 64]) for at in range(0, len(rows), 64)]
        return _softmax(np.concatenate(parts) @ self.out + self.out_bias) if parts else np.zeros((0, len(self.languages)), np.float32)

    def _features(self, rows: np.ndarray) -> np.ndarray:
        """As ``_pooled``, without the places; pairs of bytes are looked up at once."""
        pooled = []
        for tables, bias in zip(self._pair_tables(), self.biases, strict=True):
            pairs = rows[:, :-1].astype(np.int32) << 8 | rows[:, 1:]
            width = sum(2 if len(t) > 256 else 1 for t in tables)
            last = rows.shape[1] - width + 1
            answers = None
            at = 0
            for table in tables:
                source = pairs if len(table) > 256 else rows
                found = table.take(source[:, at : at + last], axis=0)
                answers = found if answers is None else np.add(answers, found, out=answers)
                at += 2 if len(table) > 256 else 1
            pooled.append(np.maximum(answers.max(1) + bias, 0))
        return np.concatenate(pooled, 1)

    def _pair_tables(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_tables"):
            self._tables = []
            for width, filters in zip(WIDTHS, self.filters, strict=True):
                single = [self.embedding @ filters[k * DIMENSIONS : (k + 1) * DIMENSIONS] for k in range(width)]
                pairs = [(single[k][:, None] + single[k + 1][None]).reshape(-1, FILTERS) for k in range(0, width - 1, 2)]
                self._tables.append(pairs + single[width - width % 2 :])
        return self._tables

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.003, seed: int = 7) -> None:
        """Adam on the cross entropy, in a fixed random order."""
        rng = np.random.default_rng(seed)
        parameters = [self.embedding, *self.filters, *self.biases, self.out, self.out_bias]
        first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                step += 1
                for p, g, m, v in zip(parameters, self._gradients(rows[chosen], labels[chosen]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        pooled, places = self._pooled(rows)
        error = _softmax(pooled @ self.out + self.out_bias)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        below = (error @ self.out.T) * (pooled > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        for k, (width, weights, place) in enumerate(zip(WIDTHS, self.filters, places, strict=True)):
            own = below[:, k * FILTERS : (k + 1) * FILTERS]
            # Only the place of the maximum takes part.
            at = place[:, :, None] + np.arange(width)
            seen = rows[np.arange(len(rows))[:, None, None], at]
            vectors = self.embedding[seen].reshape(len(rows), FILTERS, -1)
            filters.append(np.einsum("nf,nfd->df", own, vectors))
            biases.append(own.sum(0))
            back = np.einsum("nf,df->nfd", own, weights).reshape(-1, DIMENSIONS)
            np.add.at(embedding, seen.reshape(-1), back)
        return [embedding, *filters, *biases, pooled.T @ error, error.sum(0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id", most_per_language: int = 1000) -> ByteConvNet:
    """Trains a network on labelled texts, at most ``most_per_language`` for each language.

    The sample is fixed: the texts whose ids have the smallest hashes.  The
    middle of each, up to four windows, goes to the driver.  Rows with a null
    text or language are passed over.  Without any, the network knows no
    language, and ``predict_languages`` answers `und` for every text.
    """
    rows = labelled.select(F.xxhash64(id_column).alias("turn"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("text is not null and language is not null")
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return ByteConvNet.initial(["und"])
    # Hashes are even, so a bound on them takes about the wanted number without a sort.
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most_per_language / n))])
    bound = (share[F.col("language")] * 2.0 - 1.0) * float(1 << 63)
    longest = 4 * WINDOW
    middle = F.expr(f"substring(text, greatest(1, cast((length(text) - {longest}) / 2 as int)), {longest})")
    sample = rows.where(F.col("turn") <= bound).select("turn", "language", middle.alias("text")).toPandas().sort_values(["turn", "text"])
    languages = sorted(counts)
    data, owner, filled = windows([t.encode()[: 4 * WINDOW] for t in sample["text"]])
    labels = sample["language"].map({k: i for i, k in enumerate(languages)}).to_numpy()[owner]
    net = ByteConvNet.initial(languages)
    enough = filled >= min(64, filled.max(initial=0))
    net.train(data[enough], labels[enough])
    return net


def predict_languages(docs: DataFrame, net: ByteConvNet, text_column: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text, beside ``row``, a struct of the columns to ``carry``.

    All windows of a text are judged; their probabilities are averaged by the
    bytes they hold.  A text that is null or has no letter gets `und` with
    score 0.  Every row of ``docs`` gives a row.
    """
    rows = docs.select(F.struct(*carry).alias("row"), F.col(text_column).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, at = batch.column("text"), 0
            while at < len(column):  # bounded by bytes, whatever the batch holds
                texts: list[bytes] = []
                known: list[bool] = []
                size = 0
                while at + len(texts) < len(column) and size < 1 << 22:
                    text = column[at + len(texts)].as_py() or ""
                    known.append(any(map(str.isalpha, text)))
                    texts.append(text.encode() if known[-1] else b"")
                    size += len(texts[-1])
                data, owner, filled = windows(texts)
                total = np.zeros((len(texts), len(net.languages)))
                np.add.at(total, owner, net.probabilities(data) * filled[:, None])
                total /= np.maximum(total.sum(1, keepdims=True), 1e-9)
                best = total.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(at, len(texts)),
                        pa.array([net.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                        pa.array(np.where(known, np.clip(total.max(1), 0, 1), 0.0), pa.float64()),
                    ],
                    ["row", "lang_pred", "score"],
                )
                at += len(texts)

    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema)
