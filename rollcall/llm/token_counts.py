"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.word_encoder import length_encoder


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, as `tokenizers` counts them.

    Only lengths leave the Python workers.  Texts are encoded in batches of
    about equal size in bytes, and long texts are split where a token must
    begin, so one long text is never encoded in one piece.  No tokens are
    added; special strings inside a text count as the library's default does.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows and null
    ids give a row each; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = length_encoder(vocabulary)
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            counts = pa.array([sum(lengths) for lengths in encoder.values(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), counts], ["id", "n_bytes", "n_tokens"])

    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema)
