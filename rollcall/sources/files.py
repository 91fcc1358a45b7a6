"""File sources: the feed's JSON record files and Parquet snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.schema import FEED_FIELDS, all_text_schema


def read_json_records(spark: SparkSession, path: str, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Read files that each hold one JSON array of record objects.

    The schema is fixed: the given field names, all nullable strings, so a
    number is read as its text, a missing field is NULL and other fields are
    ignored.  A file is one JSON document in UTF-8, so it is parsed by one task;
    parallelism comes from the number of files.

    No JSON text holds a NUL, so each file is one "line" that Spark keeps in memory.
    With ``multiLine`` it would go back to the file for the text of every number.
    """
    return spark.read.schema(all_text_schema(fields)).option("lineSep", "\0").option("mode", "FAILFAST").json(path)


def read_parquet(spark: SparkSession, pattern: str) -> DataFrame:
    """Read a saved source through a path pattern such as ``<folder>/*.parquet``.

    Hidden and marker files (names starting with ``_`` or ``.``) are never
    read as data.
    """
    return spark.read.parquet(pattern)
