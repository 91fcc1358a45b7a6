"""File outputs: Parquet tables and the single-file CSV export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.session import fresh_path

# CSV dialect of the profile export: no header, comma separated, a field with
# a comma or double quote enclosed in double quotes and inner double quotes
# written as backslash-quote.  White space is kept as it is.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` (a ``_SUCCESS`` marker ends a complete write)."""
    df.write.mode(mode).parquet(path)
    return path


def _in_one_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``df`` in order in a single partition, whose task only reads rows that many tasks have sorted and packed."""
    path = fresh_path(df.sparkSession, "export_rows")
    df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).write.option("compression", "zstd").parquet(path)
    reader = df.sparkSession.read.schema(df.schema)
    parts = sorted(unquote(part) for part in reader.parquet(path).inputFiles())
    return reduce(DataFrame.union, map(reader.parquet, parts)).coalesce(1)


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), files: int = 1) -> str:
    """Replace the export at ``path`` with ``files`` headerless CSV part files (one by default).

    One file means one writing task, after all upstream work ran in parallel.
    With ``order_by`` the file is repeatable; the sorting is done before, by
    many tasks, so the writing one needs little memory.  For a large export,
    ``files > 1`` range-partitions on ``order_by`` so that many tasks sort and
    write, and the part files in name order are still in ``order_by`` order.
    """
    if files > 1 and order_by:
        out = df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
    elif files > 1:
        out = df.repartition(files)
    else:
        out = _in_one_partition(df, order_by) if order_by else df.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# Reading back: a quoted empty field is the empty string and an unquoted one
# NULL, as they were written.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_single_csv`` with the same dialect.

    Many tasks share a file, unless a quoted field spans lines: then one task must
    read the file from its start.  Such a field leaves a line with an open quote.
    """
    quotes = F.regexp_replace("value", r'(?s)[^"\\]+|\\.?', "")
    spans = not spark.read.text(path, lineSep="\n").where(F.length(quotes) % 2 == 1).isEmpty()
    lines = {"multiLine": "true"} if spans else {"lineSep": "\n"}
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, **lines).csv(path)
