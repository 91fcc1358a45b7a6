"""Reading a roster from a relational database in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str,
    num_partitions: int,
    fetch_size: int = 10_000,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` ranges of a numeric column.

    Each range is read by its own task over its own connection.  Spark's first
    range also takes values below the lower bound and NULLs, and the last one
    values from the upper bound on, so no row is lost or read twice at the
    edges.  ``fetch_size`` is the number of rows per round trip.
    """
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, partition_column, properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props
    )
