"""Loading the profile into a relational table from many partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The profile table's key is short; the two JSON documents get the long text
# type of the database at hand, which Spark's dialect for it knows.
PROFILE_COLUMN_TYPES = "emd5 VARCHAR(50)"


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    column_types: str | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``df`` to ``table``, creating the table first when it is missing.

    The table is created by an empty append with ``column_types``; the load
    is then a second append written by ``num_partitions`` tasks in parallel,
    each over its own connection, in batches of ``batch_size`` rows.
    """
    create = df.limit(0).write.mode("append")
    if column_types:
        create = create.option("createTableColumnTypes", column_types)
    create.jdbc(url, table, properties=properties)
    out = df.repartition(num_partitions) if num_partitions else df
    writer = out.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties)


def load_profile_table(df: DataFrame, url: str, table: str, properties: dict, num_partitions: int = 8) -> None:
    """Load a profile (``emd5, left_json, right_json``) into one table of that name.

    Spark cannot declare a JSON column itself; to have one, create the table
    beforehand and the load appends to it.
    """
    write_jdbc(df, url, table, properties, PROFILE_COLUMN_TYPES, num_partitions)
