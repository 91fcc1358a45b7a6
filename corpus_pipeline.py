"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage works on what the one before it kept, as written to Parquet.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import curriculum, jobs, language_id, near_duplicates, packing, secret_scan
from rollcall.session import saved


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents without a letter, and fills in the language where it is missing.

    Without any labelled document to learn from, languages stay null.
    """
    predicted = language_id.predict_languages(docs, language_id.learn_languages(docs), carry=tuple(docs.columns))
    # Only texts without a letter have a score of 0.
    kept = predicted.where("score > 0").select("row.*", F.expr("nullif(lang_pred, 'und')").alias("predicted language"))
    return kept.withColumn("lang", F.coalesce("lang", "predicted language")).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``row number`` of their own, also where ``doc_id`` is null or repeated.

    It is the row's place in the Parquet files that ``docs`` comes from, so it is the
    same whenever they are read.  Other documents are written first.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select(*docs.columns, place.alias("row number"))
    except AnalysisException:
        return saved(docs, "numbered").select(*docs.columns, place.alias("row number"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 % of its five-word sequences: the one with the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates.near_duplicates(rows, percent=80, bands=36, rows=5, id_column="row number")
    return rows.join(groups.where("not kept").select(F.col("id").alias("row number")), "row number", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    forest = secret_scan.train_forest(secret_scan.labelled_findings(docs))
    redacted = secret_scan.scan_secrets(docs, forest).withColumn("text", F.col("redacted"))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and orders the documents as the sources' changing weights ask."""
    rows = numbered(docs)
    sized = jobs.sizes(rows.withColumn("doc_id", F.col("row number")))
    placed = curriculum.assign_positions(sized, jobs.rising_and_falling_schedule(sized))
    taken = placed.where("taken > 0").select(F.col("id").alias("row number"), F.explode("positions").alias("position"))
    return rows.join(taken, "row number").repartitionByRange("position").sortWithinPartitions("position", "doc_id").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 2,048 tokens, in the order that the source mix gave them."""
    return packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"), spread=False).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
