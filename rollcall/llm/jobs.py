"""One job per corpus operation, over the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm import (
    centroid_clusters,
    curriculum,
    id_files,
    language_id,
    language_model,
    line_cleaning,
    merkle,
    near_duplicates,
    packing,
    secret_scan,
    simhash_groups,
    source_divergence,
    token_counts,
)
from rollcall.session import fresh_path, saved


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_: Column, folds: int) -> Column:
    return F.crc32(id_.cast("string").cast("binary")) % folds


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the line rules, with the counts behind it."""
    return line_cleaning.clean_lines(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id").drop("clean_text")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    counts = token_counts.count_tokens(_documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled ones."""
    docs = _documents(spark, tables_dir)
    held_out = _fold(F.col("doc_id"), 3) == 1
    net = language_id.learn_languages(docs.where(~held_out))
    predicted = language_id.predict_languages(docs, net)
    return predicted.select("row.doc_id", (_fold(F.col("row.doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in each document, and its text without them."""
    docs = _documents(spark, tables_dir)
    forest = secret_scan.train_forest(secret_scan.labelled_findings(docs))
    scanned = secret_scan.scan_secrets(docs.select("doc_id", "source", "text"), forest)
    n_secrets = F.size(F.filter("findings", lambda x: x["score"] >= 0.5))
    return scanned.select("doc_id", F.size("findings").alias("n_candidates"), n_secrets.alias("n_secrets"), "findings", "redacted")


def rising_and_falling_schedule(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in code point order, null last.

    Light sources come mostly early and heavy ones mostly late: a weight of 1
    falls from 1.5 to 0.5 over the training, 2 stays, and 3 grows from 1.5 to 4.5.
    """
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ends = {0: (1.5, 0.5), 1: (2.0, 2.0), 2: (1.5, 4.5)}
    knots = [F.array(*[F.struct(F.lit(float(t)).alias("time"), F.lit(w).alias("weight")) for t, w in enumerate(ends[k])]) for k in ends]
    chosen = F.when(number % 3 == 0, knots[0]).when(number % 3 == 1, knots[1]).otherwise(knots[2])
    return sources.withColumn("knots", chosen).select("source", F.explode("knots").alias("knot")).select("source", "knot.*")


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and number of words of each document, written once, as the mix reads them several times."""
    size = F.coalesce(F.regexp_count("text", F.lit(line_cleaning.WORD + "+")), F.lit(0)).cast("long")
    return saved(docs.select("doc_id", "source", size.alias("size")), "sizes")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when each document is trained on, for sources with changing weights."""
    docs = sizes(_documents(spark, tables_dir))
    placed = curriculum.assign_positions(docs, rising_and_falling_schedule(docs))
    # Documents that are not taken come last, in a random order that spreads them.
    first = F.coalesce(F.get("positions", F.lit(0)), 1.5 + F.xxhash64("id") / F.lit(2.0**64))
    ordered = placed.withColumn("position", first).repartitionByRange("position").sortWithinPartitions("position", "id")
    return ordered.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "positions")


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited one, whose last half is the next document's start."""
    docs = merkle.with_next_text(_documents(spark, tables_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    # Each step is used several times by the next, which keeps Spark from computing it twice.
    docs = docs.withColumn("edited", edited)
    docs = docs.select(
        F.col("id").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle.fingerprint(F.col("text")).alias("fingerprint"),
        merkle.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        merkle.fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    near = {f"near_{name}": merkle.likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint")) for name in ("edited", "next")}
    return docs.withColumns(near).drop("next_fingerprint")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), capacity=2048, end_id=0)
    return pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def written_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents, written to bit-packed files and read back."""
    docs = _documents(spark, tables_dir)
    folder = fresh_path(spark, "ids")
    files = id_files.write_id_files(docs, vocabulary("byte_bpe_50k.json"), 50257, folder)
    read = id_files.read_id_files(spark, files, folder, docs.schema["doc_id"].dataType)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word sequences, and the one to keep of each."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each text is under a bigram model of nine tenths of the documents."""
    docs = _documents(spark, tables_dir)
    scored = language_model.score_documents(docs, _fold(F.col("doc_id"), 10) != 0)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with how tight the clusters are."""
    clustered = centroid_clusters.cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    written = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return clustered.withColumn("centroid_sha256", written).withColumnRenamed("id", "vec_id").drop("centroid")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return simhash_groups.group_by_fingerprint(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return source_divergence.source_divergence(_documents(spark, tables_dir))
