"""Single stages of the corpus preparation on made-up documents."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from (doc_id, text), without a language and of one source."""
    return spark.createDataFrame([(i, text, None, "s", len(text or "")) for i, text in rows], SCHEMA)


def words(start: int, end: int) -> str:
    return " ".join(f"w{k}" for k in range(start, end))


def test_near_duplicates_from_80_percent_on_are_removed(spark):
    # Of 100 five-word sequences each, 90 are shared: 90 / 110 = 82 %.  Then 86 / 114 = 75 %.
    docs = documents(spark, [(1, words(0, 104)), (2, words(10, 114)), (3, words(1000, 1104)), (4, words(1014, 1118))])
    assert sorted(r["doc_id"] for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]


def test_null_and_repeated_ids_keep_one_row_of_each_text(spark):
    docs = documents(spark, [(7, words(0, 50))] * 3 + [(7, words(100, 150)), (None, words(200, 250)), (None, words(200, 250)), (None, words(300, 350))])
    kept = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect())
    assert kept == {(7, words(0, 50)): 1, (7, words(100, 150)): 1, (None, words(200, 250)): 1, (None, words(300, 350)): 1}


def test_mix_takes_null_and_repeated_ids_as_often_as_others(spark):
    # With a single source, every row is taken once.
    rows = [(7, words(0, 50))] * 4 + [(None, words(100, 150)), (None, words(200, 250)), (8, words(300, 350))]
    assert Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mixed_sources(spark, documents(spark, rows), "").collect()) == Counter(rows)


def test_documents_stay_when_no_language_is_known(spark):
    docs = documents(spark, [(1, words(0, 50)), (2, "12 !?"), (3, None), (4, "Ein Satz.")])
    assert sorted((r["doc_id"], r["lang"]) for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [(1, None), (4, None)]


def test_credentials_are_redacted_and_lengths_follow(spark):
    # Made-up credentials; values labelled as sure by their form are what the forest learns from.
    keys = [f"the key AKIA{'QZXW' * 3}{k:04d} opens it" for k in range(30)]
    rows = [*enumerate(keys), (100, None), (101, ""), (102, "Nothing here. The secret: patience.")]
    found = {r["doc_id"]: r for r in corpus_pipeline.without_secrets(spark, documents(spark, rows), "").collect()}
    assert found[3]["text"] == "the key [SECRET] opens it" and found[3]["n_chars"] == 25
    assert [found[k]["text"] for k in (100, 101, 102)] == [None, "", rows[-1][1]]


def test_all_documents_are_packed(spark):
    pieces = corpus_pipeline.packed(spark, documents(spark, [(1, "a b"), (2, None), (1, "a b")]).coalesce(1), "").collect()
    assert Counter(r["doc_id"] for r in pieces) == {1: 2, 2: 1} and len({r["sequence_id"] for r in pieces}) == 1


def test_a_run_without_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
