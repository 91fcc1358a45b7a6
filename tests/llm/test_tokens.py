import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import id_files, packing
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.word_encoder import WordEncoder, encoded, id_encoder
from rollcall.session import fresh_path

# Made-up texts with everything that could part words differently.
ODD = ["<|endoftext|> a  b\n c\t d", " x", "  ", "\n", "a\n\n b", "don't <|endoftext|>x I 'm 'll", "é x. y, z.,", "日本語 テスト", "Σ ΑΣ ΑΣ.", "x" * 500 + " y", "", None, "a _b 1 2.5 ½ ²", "\x1c a\x1f b", "word word. word, WORD Word.", " ".join("x" + chr(c) + "y" for c in range(0xAA, 0x260)), "\u0130stanbul\u0130. \u0130!?", "Thing.\nIn $$$ one$$$ |\n\ntwo,.\n THE!!\nend_of it's.\n\n", "x<|endoftext|>.y <|startoftext|>", "a stra\u00dfe \u00e9t\u00e9 na\u00efve \u0149a"]
VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def texts(spark) -> list:
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    return [*ODD, *(r["text"] for r in docs.orderBy("doc_id").limit(60).collect())]


@pytest.fixture(scope="module")
def docs(spark):
    found = texts(spark)
    return found, spark.createDataFrame(list(enumerate(found)), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_words_give_the_ids_of_whole_texts(spark, name):
    id_encoder.cache_clear()
    found = texts(spark)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded(path(name), found)] == plain_ids(name, found)
    forgetful = WordEncoder(path(name), len, most_words=50)
    forgetful.batch_chars = 500
    assert [sum(v) for v in forgetful.values(found)] == [len(ids) for ids in plain_ids(name, found)]


def test_counts(docs):
    found, frame = docs
    rows = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(frame, path(VOCABULARIES[0])).collect()}
    assert rows == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(found, plain_ids(VOCABULARIES[0], found)))}


@pytest.mark.parametrize("capacity", [7, 2048])
def test_packing_gives_back_every_document(docs, capacity):
    found, frame = docs
    rows = packing.pack_documents(frame, path(VOCABULARIES[1]), capacity=capacity, tokens_at_once=5000).orderBy("id", "piece").collect()
    ids: dict = {}
    places: dict = {}
    for r in rows:
        assert r["start"] == len(ids.setdefault(r["id"], [])) and r["start"] == r["piece"] * capacity
        ids[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: [*x, 0] for i, x in enumerate(plain_ids(VOCABULARIES[1], found))}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity


def test_long_documents_meet_short_ones_stored_elsewhere(spark):
    # 11 and 9 tokens with the end, stored apart; two together fill a sequence.
    texts = ["the " * 10] * 600 + ["the " * 8] * 600
    frame = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 2), "doc_id long, text string")
    rows = packing.pack_documents(frame, path(VOCABULARIES[1]), capacity=20, tokens_at_once=3000)
    assert {r["length"] for r in rows.select("length").distinct().collect()} == {9, 11}
    assert 600 <= rows.select("sequence_id").distinct().count() < 660


def test_best_fit_uses_the_tightest_bin():
    for seed in range(200):
        rng = random.Random(seed)
        capacity = rng.choice([7, 8, 31, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [(room, k) for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting)[1]] -= length
            else:
                rooms.append(capacity - length)
        assert packing.best_fit(lengths, capacity)[1] == len(rooms)


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 31, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003, dtype=np.uint64).astype("<u4")
    data = id_files.pack_bits(ids, bits)
    assert len(data) == -(-1003 * bits // 8)
    for start, count in ((0, 1003), (7, 1), (500, 503), (1002, 1), (3, 0)):
        assert (id_files.unpack_bits(data, bits, start, count) == ids[start : start + count]).all()


def test_id_files_round_trip(spark, docs, monkeypatch):
    found, frame = docs
    folder = fresh_path(spark, "ids")
    files = id_files.write_id_files(frame, path(VOCABULARIES[0]), 50257, folder)
    rows = id_files.read_id_files(spark, files, folder, frame.schema["doc_id"].dataType).withColumn("crc", F.crc32("ids")).orderBy("id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(rows, plain_ids(VOCABULARIES[0], found), strict=True)):
        expected = np.array([*ids, 0], "<u4")
        assert (row["id"], row["start"], row["n_tokens"], row["crc"]) == (i, start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_empty_tables_null_and_repeated_ids(spark):
    schema = "doc_id long, text string, id string, ids int"
    empty = spark.createDataFrame([], schema)
    odd = spark.createDataFrame([(None, "a", "", 1), (3, "b", "", 1), (3, "b", None, None)], schema)
    for frame, n in ((empty, 0), (odd, 3)):
        folder = fresh_path(spark, "ids")
        files = id_files.write_id_files(frame, path(VOCABULARIES[0]), 50257, folder)
        assert id_files.read_id_files(spark, files, folder, frame.schema["doc_id"].dataType).count() == n
        assert packing.pack_documents(frame, path(VOCABULARIES[1])).count() == n
        assert count_tokens(frame, path(VOCABULARIES[0])).count() == n
