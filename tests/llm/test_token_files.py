"""Token files against whole texts encoded at once, and the coder on its own."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridstage.llm import token_files
from gridstage.llm.rans import CHECKPOINT_ROWS, LANES, FrequencyTable
from gridstage.llm.token_files import read_token_files, token_files_of, write_token_files

SCHEMA = "doc_id long, text string, start string"

# Made up for the test.
TEXTS = [
    None, "", " ", "Hello, World!", "It's 3.14 ... and\tTabs\n\nlines", "ÉCOLE naïve café İstanbul ǅ ﬁn",
    "áb́ ́x 한국 한 日本語。中", "Who's?!.. don't we'LL \"Quoted.\" (x)", "x\x1cy\x85z w v", "<|endoftext|> <|startoftext|>",
    "snake_case a.b.c,d;e 1,000.5 Ωσς ΑΣ", "e" * 3000, "🙂🙂 ok🙂.",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def expected(rows, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return {doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for doc_id, text in rows}


def read(spark, folder):
    rows = read_token_files(spark, folder).orderBy("start").collect()
    return [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]


@pytest.mark.parametrize("block_ids", [1 << 18, 40])
def test_round_trip_equals_whole_texts(spark, tmp_path, tokenizer_json, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    rows = [(100 - 3 * i, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    write_token_files(docs, str(tmp_path / "files"), tokenizer_json, end_id=1)
    ids = expected(rows, tokenizer_json)
    at, wanted = 0, []
    for doc_id in sorted(ids):
        wanted.append((doc_id, at, ids[doc_id]))
        at += len(ids[doc_id])
    assert read(spark, str(tmp_path / "files")) == wanted


def test_null_and_repeated_ids_and_empty_table(spark, tmp_path, tokenizer_json):
    docs = spark.createDataFrame([(2, "b", ""), (None, "a", ""), (2, "b", ""), (1, None, "")], SCHEMA)
    write_token_files(docs, str(tmp_path / "some"), tokenizer_json, end_id=1)
    found = read(spark, str(tmp_path / "some"))
    assert [r[0] for r in found] == [None, 1, 2, 2] and [r[1] for r in found] == [0, 2, 3, 5]
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_json, end_id=1)
    assert read(spark, str(tmp_path / "none")) == []


def test_damaged_block_is_noticed(spark, tmp_path, tokenizer_json):
    write_token_files(spark.createDataFrame([(1, "some words", "")], SCHEMA), str(tmp_path / "a"), tokenizer_json, end_id=1)
    blocks = spark.read.parquet(str(tmp_path / "a/blocks"))
    blocks.selectExpr("part", "start", "tokens", "doc_ids", "lengths", "data", "crc32 + 1 as crc32").write.parquet(str(tmp_path / "b/blocks"))
    spark.read.parquet(str(tmp_path / "a/frequencies")).write.parquet(str(tmp_path / "b/frequencies"))
    with pytest.raises(Exception, match="damaged block"):
        read(spark, str(tmp_path / "b"))


def test_stored_documents(spark, sf_small, tokenizer_json):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    ids = expected(docs, tokenizer_json)
    found = {r["doc_id"]: (r["n_tokens"], r["ids_crc32"]) for r in token_files_of(spark, sf_small).collect()}
    assert found == {d: (len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, i in ids.items()}


@pytest.mark.parametrize("size, symbols", [(0, 1), (1, 1), (3, 2), (64, 5), (5000, 1), (5000, 3000), (LANES * (2 * CHECKPOINT_ROWS + 5) + 7, 900)])
def test_coder_round_trip_and_ranges(size, symbols):
    draws = np.random.default_rng(size)
    ids = (draws.zipf(1.3, size) % symbols * 7).astype(np.uint32)
    table = FrequencyTable(*np.unique(ids, return_counts=True))
    block = table.encode(ids)
    assert (table.decode(block) == ids).all()
    for first, end in [(0, 1), (size // 3, size // 2), (size // 2, size), (max(0, size - 1), size + 5)]:
        assert (table.decode(block, first, end) == ids[first:end]).all()


def test_coder_comes_near_the_entropy():
    ids = np.random.default_rng(1).zipf(1.5, 300_000) % 1000
    symbols, counts = np.unique(ids, return_counts=True)
    bits = -(counts * np.log2(counts / len(ids))).sum()
    assert len(FrequencyTable(symbols, counts).encode(ids)) < 1.05 * bits / 8 + 8 * 3 * LANES
