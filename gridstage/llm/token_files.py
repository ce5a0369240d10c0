"""Write the token ids of a corpus as compressed binary blocks, and read them back.

A folder of token files holds two Parquet tables. ``frequencies`` is the static table that
all blocks share: every id of the corpus with its count. ``blocks`` has one row for a few
hundred thousand ids of whole documents, in ascending order of doc_id:

- part, start: which run of documents it belongs to, and the ids of that run before it
- doc_ids, lengths: its documents and how many ids each has
- data, crc32: the coded ids (see ``rans``) and their checksum

Blocks are coded and read independently of each other, each by any task.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridstage.llm.common import checkpoint_folder, in_small_batches, table
from gridstage.llm.rans import FrequencyTable
from gridstage.operators.materialize import Scratch

BLOCK_IDS = 1 << 18
# Words whose ids a task remembers; all are forgotten when there are more.
REMEMBERED = 400_000
# Between a letter and one of these marks a new token starts in any case.
MARK_AFTER_LETTER = re.compile(r"(?<=[A-Za-z])(?=[.,;:!?])")
NO_LETTER = "￿"
BLOCK_SCHEMA = "part int, start long, tokens long, doc_ids array<long>, lengths array<long>, data binary, crc32 long"


class _Letters(dict):
    """Each letter as the tokenizer's model sees it, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        seen = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = seen[0][0] if len(seen) == 1 else NO_LETTER
        return self[code]


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    For tokenizers that drop white space, split runs of letters from all other characters
    and treat each letter alone; the ids are then those of the whole text.
    """

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.encode_special_tokens = True
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = _Letters(self.tokenizer)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        model, mixed = self.tokenizer.model, []
        for word in words:
            seen = word.translate(self.letters) if word.isalpha() and unicodedata.is_normalized("NFC", word) else NO_LETTER
            if NO_LETTER in seen:
                mixed.append(word)
            else:
                self.known[word] = np.array([t.id for t in model.tokenize(seen)], dtype=self.id_type).tobytes()
        for word, found in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype=self.id_type).tobytes()

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """The ids of each text as bytes, with ``end`` after them."""
        words = [MARK_AFTER_LETTER.sub(" ", text).replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(w for w in set(chain.from_iterable(words)) if w not in self.known)
        ids = self.known.__getitem__
        return [b"".join(map(ids, w)) + end for w in words]


@lru_cache(maxsize=1)
def _tokenizer(json: str) -> WordTokenizer:
    return WordTokenizer(json)


def tokenized(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(doc_id, ids): the ids of every text and ``end_id``, as little-endian integers."""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        end = np.array([end_id], dtype=tokenizer.id_type).tobytes()
        for batch in batches:
            ids = tokenizer.encode([t or "" for t in batch.column("text").to_pylist()], end)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = in_small_batches(documents).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encoded, "doc_id long, ids binary")


def id_counts(tokens: DataFrame, id_type: np.dtype) -> DataFrame:
    """(id, count) over all documents, added up in each task first."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), id_type), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "count"])

    counts = tokens.select("ids").mapInArrow(counted, "id long, count long")
    return counts.groupBy("id").agg(F.sum("count").alias("count"))


def _frequency_table(counts: DataFrame) -> FrequencyTable:
    """One row for each id that occurs, so at most as many as the vocabulary has."""
    rows = counts.toPandas()
    return FrequencyTable(rows["id"].to_numpy(dtype=np.int64), rows["count"].to_numpy(dtype=np.int64))


def _blocks(ordered: DataFrame, frequencies: FrequencyTable, id_type: np.dtype) -> DataFrame:
    """Code the documents of each partition in their order, whole documents to a block."""

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, doc_ids, ids = 0, 0, [], []

        def block() -> pa.RecordBatch:
            lengths = [len(i) // id_type.itemsize for i in ids]
            data = frequencies.encode(np.frombuffer(b"".join(ids), id_type))
            row = {"part": part, "start": start, "tokens": sum(lengths), "doc_ids": doc_ids, "lengths": lengths,
                   "data": data, "crc32": zlib.crc32(data)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = pa.schema([
            ("part", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("data", pa.binary()), ("crc32", pa.int64()),
        ])
        size = 0
        for batch in batches:
            for part, doc_id, found in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids"))):
                doc_ids.append(doc_id)
                ids.append(found)
                size += len(found) // id_type.itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    start, size, doc_ids, ids = start + size, 0, [], []
        if ids:
            yield block()

    return ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(coded, BLOCK_SCHEMA)


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to a new folder.

    Null texts count as empty. Null doc_ids come first, documents of one doc_id one after
    the other. An empty table gives files without blocks.
    """
    id_type = _tokenizer(tokenizer_json).id_type
    scratch = Scratch(documents.sparkSession, "tokens")
    stored = f"{scratch.root}/ids"
    tokenized(documents, tokenizer_json, end_id).write.option("compression", "zstd").parquet(stored)
    tokens = documents.sparkSession.read.parquet(stored)
    id_counts(tokens, id_type).write.parquet(f"{folder}/frequencies")
    frequencies = _frequency_table(documents.sparkSession.read.parquet(f"{folder}/frequencies"))
    blocks = _blocks(tokens.orderBy("doc_id", F.crc32("ids")), frequencies, id_type)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")
    scratch.close()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document: how many ids all documents before it have,
    and its own ids as little-endian 32-bit integers. A damaged block raises an error."""
    frequencies = _frequency_table(spark.read.parquet(f"{folder}/frequencies"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that was written.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "lengths", "data", "crc32")

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, doc_ids, lengths, data, crc32 = (c[i] for c in batch.columns)
                data = data.as_py()
                if zlib.crc32(data) != crc32.as_py():
                    raise ValueError(f"damaged block at id {start.as_py()}")
                ids = frequencies.decode(data).astype("<u4").tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(start.as_py() + ends[:-1]),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                ], ["doc_id", "start", "ids"])

    return placed.mapInArrow(decoded, "doc_id long, start long, ids binary")


def token_files_of(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back.
    ``tokenizer`` is a file's path, by default that of word_bpe_49k.json in TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        json = file.read()
    out = f"{checkpoint_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), out, json, end_id)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
