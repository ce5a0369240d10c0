"""Tell the language of a text by known words first, then by shorter and shorter n-grams.

The model holds the log frequency of common words per language. A word that no language
knows is judged by its 5-character n-grams; if none of them is known either, by those of
4, 3, 2 and at last 1 character. The language with the largest sum over all words wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.characters import LETTER, Tokens, substring_hash, tokens
from gridstage.llm.common import in_small_batches, labelled_sample, saved, table

NGRAM = 5
# Entries of each table. A language may keep the words or n-grams that make up at least
# (languages / ENTRIES) of its own, so no table can grow beyond this.
ENTRIES = 1 << 17
# Texts with a known language that the model is fitted on, at most.
FIT_ROWS = 12_000
UNKNOWN = "und"


class Frequencies(NamedTuple):
    keys: np.ndarray
    logs: np.ndarray  # one row per key, one column per language

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash, and whether it is known."""
        at = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == hashes if len(self.keys) else np.zeros(len(hashes), bool)


class LanguageModel(NamedTuple):
    languages: list[str]
    words: Frequencies
    ngrams: list[Frequencies]  # by length, from 1


def letter_runs(texts: Iterable[str | None]) -> Iterator[Tokens]:
    for t in tokens(text.lower() if text else text for text in texts):
        word = t.kind == LETTER
        yield Tokens(*(column[word] for column in t[:5]), t.sums)


def word_ngrams(t: Tokens, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hash) of the n-grams inside the given words."""
    count = np.maximum(t.end[word] - t.start[word] - n + 1, 0)
    owner = np.repeat(word, count)
    start = t.start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, substring_hash(t.sums, start, start + n)


def log_likelihoods(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the sum over its words for each language, and the number of words."""
    total, words = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), dtype=np.int64)
    for t in letter_runs(texts):
        words += np.bincount(t.row, minlength=len(texts))
        if not model.languages:
            continue
        at, known = model.words.find(t.hash)
        unseen = np.flatnonzero(~known)
        value = np.zeros((len(t.row), len(model.languages)), dtype=np.float32)
        value[known] = model.words.logs[at[known]]
        for frequencies, n in zip(reversed(model.ngrams), range(NGRAM, 0, -1)):
            owner, hashes = word_ngrams(t, unseen, n)
            at, known = frequencies.find(hashes)
            owner, at = owner[known], at[known]
            if len(owner):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                count = np.diff(np.append(first, len(owner)))
                value[owner[first]] = np.add.reduceat(frequencies.logs[at], first, axis=0) / count[:, None]
                unseen = np.setdiff1d(unseen, owner[first], assume_unique=True)
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(t.row, value[:, k], len(texts))
    return total, words


def learn_languages(labelled: DataFrame, documents: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Count words and n-grams per language in at most ``fit_rows`` of the ``labelled``
    documents (doc_id, lang). Spark sums the counts; only common entries leave it."""
    known = labelled.where("doc_id is not null and lang is not null").select("doc_id", "lang")
    languages = [r["lang"] for r in known.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], Frequencies(np.zeros(0, np.uint64), np.zeros((0, 0))), [])
    number = {language: k for k, language in enumerate(languages)}

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            of_text = batch["lang"].map(number).to_numpy()
            for t in letter_runs(batch["text"]):
                all_words = np.arange(len(t.row))
                for n in range(NGRAM + 1):
                    owner, hashes = word_ngrams(t, all_words, n) if n else (all_words, t.hash)
                    language = of_text[t.row[owner]]
                    for k in np.unique(language):
                        found, times = np.unique(hashes[language == k], return_counts=True)
                        yield pd.DataFrame({"n": n, "hash": found.view(np.int64), "language": k, "times": times})

    sample = labelled_sample(known, documents, "lang", fit_rows)
    of = lambda k: F.sum(F.when(F.col("language") == k, F.col("times")).otherwise(0))
    columns = [f"l{k}" for k in range(len(languages))]
    counts = saved(
        sample.mapInPandas(counted, "n int, hash long, language int, times long")
        .groupBy("n", "hash").agg(*[of(k).alias(c) for k, c in enumerate(columns)])
    )
    totals = {r["n"]: [r[c] for c in columns] for r in counts.groupBy("n").agg(*[F.sum(c).alias(c) for c in columns]).collect()}

    def frequencies(n: int) -> Frequencies:
        total = np.array(totals.get(n, [0] * len(columns)))
        common = F.lit(False)
        for c, of_language in zip(columns, total.tolist()):
            common = common | (F.col(c) >= max(2.0, of_language * len(columns) / ENTRIES))
        rows = counts.where((F.col("n") == n) & common).toPandas()
        keys = rows["hash"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        logs = np.log((rows[columns].to_numpy(np.float64) + 0.5) / (total + 0.5 * (len(rows) + 1)))
        return Frequencies(keys[order], logs[order].astype(np.float32))

    return LanguageModel(languages, frequencies(0), [frequencies(n) for n in range(1, NGRAM + 1)])


def predict(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """(lang, score) of each text; equal sums go to the first language in order."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    total, words = log_likelihoods(model, texts)
    if not model.languages or not len(texts):
        return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
    odds = np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700))
    return pd.DataFrame({
        "lang": names[np.where(words > 0, total.argmax(axis=1), len(names) - 1)],
        "score": np.where(words > 0, 1 / odds.sum(axis=1), 0.0),
    })


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(document, told): every input row as a struct, with its language and score.

    The score is the probability of the language if all were equally frequent. A text that
    is null or has no letters is ``und`` with score 0; so is every text if nothing was
    learned. Repeated rows repeat; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def told(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict(shared.value, list(texts))

    rows = in_small_batches(documents).select(F.struct("*").alias("document"))
    # Declared nondeterministic so that a filter on the result doesn't run the model twice.
    return rows.select("document", told.asNondeterministic()(F.col("document.text")).alias("told"))


def document_languages_of(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = table(spark, folder, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = learn_languages(documents.where(part != 2), documents)
    part = F.crc32(F.col("document.doc_id").cast("string")) % 4
    return with_language(documents.select("doc_id", "text"), model).select(
        "document.doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"),
        F.col("told.lang").alias("lang_pred"), "told.score",
    )


def in_known_languages(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows whose language is told with at least ``min_score``, all columns kept. The
    languages are learned from the rows' own ``lang``; a null ``lang`` is filled in."""
    rows = with_language(documents, learn_languages(documents, documents)).where(F.col("told.score") >= min_score)
    filled = F.coalesce("document.lang", "told.lang").alias("lang")
    return rows.select(*[filled if c == "lang" else F.col("document")[c].alias(c) for c in documents.columns])
