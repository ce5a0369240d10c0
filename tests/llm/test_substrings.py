"""Repeated passages against a direct count of all substrings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstage.llm import substrings


def direct(texts, length):
    """Removed ranges of each text, from a count of every substring."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=np.int8)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = 1
        edges = np.diff(gone)
        result.append(list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())))
    return result


def made_up_texts():
    """Invented texts with shared passages, copies, runs of one letter and other alphabets."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé😀", k=rng.randint(2, 9))) for _ in range(n))
    common, short = words(40), words(12)
    texts = [words(rng.randint(5, 120)) for _ in range(20)]
    texts += [words(rng.randint(0, 60)) + common + words(rng.randint(0, 60)) for _ in range(25)]
    texts += [words(9) + short + words(9) for _ in range(4)] + [texts[3]] * 3
    return texts + ["x" * 900, "y" * 101, "ab" * 200, common + common, None, "", "short", "z" * 100]


@pytest.mark.parametrize("group_rows", [16_384, 7])
def test_repeats_match_a_direct_count(spark, group_rows, monkeypatch):
    monkeypatch.setattr(substrings.find_repeats, "__defaults__", (group_rows,))
    texts = made_up_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    rows = {r["doc_id"]: r for r in substrings.without_repeated_substrings(frame, 100).select("document.doc_id", "*").collect()}
    for i, expected in enumerate(direct(texts, 100)):
        data = (texts[i] or "").encode()
        assert [(s["start"], s["end"]) for s in rows[i]["removed"]] == expected, i
        assert rows[i]["n_bytes"] == len(data)
        left = b"".join(data[a:b] for a, b in zip([0, *[e for _, e in expected]], [*[s for s, _ in expected], len(data)]))
        assert bytes(rows[i]["kept"]) == left


def test_documents_match_a_direct_count(spark, sf_small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    expected = dict(zip(texts, direct(texts.values(), 400)))
    for r in substrings.without_repeated_substrings_of(spark, sf_small).collect():
        data, spans = (texts[r["doc_id"]] or "").encode(), expected[r["doc_id"]]
        left = b"".join(data[a:b] for a, b in zip([0, *[e for _, e in spans]], [*[s for s, _ in spans], len(data)]))
        assert (r["n_removed"], r["n_spans"]) == (len(data) - len(left), len(spans))
        assert r["kept_sha256"] == hashlib.sha256(left).hexdigest()
        assert r["text"].replace("\ufffd", "") == left.decode(errors="ignore")


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.without_repeated_substrings(empty).count() == 0
