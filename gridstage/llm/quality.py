"""Score the quality of texts with Naive Bayes support vectors.

A text is the set of its tokens, token pairs and repeats. Each of these n-grams is scaled
by the logarithm of how much likelier it is in good than in poor texts, and a linear
hinge-loss model is fitted on the scaled indicators by dual coordinate descent. The model
is one weight per n-gram bucket, so scoring reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.llm.characters import MARK, mixed, tokens
from gridstage.llm.common import in_small_batches, labelled_sample, saved, table

BITS = 18
# Labelled texts that the model is fitted on, at most.
FIT_ROWS = 12_000
# N-grams of those texts, at most, half for each label: the fit takes about 40 bytes for each.
FIT_NGRAMS = 16_000_000


class QualityModel(NamedTuple):
    """Scaled weight of each n-gram bucket, its square scale, and the score's line."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float


def text_ngrams(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of the distinct n-grams, in order, some texts at a time."""
    shift = np.uint64(64 - BITS)
    for t in tokens(texts):
        pair = (t.row[1:] == t.row[:-1])
        first, second = t.hash[:-1][pair], t.hash[1:][pair]
        pairs = mixed(first * np.uint64(3) + second)
        # A repeat is the same event whatever word is repeated; so is a mark glued to a word.
        shapes = np.where(first == second, np.uint64(1), (t.kind[:-1][pair].astype(np.uint64) << np.uint64(8)) + t.kind[1:][pair] + np.uint64(2))
        glued = shapes * np.uint64(2) + (t.end[:-1][pair] == t.start[1:][pair])
        rows = np.concatenate([t.row, t.row[1:][pair], t.row[1:][pair]]).astype(np.uint64)
        buckets = np.concatenate([t.hash, pairs, mixed(mixed(glued))]) >> shift
        found = np.unique(rows << np.uint64(BITS) | buckets)
        yield (found >> np.uint64(BITS)).astype(np.int64), (found & np.uint64((1 << BITS) - 1)).astype(np.int64)


def margins(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """Signed distance of each text from the model's plane. Texts longer than a stretch add
    up the n-grams of their stretches."""
    total, square = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, buckets in text_ngrams(texts):
        total += np.bincount(rows, model.weights[buckets], len(texts))
        square += np.bincount(rows, model.squares[buckets], len(texts))
    return total / np.sqrt(np.maximum(square, 1e-12)) + model.bias


def fit_hinge(starts: np.ndarray, buckets: np.ndarray, values: np.ndarray, labels: np.ndarray, cost: np.ndarray,
              rounds: int, seed: int) -> tuple[np.ndarray, float]:
    """Linear hinge-loss model by dual coordinate descent: one dual variable per row, each
    set in turn to its best value within [0, cost]."""
    weights, bias = np.zeros(1 << BITS), 0.0
    dual = np.zeros(len(labels))
    norms = np.add.reduceat(np.append(values**2, 0.0), starts[:-1]) * (np.diff(starts) > 0) + 1.0
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(labels)):
            at = slice(starts[i], starts[i + 1])
            gradient = labels[i] * (weights[buckets[at]] @ values[at] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * labels[i]
                weights[buckets[at]] += step * values[at]
                bias += step
                dual[i] = new
    return weights, bias


def fit_score(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic line through the margins, by Newton's method with a small ridge."""
    x = np.column_stack([margin, np.ones_like(margin)])
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        line -= np.linalg.solve(hessian, x.T @ (p - good) + 0.1 * (line - [1.0, 0.0]))
    return float(line[0]), float(line[1])


def fit_model(rows: list[tuple[bool, np.ndarray]], rounds: int = 12, seed: int = 5) -> QualityModel:
    """Fit on (good, buckets) of each labelled text. One class alone gives a constant score."""
    good = np.array([g for g, _ in rows], dtype=bool)
    starts = np.concatenate([[0], np.cumsum([len(b) for _, b in rows])]).astype(np.int64)
    buckets = np.concatenate([b for _, b in rows] or [np.zeros(0)]).astype(np.int64)
    owner = np.repeat(good, np.diff(starts))
    counts = [np.bincount(buckets[owner == side], minlength=1 << BITS) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    ratio[counts[0] + counts[1] <= 3] = 0.0  # n-grams of a single text
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << BITS), ratio**2, 0.0, 1.0, float(np.log(share / (1 - share))))
    square = np.add.reduceat(np.append(ratio[buckets] ** 2, 0.0), starts[:-1]) * (np.diff(starts) > 0)
    values = ratio[buckets] / np.repeat(np.sqrt(np.maximum(square, 1e-12)), np.diff(starts))
    cost = np.where(good, 1.0, min(10.0, good.sum() / (~good).sum()))
    weights, bias = fit_hinge(starts, buckets, values, np.where(good, 1.0, -1.0), cost, rounds, seed)
    reached = np.add.reduceat(np.append(weights[buckets] * values, 0.0), starts[:-1]) * (np.diff(starts) > 0) + bias
    return QualityModel(weights * ratio, ratio**2, bias, *fit_score(reached, good))


def learn_quality(labelled: DataFrame, documents: DataFrame, fit_rows: int = FIT_ROWS, fit_ngrams: int = FIT_NGRAMS) -> QualityModel:
    """Fit on at most ``fit_rows`` labelled texts, fewer if they hold more than ``fit_ngrams``
    n-grams. These are counted where the texts are; one task gets them and returns the
    weights. ``labelled`` has doc_id and quality."""
    schema = "quality int, buckets array<int>"

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets: list[list[np.ndarray]] = [[] for _ in range(len(batch))]
            for rows, buckets in text_ngrams(batch["text"]):
                for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
                    if len(part):
                        sets[rows[part[0]]].append(buckets[part])
            joined = [np.unique(np.concatenate(s)).astype(np.int32) if s else np.zeros(0, np.int32) for s in sets]
            yield pd.DataFrame({"quality": batch["quality"], "buckets": joined})

    def fitted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(q == 1, b) for batch in batches for q, b in zip(batch["quality"], batch["buckets"])]
        model = fit_model(sorted(rows, key=lambda r: (r[0], len(r[1]), r[1].tobytes())))
        arrays = {k: [getattr(model, k).astype(np.float32).tobytes()] for k in ("weights", "squares")}
        yield pd.DataFrame(arrays | {k: [getattr(model, k)] for k in ("bias", "slope", "offset")})

    known = labelled.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = labelled_sample(known, documents, "quality", fit_rows)
    by_hash = Window.partitionBy("quality").orderBy(F.xxhash64("buckets")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = sample.mapInPandas(counted, schema).withColumn("so_far", F.sum(F.size("buckets")).over(by_hash))
    row = saved(
        so_far.where(F.col("so_far") <= fit_ngrams // 2).drop("so_far").coalesce(1)
        .mapInPandas(fitted, "weights binary, squares binary, bias double, slope double, offset double")
    ).first()
    if row is None:
        return fit_model([])
    arrays = [np.frombuffer(row[k], dtype=np.float32) for k in ("weights", "squares")]
    return QualityModel(*arrays, row["bias"], row["slope"], row["offset"])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row, from its text alone; a score of 1 is surely good. A
    text without n-grams (null, empty, blank) gets the score of an average margin of zero
    evidence. Repeated rows repeat; an empty table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            line = m.slope * margins(m, list(batch["text"])) + m.offset
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(line, -30, 30)))})

    return in_small_batches(documents).select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def quality_scores_of(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = learn_quality(labels.where(part != 1), documents)
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
