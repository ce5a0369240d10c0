"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every block of vectors keeps one sorted list per dimension. A query reads its lists from
the end that suits the sign of its component, a few entries deeper each round, and scores
each vector it meets for the first time. No unseen vector can score more than the entries
last read would score together; once that bound is below the k-th best score, the rest of
the block is never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.common import saved, table
from gridstage.llm.vectors import points, search_blocks, usable

BLOCK_ROWS = 8192
FIRST_DEPTH = 16


def threshold_search(matrix: np.ndarray, lists: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores that hold the k best and all ties with the k-th. ``lists`` has, per
    dimension, the rows in ascending order."""
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = np.zeros(len(matrix), dtype=bool)
    rows, scores = [], []
    kth, start, depth = None, 0, FIRST_DEPTH
    while not seen.all():
        read = np.concatenate([lists[::-1][start:depth, up].ravel(), lists[start:depth, down].ravel()])
        if not len(read):  # a query of zeros has no lists
            read = np.arange(len(matrix))
        new = np.zeros(len(matrix), dtype=bool)
        new[read] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        rows.append(new)
        scores.append(matrix[new] @ query)
        start, depth = min(depth, len(matrix)), depth * 2
        reached = np.concatenate(scores)
        if len(reached) >= k:
            kth = np.partition(reached, -k)[-k]
            bound = matrix[lists[-start, up], up] @ query[up] + matrix[lists[start - 1, down], down] @ query[down]
            if bound < kth:
                break
    rows, scores = np.concatenate(rows), np.concatenate(scores)
    best = slice(None) if kth is None else scores >= kth
    return rows[best], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have id and vector (whole numbers, scores within 64 bits). A row never answers
    itself; ties go to the smaller id; vectors are compared with those of equal length.
    Repeated rows count once; an empty side gives no rows.
    """
    integers = lambda rows: rows.select("id", F.col("vector").cast("array<long>").alias("vector"))

    def search(block: pd.DataFrame, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        matrix = np.stack(block["vector"])
        largest = [max(1, abs(int(m.min())), abs(int(m.max()))) for m in (matrix, asked)] if matrix.shape[1] else [1, 1]
        # Floating point is exact up to 2**24 or 2**53 and multiplies faster.
        bound = largest[0] * largest[1] * matrix.shape[1]
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        matrix, asked = matrix.astype(kind), asked.astype(kind)
        lists = np.argsort(matrix, axis=0, kind="stable")
        for q, query in enumerate(asked):
            rows, scores = threshold_search(matrix, lists, query, k + 1)
            yield q, rows, scores.astype(np.int64)

    return search_blocks(integers(queries.distinct()), points(integers(vectors), k + 1, block_rows), search, k, "long")


def inner_product_leaders_of(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners of every fiftieth embedding, by integer inner product."""
    rows = usable(table(spark, folder, "embeddings"), any_zero=True)
    scaled = saved(rows.select("id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector")))
    return top_k(scaled, scaled.where("id % 50 = 0"), 5)
