"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

A neighbour of a neighbour is likely a neighbour. Each round joins the neighbour lists with
themselves, so every point meets the neighbours of its neighbours in both directions, and
keeps the nearest. A query starts at a few entry points and keeps expanding the nearest
points it has met.

Points are dealt by hash into blocks with a graph each, so a block is searched in the
memory of one task and the index grows by adding blocks. Every block answers every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.llm.common import saved, table
from gridstage.llm.vectors import points, search_blocks, usable

BLOCK_ROWS = 4096
DEGREE = 20  # neighbours kept for each point
AROUND = 28  # neighbours in either direction that take part in a round
ROUNDS = 4
ENTRIES, BEAM, HOPS = 64, 16, 9
AT_ONCE = 256


def _nearest(matrix: np.ndarray, nodes: np.ndarray, candidates: list[np.ndarray]) -> list[np.ndarray]:
    """The DEGREE nearest of each node's candidates."""
    width = max(map(len, candidates))
    padded = np.full((len(nodes), width), -1)
    for i, c in enumerate(candidates):
        padded[i, : len(c)] = c
    scores = np.einsum("nkd,nd->nk", matrix[padded], matrix[nodes])
    scores[(padded < 0) | (padded == nodes[:, None])] = -np.inf
    keep = min(DEGREE, width)
    best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
    return [p[b[s[b] > -np.inf]].astype(np.int32) for p, b, s in zip(padded, best, scores)]


def neighbour_graph(indexed: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Add ``node`` (a number within the block) and ``near`` (nodes) to the points."""
    numbered = saved(
        indexed.withColumn("node", F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("vector"), "ids")) - 1)
        .withColumn("nodes", F.count("*").over(Window.partitionBy("block")))
    )
    # At first everyone's neighbours are drawn at random.
    draws = F.transform(
        F.sequence(F.lit(1), F.lit(DEGREE)),
        lambda i: F.pmod(F.xxhash64("block", "node", i), F.col("nodes")).cast("int"),
    )
    graph = numbered.select("block", "node", F.array_distinct(draws).alias("near"))
    places = numbered.select(F.col("block").alias("of_block"), F.col("node").alias("place"), F.col("vector").alias("at"))

    def improved(place: pd.DataFrame, met: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(place), len(place["at"].iloc[0])), dtype=np.float32)
        matrix[place["place"]] = np.stack(place["at"])
        nodes, candidates, near = met["node"].to_numpy(), list(met["met"]), []
        for i in range(0, len(met), AT_ONCE):
            near += _nearest(matrix, nodes[i : i + AT_ONCE], candidates[i : i + AT_ONCE])
        return pd.DataFrame({"block": place["of_block"].iloc[0], "node": nodes, "near": near})

    for turn in range(rounds):
        forward = graph.select("block", "node", F.explode("near").alias("other"))
        both = forward.union(forward.select("block", F.col("other").alias("node"), F.col("node").alias("other")))
        shuffled = F.array_sort(F.transform(
            F.collect_set("other"), lambda o: F.struct(F.xxhash64(o, F.lit(turn)).alias("draw"), o.alias("other"))
        ))
        around = both.groupBy("block", "node").agg(F.slice(shuffled, 1, AROUND)["other"].alias("around"))
        around = saved(around)
        via = around.select("block", F.col("node").alias("start"), F.explode("around").alias("node"))
        met = (
            via.join(around, ["block", "node"]).select("block", F.col("start").alias("node"), F.col("around").alias("met"))
            .union(graph)
            .groupBy("block", "node").agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
        )
        graph = saved(
            places.groupBy("of_block").cogroup(met.groupBy("block")).applyInPandas(improved, "block long, node int, near array<int>")
        )
    return numbered.join(graph, ["block", "node"])


def greedy_search(matrix: np.ndarray, near: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of all points met by each query, minus infinity for those not met."""
    n, every = len(matrix), np.arange(len(queries))
    scores = np.full((len(queries), n), -np.inf, dtype=np.float32)
    entries = np.linspace(0, n - 1, min(ENTRIES, n)).astype(int)
    scores[:, entries] = queries @ matrix[entries].T
    open_scores = scores.copy()
    beam = min(BEAM, n)
    for _ in range(HOPS):
        best = np.argpartition(-open_scores, beam - 1, axis=1)[:, :beam]
        useful = np.take_along_axis(open_scores, best, 1) > -np.inf
        open_scores[every[:, None], best] = -np.inf
        owner = np.repeat(every, useful.sum(axis=1) * near.shape[1])
        met = near[best[useful]].ravel()
        new = (met >= 0) & (scores[owner, met] == -np.inf)
        pairs = np.unique(owner[new] * n + met[new])
        if not len(pairs):
            break
        owner, met = np.divmod(pairs, n)
        scores[owner, met] = open_scores[owner, met] = np.einsum("nd,nd->n", queries[owner], matrix[met])
    return scores


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k rows of ``vectors`` found nearest to each of ``queries`` by inner product.

    Both have id and vector. Scores are exact, in double precision; a row never answers
    itself; ties go to the smaller id; vectors are compared with those of equal length.
    Repeated rows count once; an empty side gives no rows. A block no larger than the
    entry points plus what is met is in effect searched whole.
    """

    def search(block: pd.DataFrame, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        block_vectors = np.stack(block["vector"])
        row_of = np.empty(len(block), dtype=np.int64)
        row_of[block["node"]] = np.arange(len(block))
        near = np.full((len(block), DEGREE), -1)
        for row, nodes in enumerate(block["near"]):
            near[row, : len(nodes)] = row_of[nodes]
        matrix = block_vectors.astype(np.float32)
        for at in range(0, len(asked), AT_ONCE):
            scores = greedy_search(matrix, near, asked[at : at + AT_ONCE].astype(np.float32))
            # A few more than needed, as single precision can swap close ones.
            wanted = min(k + 12, len(block))
            best = np.argpartition(-scores, wanted - 1, axis=1)[:, :wanted]
            for i, rows in enumerate(best):
                rows = rows[scores[i, rows] > -np.inf]
                yield at + i, rows, block_vectors[rows] @ asked[at + i]

    graph = neighbour_graph(points(vectors, k + 1, block_rows)).drop("nodes")
    return search_blocks(queries.distinct(), graph, search, k, "double")


def nearest_embeddings_of(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = saved(usable(table(spark, folder, "embeddings"), any_zero=False))
    return nearest_neighbours(rows, rows.where("id % 20 = 0"), 20)
