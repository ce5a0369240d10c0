"""Vector tables dealt into blocks, and search of a stated set of queries against all blocks.

Equal vectors are one point with its smallest ids: a vector shared by a third of all rows
is compared once, and no result can need more of its ids than a query returns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstage.llm.common import saved

# Queries that meet a block at a time.
QUERY_ROWS = 4096


def usable(vectors: DataFrame, any_zero: bool) -> DataFrame:
    """(id, vector) of the rows of vec_id and embedding that can be compared: no null id,
    null vector, or null or non-finite component, and not all zero unless ``any_zero``."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    good = F.forall("vector", finite) & (F.lit(any_zero) | F.exists("vector", lambda x: x != 0))
    doubles = F.col("embedding").cast("array<double>").alias("vector")
    return vectors.where("vec_id is not null").select(F.col("vec_id").alias("id"), doubles).where(good)


def points(rows: DataFrame, keep: int, block_rows: int) -> DataFrame:
    """(block, vector, ids): distinct vectors with their ``keep`` smallest ids, dealt by hash
    into blocks of about ``block_rows``. A block holds vectors of one length only."""
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    smallest = rows.distinct().withColumn("order", order).where(F.col("order") <= keep)
    distinct = saved(smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    blocks = max(1, -(-distinct.count() // block_rows))
    block = F.size("vector").cast("long") * blocks + F.pmod(F.xxhash64("vector"), F.lit(blocks))
    return saved(distinct.select(block.alias("block"), "vector", "ids"))


def search_blocks(
    queries: DataFrame,
    indexed: DataFrame,
    search: Callable[[pd.DataFrame, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    k: int,
    score_type: str,
) -> DataFrame:
    """The k best ids for each query over all blocks: (query_id, rank, vec_id, score).

    ``search`` gets one block of ``indexed`` (block, vector, ids and more) and a matrix of
    queries, and yields the number of a query, rows of the block and their scores: at least
    the k + 1 best, of which one may be the query itself.
    """
    # One row for each block of thousands of vectors.
    blocks = indexed.select(F.col("block").alias("of_block"), F.size("vector").alias("length")).distinct()
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("of_part")
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("length"), part).join(F.broadcast(blocks), "length")
    offered = indexed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def searched(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            ids, names = block["ids"].to_numpy(), asking["query_id"].to_numpy()
            for q, rows, scores in search(block, np.stack(asking["query"])):
                name = np.concatenate([ids[r] for r in rows] or [np.zeros(0, np.int64)])
                score = np.repeat(scores, [len(ids[r]) for r in rows])
                other = name != names[q]
                best = np.lexsort((name[other], -score[other]))[:k]
                found.append(pd.DataFrame({"query_id": names[q], "vec_id": name[other][best], "score": score[other][best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    hits = (
        offered.groupBy("block", "part").cogroup(asked.groupBy("of_block", "of_part"))
        .applyInPandas(searched, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
