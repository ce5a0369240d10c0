"""Connected components of a link table, by alternating star contractions.

Every node moves its links to the smallest node it can see: first among all its neighbours
(large star), then among the smaller ones (small star). The links end as one star per
component, after a number of rounds that grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstage.llm.common import saved


def _contract(seen: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours in ``seen`` (node, other) to the smallest of each node."""
    smallest = seen.groupBy("node").agg(F.min("other").alias("root")).withColumn("root", F.least("root", "node"))
    moved = seen.join(smallest, "node")
    moved = moved.where("other > node") if larger_only else moved
    stars = moved.select(F.col("other").alias("node"), F.col("root").alias("other"))
    if not larger_only:
        stars = stars.union(smallest.select("node", F.col("root").alias("other")))
    return stars.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node of its component.
    Links with a null end are ignored; self-links add no row; no links give no rows."""
    pairs = links.where("a is not null and b is not null and a != b")
    pairs = saved(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        pairs = _contract(both, larger_only=True)
        pairs = saved(_contract(pairs, larger_only=False))
        row = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if row == state:
            return pairs.select("node", F.col("other").alias("root"))
        state = row
