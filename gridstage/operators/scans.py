"""Ordered prefix scans inside groups, split so that no group lands in one task.

``max_before`` answers "what is the largest value among earlier rows of my group?"
A plain window partitioned by the group would put a group holding a third of all rows
into a single task. Here each group is cut into fixed-size chunks of its order column:
a window runs inside each chunk, and the running maximum of the earlier chunks (one
small row per chunk) is joined back as a carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def max_before(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    value: Column,
    out_col: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out_col`` = max(value) over rows of the same group whose integral
    ``order_col`` is strictly smaller. NULL values are ignored; NULL if none.
    ``value`` may be a struct, compared field by field."""
    group = list(group)
    base = df.withColumn("_gs_v", value).withColumn("_gs_chunk", F.floor(F.col(order_col) / chunk))
    inside = Window.partitionBy(*group, "_gs_chunk").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, -1)
    with_inside = base.withColumn("_gs_in", F.max("_gs_v").over(inside))
    per_chunk = base.groupBy(*group, "_gs_chunk").agg(F.max("_gs_v").alias("_gs_cmax"))
    earlier = Window.partitionBy(*group).orderBy("_gs_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*group, "_gs_chunk", F.max("_gs_cmax").over(earlier).alias("_gs_carry"))
    joined = with_inside.join(carry, group + ["_gs_chunk"], "left")
    return joined.withColumn(out_col, F.greatest("_gs_in", "_gs_carry")).drop(
        "_gs_v", "_gs_chunk", "_gs_in", "_gs_carry")
