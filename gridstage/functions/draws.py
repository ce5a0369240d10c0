"""Repeatable uniform draws.

Spark's ``rand(seed)`` depends on how rows are partitioned, so synthetic values are
drawn from a hash of (seed, column name, row id) instead: the same inputs give the
same value on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed: int, column: str, row_id: Column | str) -> Column:
    """Uniform double in [0, 1) from the first 32 bits of md5('seed:column:id')."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    key = F.concat(F.lit(f"{seed}:{column}:"), rid.cast("string"))
    top32 = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return top32.cast("double") / F.lit(4294967296.0)


def rounded_draw(seed: int, column: str, row_id: Column | str, low: float, span: float) -> Column:
    """round(low + span * u), rounding half to even, as an int."""
    return F.bround(F.lit(low) + F.lit(span) * uniform_draw(seed, column, row_id), 0).cast("int")
