"""Dense, ordered surrogate keys at any scale.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row into one task. Instead:

1. sort globally (a range-partitioned shuffle) and checkpoint the result, which fixes
   both the partition boundaries and the row order inside each partition;
2. count the rows of each partition (one small row per partition);
3. turn the counts into running offsets and add each row's position inside its
   partition, read from ``monotonically_increasing_id`` (partition index in the
   upper bits, position in the lower 33 bits).

The offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data. Ids depend only on the sort order, never on how the
input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _MONO, _OFFSET = "_gs_part", "_gs_mono", "_gs_offset"


def max_id(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` (0 for an empty table): the key a load continues from."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 0,
) -> DataFrame:
    """Add ``id_col`` = start + 1..N following ``order`` without gaps.

    ``order`` should be a total order up to identical rows; identical rows take
    consecutive ids in an unspecified order, which cannot be told apart.
    A sort evaluates an expression anew in every comparison, so ``order`` should name columns.
    The result is checkpointed, so later reads and writes see exactly these ids.
    """
    return number_in_place(df.orderBy(*order).checkpoint(eager=True), id_col, start)


def number_in_place(ordered: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start + 1..N to rows that lie in order already: the result of
    ``assign_dense_ids``, or some of its rows and columns."""
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MONO),
    )
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    in_partition = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        positioned.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, F.lit(start).cast("long") + F.col(_OFFSET) + in_partition + 1)
        .drop(_PART, _MONO, _OFFSET)
    )


def rank_distinct(df: DataFrame, order: Sequence[Column | str], id_col: str, start: int = 0) -> DataFrame:
    """Distinct rows of ``df`` keyed densely in ``order``: the pattern every dimension
    load uses (SELECT DISTINCT, then a new key per row)."""
    return assign_dense_ids(df.distinct(), order, id_col, start)
