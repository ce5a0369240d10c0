"""Mix document sources to target weights by Pareto order sampling.

A source whose target is 2.4 times its size gets two certain copies of every document;
the remaining 0.4 are a sample of its documents. For the sample each document draws a
uniform number and is ranked by the odds of that number divided by its inclusion odds.
The documents of lowest rank are taken until the source's remaining words are reached,
so the size of the sample is fixed although the inclusion odds are unequal.

The rank at which a source stops is found by narrowing: words are summed in 4,096 rank
intervals, then in 4,096 parts of the interval where the target is reached, and only the
documents of that last part are put in order. No source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.llm.common import saved, table, uniform, word_count
from gridstage.operators.lookups import lookup_join

INTERVALS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeat: int) -> DataFrame:
    """Words each source should give, from (key, source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the total.
    A share above ``max_repeat`` times the source's size stops there, and the excess goes
    to the other sources by weight. Ordered by size per weight, the stopped sources come
    first, so running sums find the final share per unit of weight directly.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeat))
    ranked = sizes.select("key", "source", "source_size", weight.alias("weight"), limit.alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    share = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shares = ranked.withColumn("share", share)
    open_share = F.max(F.when(F.col("limit") >= F.col("share") * F.col("weight"), F.col("share"))).over(whole)
    return shares.select(
        "key",
        "source_size",
        F.least("limit", F.coalesce(open_share, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def rank_of(size: Column, *identity: Column, length_exponent: float, seed: int) -> Column:
    """Odds of a uniform draw over the document's inclusion odds, mapped into (0, 1)."""
    draw = uniform(F.lit(seed), *identity)
    inclusion_odds = F.pow(size.cast("double") + 1, F.lit(-length_exponent))
    ratio = draw / (1 - draw) / inclusion_odds
    return ratio / (1 + ratio)


def _reached(bins: DataFrame, keys: list[str], width: float) -> DataFrame:
    """The interval of each source in which its running words reach ``wanted``."""
    running = F.sum("words").over(Window.partitionBy("key").orderBy("bin"))
    first = F.min(F.when(F.col("total") >= F.col("wanted"), F.col("bin"))).over(Window.partitionBy("key"))
    return (
        bins.withColumn("total", running)
        .withColumn("first", first)
        .where(F.col("bin") == F.col("first"))
        .select(*keys, (F.col("total") - F.col("words")).alias("below"), F.col("bin").alias("reached"),
                ((F.col("bin") + 1) * F.lit(width)).alias("edge"))
    )


def sampling_plan(sized: DataFrame, weights: Sequence[int], max_repeat: int) -> DataFrame:
    """Per source: its target, certain copies, and the rank below which documents get one
    copy more. ``sized`` has key, source, size and rank."""
    sizes = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    ratio = F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))
    targets = saved(
        source_targets(sizes, weights, max_repeat)
        .withColumn("copies", F.coalesce(F.floor(ratio), F.lit(0)))
        .withColumn("wanted", F.col("target") - F.col("copies") * F.col("source_size"))
    )
    wide, narrow = 1.0 / INTERVALS, 1.0 / INTERVALS**2
    bins = sized.groupBy("key", F.floor(F.col("rank") / wide).alias("bin")).agg(F.sum("size").alias("words"))
    first = saved(_reached(bins.join(targets.select("key", "wanted"), "key"), ["key", "wanted"], wide))
    near = (
        lookup_join(sized.select("key", "size", "rank"), first, ["key"], "inner")
        .where(F.floor(F.col("rank") / wide) == F.col("reached"))
        .select("key", "size", "rank", "wanted", "below")
    )
    bins = (
        near.groupBy("key", "wanted", "below", F.floor(F.col("rank") / narrow).alias("bin"))
        .agg(F.sum("size").alias("words"))
        .withColumn("wanted", F.col("wanted") - F.col("below"))
    )
    second = saved(_reached(bins, ["key", "wanted"], narrow))
    last = (
        lookup_join(near.select("key", "size", "rank"), second, ["key"], "inner")
        .where(F.floor(F.col("rank") / narrow) == F.col("reached"))
    )
    running = F.sum("size").over(Window.partitionBy("key").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    # The document that crosses the target is taken if that brings the source nearer to it.
    misses = F.col("below") + running - F.col("size") / 2 > F.col("wanted")
    stops = (
        last.withColumn("miss", misses)
        .groupBy("key")
        .agg(F.coalesce(F.min(F.when(F.col("miss"), F.col("rank"))), F.max("edge")).alias("stop"))
    )
    return saved(targets.join(stops, "key", "left").select("key", "source_size", "target", "copies", "stop"))


def mix(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    max_repeat: int = 3,
    length_exponent: float = 0.25,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``documents`` has doc_id, text and source. Returns one row per input row: ``document``
    (the whole input row as a struct, so no other column name can clash), size in words,
    source_size, target and copies. With ``length_exponent`` above zero the extra copy is
    likelier for a short document, so that a few long ones do not decide a source.

    Null text and empty text have size 0; a null source is a source of its own; equal rows
    share one draw and are taken or left together; an empty table gives no rows.
    """
    size = word_count(F.col("document.text"))
    key = F.coalesce(F.concat(F.lit("s"), F.col("document.source").cast("string")), F.lit("-"))
    rows = documents.select(F.struct("*").alias("document")).select("document", key.alias("key"), size.alias("size"))
    identity = F.col("document.doc_id"), F.xxhash64("document.text")
    rows = rows.withColumn("rank", rank_of(F.col("size"), *identity, length_exponent=length_exponent, seed=seed))
    sized = saved(rows.select("key", F.col("document.source").alias("source"), "size", "rank"))
    plan = sampling_plan(sized, weights, max_repeat)
    extra = F.when((F.col("rank") < F.col("stop")) & (F.col("copies") < max_repeat), 1).otherwise(0)
    return lookup_join(rows, plan, ["key"], "left").select(
        "document", "size", "source_size", "target", (F.col("copies") + extra).alias("copies")
    )


def mixture_of(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document of the corpus."""
    return mix(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The documents themselves, each repeated as often as the mix takes it."""
    copies = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return (
        mix(documents, **options)
        .where("copies > 0")
        .select("document", F.explode(copies).alias("copy"))
        .select("document.*")
    )
