"""Validation chains: each event may name the event it validates, which may name
another, and so on. For every event this finds where its chain stops: at an event
that validates nothing ('root'), at an id that is not an event ('dangling'), or on
reaching an event already on the chain ('cycle').

Chains are resolved by pointer doubling: after round k every event knows the event
2^k steps ahead (or where its chain ended), so a chain of any length needs about
log2(events) rounds of one join each, never one round per step. Events whose chain has
ended leave the working set, and every round is written out to cut the lineage.
Cycles are rare; their members and tails get a second, smaller doubling pass that
measures the distance to the cycle and the cycle's length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.operators.materialize import Scratch
from gridstage.sources.warehouse import Warehouse


def next_links(evento: DataFrame) -> DataFrame:
    """(x, nxt, kind): x's successor event, or its chain end kind when it has none."""
    ids = evento.where(F.col("id_evento").isNotNull()).select(F.col("id_evento").alias("x")).distinct()
    nxt = (evento.where(F.col("id_evento").isNotNull())
           .groupBy(F.col("id_evento").alias("x"))
           .agg(F.min("id_evento_validado").alias("v")))
    known = ids.select(F.col("x").alias("v"), F.lit(True).alias("_known"))
    joined = nxt.join(known, "v", "left")
    return joined.select(
        "x",
        F.when(F.col("_known"), F.col("v")).alias("nxt"),
        F.when(F.col("v").isNull(), F.lit("root"))
        .when(F.col("_known").isNull(), F.lit("dangling")).alias("kind"))


def resolve_validation_chains(spark: SparkSession, evento: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """(id_evento, root_id, depth, status) for every distinct non-NULL event id.

    Rounds are written under ``scratch`` (a new work folder when not given); the
    result is read from there, so the folder must outlive the returned frame.
    """
    scratch = scratch or Scratch(spark, "validation-chains")
    links = scratch.write(next_links(evento))
    n = links.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)

    # Pass 1: pos = event 2^k steps ahead, or the chain's last event once `kind` is set.
    state = links.select(
        "x", F.coalesce("nxt", "x").alias("pos"),
        F.when(F.col("nxt").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("steps"),
        "kind")
    done = [state.where(F.col("kind").isNotNull())]
    active = state.where(F.col("kind").isNull())
    for k in range(rounds):
        if active.isEmpty():
            break
        known = active
        for part in done:
            known = known.unionByName(part)
        ahead = known.select(
            F.col("x").alias("pos"), F.col("pos").alias("_pos"), F.col("steps").alias("_steps"),
            F.col("kind").alias("_kind"))
        stepped = scratch.write(active.drop("kind").join(ahead, "pos").select(
            "x", F.col("_pos").alias("pos"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_kind").alias("kind")))
        ended_now = stepped.where(F.col("kind").isNotNull())
        done.append(ended_now)
        active = stepped.where(F.col("kind").isNull())
        # A finite chain always has an event one round from its end, so a round that
        # ends no chain leaves only events whose chains loop. Their positions are on a
        # cycle once the steps taken are as many as the events left.
        if ended_now.isEmpty() and 2 ** (k + 1) >= active.count():
            break
    finished = done[0]
    for part in done[1:]:
        finished = finished.unionByName(part)
    ended = finished.select(F.col("x").alias("id_evento"), F.col("pos").alias("root_id"),
                            F.col("steps").cast("int").alias("depth"), F.col("kind").alias("status"))
    if active.isEmpty():
        return ended
    return ended.unionByName(_cycles(active.select("x", "pos"), links, rounds, scratch))


def _cycles(remaining: DataFrame, links: DataFrame, rounds: int, scratch: Scratch) -> DataFrame:
    """Depth of events whose chain never ends: distance to the cycle + cycle length - 1."""
    on_cycle = remaining.select(F.col("pos").alias("x")).distinct().withColumn("_c", F.lit(True))
    succ = links.select("x", "nxt")
    state = (remaining.select("x").join(succ, "x").join(on_cycle, "x", "left")
             .select("x", F.col("nxt").alias("pos"), F.col("x").alias("low"),
                     F.when(F.col("_c"), F.lit(0)).alias("tail")))
    state = scratch.write(state)
    for k in range(rounds):
        ahead = state.select(F.col("x").alias("pos"), F.col("pos").alias("_pos"),
                             F.col("low").alias("_low"), F.col("tail").alias("_tail"))
        stepped = scratch.write(state.join(ahead, "pos").select(
            "x", F.col("_pos").alias("pos"), F.least("low", "_low").alias("low"),
            F.coalesce("tail", F.lit(2 ** k) + F.col("_tail")).alias("tail"),
            (F.least("low", "_low") < F.col("low")).alias("_moved")))
        # Once no window minimum moves, every window covers its whole cycle.
        settled = stepped.where(F.col("_moved") | F.col("tail").isNull()).isEmpty()
        state = stepped.drop("_moved")
        if settled:
            break
    # On a cycle, `low` now covers the whole cycle: its smallest event labels it.
    cycle_nodes = state.join(on_cycle, "x").select("x", F.col("low").alias("label"))
    sizes = cycle_nodes.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    labelled = cycle_nodes.join(sizes, "label").select(F.col("x").alias("pos"), "size")
    # Every event's far position lies on its cycle.
    return (state.join(labelled, "pos")
            .select(F.col("x").alias("id_evento"), F.lit(None).cast("long").alias("root_id"),
                    (F.col("tail") + F.col("size") - 1).cast("int").alias("depth"),
                    F.lit("cycle").alias("status")))


def resolve_validation_chains_of(spark, root):
    return resolve_validation_chains(spark, Warehouse(spark, root).table("evento"))
