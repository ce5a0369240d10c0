"""Move old events out of the warehouse into a monthly archive, and back."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.operators.materialize import Scratch
from gridstage.plans.reports import months_before_latest
from gridstage.plans.rewrites import Change, RewriteRun
from gridstage.sources.warehouse import SEGMENT_COLUMN, Warehouse, list_names, swap_folders

# Events and all that belongs to them, children first.
EVENT_DETAILS = {"evento_sp": "captures", "evento_og": "links", "evento_cf": "markers", "evento_instante": None, "evento": None}


def reachable(scratch: Scratch, start: DataFrame, steps: DataFrame) -> DataFrame:
    """The ids of ``start`` and all that follow from them over any number of ``steps``, rows of
    (id_evento, named). Each round follows jumps twice as long as those of the round before, so
    a long chain takes few rounds. Jumps that would multiply on the way keep their length."""
    found = scratch.write(start.select("id_evento").distinct())
    jumps = scratch.write(steps.select("id_evento", "named").distinct())
    most, doubling = 2 * jumps.count(), True
    while True:
        onward = jumps.join(found, "id_evento", "left_semi").select(F.col("named").alias("id_evento")).distinct()
        reached = scratch.write(onward.join(found, "id_evento", "left_anti"))
        if reached.isEmpty():
            return found
        found = found.unionByName(reached)
        doubling = doubling and joined_jumps(jumps) <= most
        if doubling:
            first = jumps.select(F.col("id_evento").alias("first"), F.col("named").alias("id_evento"))
            jumps = scratch.write(first.join(jumps, "id_evento").select(F.col("first").alias("id_evento"), "named").distinct())


def joined_jumps(jumps: DataFrame) -> int:
    """How many pairs of ``jumps`` there are of which one ends where the other begins."""
    ends = jumps.groupBy(F.col("named").alias("id_evento")).agg(F.count("*").alias("ending"))
    begins = jumps.groupBy("id_evento").agg(F.count("*").alias("beginning"))
    return ends.join(begins, "id_evento").agg(F.sum(F.col("ending") * F.col("beginning"))).first()[0] or 0


def archivable(scratch: Scratch, evento: DataFrame, instants: DataFrame, months: int) -> DataFrame:
    """(id_evento, month) of the events that started over ``months`` before the latest start and
    that no staying event names as validated, directly or through others that stay for it."""
    starts = instants.where("inicio_utc is not null").groupBy("id_evento").agg(F.max("inicio_utc").alias("start"))
    limit = months_before_latest(instants, months)  # a single row
    old = scratch.write(evento.select("id_evento").distinct().join(starts, "id_evento").join(F.broadcast(limit))
                        .where("start < _limit").select("id_evento", F.trunc("start", "month").alias("month")))
    ids = old.select("id_evento")
    named = (evento.where("id_evento_validado is not null").select("id_evento", F.col("id_evento_validado").alias("named")).distinct()
             .join(ids.withColumnRenamed("id_evento", "named"), "named", "left_semi"))
    between = scratch.write(named.join(ids, "id_evento", "left_semi"))
    staying = reachable(scratch, named.join(ids, "id_evento", "left_anti").select(F.col("named").alias("id_evento")), between)
    return old.join(staying, "id_evento", "left_anti")


def archive_old_events(spark: SparkSession, warehouse: Warehouse, archive: str, run_id: str, months: int = 24,
                       on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Move events older than ``months`` with all their rows to ``archive``/<table>.parquet, by
    month of start: (month, events, captures, links, markers).

    Events without a known start stay, and so do those that a staying event refers to. The
    archive is complete before any row leaves the warehouse. A stopped run is finished under the
    same ``run_id`` and then has every row in one place; a later run finds nothing to move.
    """
    run = RewriteRun(warehouse, run_id)

    def plan() -> dict[str, Change]:
        evento, scratch = warehouse.table("evento"), Scratch(spark, "archivable")
        moved = run.keep("moved", archivable(scratch, evento, warehouse.raw("evento_instante"), months))
        scratch.close()
        ids = moved.select("id_evento")
        report = moved.groupBy("month").agg(F.count("*").alias("events"))
        changes = {}
        for name, column in EVENT_DETAILS.items():
            held = run.affected(name, ids)
            gone = held.rows.join(moved, "id_evento").drop("load_id").withColumn("run_id", F.lit(run_id))
            (gone.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "run_id").parquet(f"{archive}/{name}.parquet"))
            changes[name] = Change(held.rows.join(ids, "id_evento", "left_anti"), held.segments)
            if column:
                report = report.join(gone.groupBy("month").agg(F.count("*").alias(column)), "month", "left")
        run.keep("report", report.na.fill(0))
        return changes

    run.stage_changes(plan)
    run.publish_changes(list(EVENT_DETAILS), on_published)
    return spark.read.parquet(f"{run.dir}/report")


def archived_parts(spark: SparkSession, path: str, months: Sequence[date]) -> list[str]:
    """The folders of an archived table, month=<month>/run_id=<run>, for these months."""
    return [f"month={m}/{run}" for m in sorted(set(months)) for run in list_names(spark, f"{path}/month={m}")]


def returning(scratch: Scratch, evento: DataFrame, terminal: DataFrame, archived: DataFrame) -> DataFrame:
    """(id_evento, month, refused) of ``archived`` events. Refused are those whose id is in use
    again, whose terminal is not stored, or that name an event that is neither stored nor
    returning, directly or through others that are refused."""
    ids = scratch.write(archived.select("id_evento", "month").distinct())
    named = scratch.write(archived.where("id_evento_validado is not null")
                          .select(F.col("id_evento").alias("named"), F.col("id_evento_validado").alias("id_evento")).distinct())
    stored = evento.select("id_evento").distinct()
    lost = archived.where("id_terminal is not null").join(terminal.select("id_terminal").distinct(), "id_terminal", "left_anti")
    unknown = named.join(stored, "id_evento", "left_anti").join(ids, "id_evento", "left_anti")
    bad = (lost.select("id_evento").unionByName(ids.join(stored, "id_evento", "left_semi").select("id_evento"))
           .unionByName(unknown.select(F.col("named").alias("id_evento"))))
    # An id in use again stands for the stored event, which those that name it may keep naming.
    onward = named.join(stored, "id_evento", "left_anti")
    refused = reachable(scratch, bad, onward).withColumn("refused", F.lit(True))
    return ids.join(refused, "id_evento", "left").na.fill(False, ["refused"])


def restore_archived_events(spark: SparkSession, warehouse: Warehouse, archive: str, months: Sequence[date],
                            run_id: str, on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Move the archived events that started in ``months`` (first days) back to the warehouse
    with all their rows: (month, restored, refused), in events.

    Events that would break a reference or reuse an id stay in the archive (see ``returning``).
    All rows are in the warehouse, events before their details, before any leaves the archive. A
    stopped run is finished under the same ``run_id`` and then has every row in one place.
    """
    run = RewriteRun(warehouse, run_id)
    order = list(EVENT_DETAILS)[::-1]
    path = lambda name: f"{archive}/{name}.parquet"

    def plan() -> dict[str, Change]:
        def held(name: str) -> DataFrame:
            columns = [f"{c} {t}" for c, t in warehouse.raw(name).drop(SEGMENT_COLUMN).dtypes]
            parts = [f"{path(name)}/{part}" for part in archived_parts(spark, path(name), months)]
            schema = ", ".join([*columns, "month date, run_id string"])
            return spark.read.schema(schema).option("basePath", path(name)).parquet(*parts) if parts else spark.createDataFrame([], schema)

        scratch = Scratch(spark, "returning")
        events = run.keep("events", returning(scratch, warehouse.table("evento"), warehouse.table("terminal"), held("evento")))
        scratch.close()
        run.keep("report", events.groupBy("month").agg(F.count_if(~F.col("refused")).alias("restored"), F.count_if("refused").alias("refused")))
        ids = events.where("not refused").select("id_evento")
        changes = {}
        for name in order:
            rows = held(name)
            rows.join(ids, "id_evento", "left_anti").hint("rebalance", "month").write.mode("overwrite").partitionBy("month", "run_id").parquet(f"{run.dir}/archive/{name}.parquet")
            back = rows.join(ids, "id_evento", "left_semi").drop("month", "run_id")
            changes[name] = Change(back.withColumn(SEGMENT_COLUMN, F.lit(run_id)), [run_id])
            run.keep(f"parts/{name}", spark.createDataFrame([(p,) for p in archived_parts(spark, path(name), months)], "part string"))
        return changes

    run.stage_changes(plan)
    run.publish_changes(order, on_published)
    for name in order[::-1]:
        if not run.done(f"archive_{name}"):
            parts = [r["part"] for r in spark.read.parquet(f"{run.dir}/parts/{name}").collect()]
            swap_folders(spark, parts, path(name), f"{run.dir}/archive/{name}.parquet", f"{run.dir}/replaced/archive/{name}.parquet")
            run.mark(f"archive_{name}")
            if on_published is not None:
                on_published(f"archive_{name}")
    return spark.read.parquet(f"{run.dir}/report")
