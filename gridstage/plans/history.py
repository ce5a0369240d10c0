"""Terminals over time: a dated dimension from dated metadata, and its use.

A terminal is one (agente, idname), compared exactly. Every metadata row gives its data from
valid_from on; a version holds from its valid_from until just before its valid_to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.functions.geo import distance_km
from gridstage.functions.text import clean_decimal, clean_scaled_digits
from gridstage.operators.keys import assign_dense_ids, max_id
from gridstage.operators.lookups import lookup_join
from gridstage.plans.loads import LOCATION_KEY
from gridstage.plans.rewrites import Change, RewriteRun
from gridstage.sources.warehouse import SEGMENT_COLUMN, Warehouse

TERMINAL = ["agente", "nm_terminal"]
DATA = ["tensao_base", "latitude", "longitude", "state", "codigo_estacao"]


def dated_rows(metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned metadata rows, and the bad ones as (src_file, src_line, reason)."""
    rows = metadata.select(
        "src_file", "src_line", "valid_from", "agente", F.col("idname").alias("nm_terminal"),
        clean_scaled_digits("voltlevel").alias("tensao_base"), clean_decimal("lat").alias("latitude"),
        clean_decimal("long").alias("longitude"), "state", F.col("station_name").alias("codigo_estacao"))
    reason = (F.when(F.col("nm_terminal").isNull(), "missing_name").when(F.col("tensao_base").isNull(), "bad_voltage")
              .when(F.col("latitude").isNull(), "bad_latitude").when(F.col("longitude").isNull(), "bad_longitude"))
    return rows.where(reason.isNull()), rows.where(reason.isNotNull()).select("src_file", "src_line", reason.alias("reason"))


def terminal_versions(rows: DataFrame) -> DataFrame:
    """The versions of each terminal: TERMINAL, valid_from, valid_to and DATA. Of several rows
    for one terminal and instant the last by file and line counts; a row that repeats the data
    of the one before starts no version. The last version has no valid_to."""
    last = F.max(F.struct("src_file", "src_line", F.struct(*DATA).alias("data")))
    dated = rows.groupBy(*TERMINAL, "valid_from").agg(last["data"].alias("data"))
    order = Window.partitionBy(*TERMINAL).orderBy("valid_from")
    before = F.lag("data").over(order)
    changed = dated.withColumn("before", before).where(F.col("before").isNull() | ~F.col("data").eqNullSafe(F.col("before")))
    return changed.select(*TERMINAL, "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "data.*")


def build_terminal_history(spark: SparkSession, metadata: DataFrame, folder: str) -> DataFrame:
    """Write the dated terminal dimension to ``folder``/terminal_history and the rows with a
    missing name, voltage or coordinate to ``folder``/quarantine; return the history."""
    rows, bad = dated_rows(metadata)
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    terminal_versions(rows).write.mode("overwrite").parquet(f"{folder}/terminal_history")
    return spark.read.parquet(f"{folder}/terminal_history")


def terminal_moves(history: DataFrame) -> DataFrame:
    """How each terminal's position changed over its versions: (agente, nm_terminal, versions,
    moves, total_km, longest_km, last_moved_at). A new version at the same point is no move; a
    terminal that never moved has 0 moves and km and no last_moved_at.

    Long moves of one terminal point to a name used for two devices or to a wrong coordinate.
    """
    order = Window.partitionBy(*TERMINAL).orderBy("valid_from")
    place = F.struct("latitude", "longitude")
    before = F.lag(place).over(order)
    steps = history.withColumn("before", before).withColumn("moved", F.col("before").isNotNull() & (F.col("before") != place))
    km = distance_km(*[F.radians(c) for c in ("before.latitude", "before.longitude", "latitude", "longitude")])
    km = F.when(F.col("moved"), km).otherwise(0.0)
    return steps.groupBy(*TERMINAL).agg(
        F.count("*").alias("versions"), F.count_if("moved").alias("moves"), F.sum(km).alias("total_km"),
        F.max(km).alias("longest_km"), F.max(F.when(F.col("moved"), F.col("valid_from"))).alias("last_moved_at"))


def terminal_moves_of(spark: SparkSession, folder: str) -> DataFrame:
    return terminal_moves(terminal_versions(dated_rows(Warehouse(spark, folder).raw("metadados_datados"))[0]))


def event_terminal_in_force(tables: dict[str, DataFrame], instants: DataFrame, history: DataFrame) -> DataFrame:
    """Each event with the version of its terminal that held when it started: (id_evento,
    nm_terminal, agente, inicio_utc, valid_from, tensao_base, latitude, longitude, state).

    An id stored for terminals of several names gives a row for each. Events without terminal,
    start or version stay, with NULLs. A terminal's versions travel as one small sorted list,
    so an event meets one lookup row and a busy terminal is spread over many tasks.
    """
    starts = instants.groupBy("id_evento").agg(F.max("inicio_utc").alias("inicio_utc"))
    # Dealt out by event for the join, equal rows lie together already.
    events = tables["evento"].select("id_evento", "id_terminal").join(starts, "id_evento", "left").distinct()
    names = tables["terminal"].where("id_terminal is not null").groupBy("id_terminal").agg(
        F.collect_set(F.struct(*TERMINAL)).alias("names"))
    named = (lookup_join(events, names, ["id_terminal"]).select("id_evento", "inicio_utc", F.explode_outer("names").alias("t"))
             .select("id_evento", "inicio_utc", F.struct("t.*").alias("terminal")).distinct())
    # In a struct, NULL equals NULL; a version always has a name.
    versions = history.groupBy(F.struct(*TERMINAL).alias("terminal")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", *DATA[:-1]))).alias("versions"))
    dated = lookup_join(named, versions, ["terminal"])
    holds = lambda v: (v["valid_from"] <= F.col("inicio_utc")) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("inicio_utc")))
    return (dated.withColumn("v", F.get(F.filter("versions", holds), F.lit(0)))
            .select("id_evento", "terminal.nm_terminal", "terminal.agente", "inicio_utc", "v.valid_from", *[f"v.{c}" for c in DATA[:-1]]))


def event_terminal_in_force_of(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    history = terminal_versions(dated_rows(wh.raw("metadados_datados"))[0])
    return event_terminal_in_force(wh.tables(), wh.raw("evento_instante"), history)


def update_terminals(spark: SparkSession, warehouse: Warehouse, metadata: DataFrame, run_id: str,
                     on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Give stored terminals the newest data of dated metadata, under the ids that they have:
    (agente, nm_terminal, outcome, terminals), with the number of ids each has afterwards.

    Terminals whose state is not stored are 'skipped', unknown ones 'added' and others 'changed'
    or 'unchanged'. Missing points are added first. Bad metadata rows are kept in the run's
    ``quarantine`` folder. The same ``run_id`` finishes a stopped run.
    """
    run = RewriteRun(warehouse, run_id)
    warehouse.create_missing()
    values = ["tensao_base", "id_localizacao", "codigo_estacao"]

    def plan() -> dict[str, Change]:
        rows, bad = dated_rows(metadata)
        run.keep("quarantine", bad)
        points, stored = warehouse.table("localizacao"), warehouse.table("terminal")
        states = warehouse.table("unidade_federativa").groupBy(F.col("acr_unidade_federativa").alias("state")).agg(
            F.min("id_unidade_federativa").alias("id_unidade_federativa")).where("state is not null")
        newest = run.keep("newest", lookup_join(terminal_versions(rows).where("valid_to is null"), states, ["state"]))
        wanted = newest.where("id_unidade_federativa is not null")
        known = points.groupBy(*LOCATION_KEY).agg(F.min("id_localizacao").alias("id_localizacao"))
        missing = wanted.select(*LOCATION_KEY).distinct().join(known, LOCATION_KEY, "left_anti")
        added = run.keep("points", assign_dense_ids(missing, LOCATION_KEY, "id_localizacao", max_id(points, "id_localizacao")))
        placed = wanted.join(known.unionByName(added), LOCATION_KEY)
        # In a struct, NULL equals NULL.
        named = F.struct("agente", "nm_terminal").alias("name")
        target = run.keep("target", placed.select(named, F.struct(*values).alias("data")))
        current = stored.where("nm_terminal is not null").select(named, "id_terminal", F.struct(*values).alias("held"))
        compared = lookup_join(current, target, ["name"])
        differs = F.col("data").isNotNull() & ~F.col("data").eqNullSafe(F.col("held"))
        moved = run.keep("moved", compared.where(differs).select("id_terminal").distinct())
        found = compared.groupBy("name").agg(F.max(differs).alias("differs"), F.count_distinct("id_terminal").alias("ids"))
        outcome = (F.when(F.col("id_unidade_federativa").isNull(), "skipped").when(F.col("ids").isNull(), "added")
                   .when(F.col("differs"), "changed").otherwise("unchanged"))
        report = run.keep("report", newest.withColumn("name", named).join(found, "name", "left").select(
            *TERMINAL, outcome.alias("outcome"), F.coalesce("ids", F.when(outcome == "added", 1).otherwise(0)).cast("long").alias("terminals")))
        fresh = report.where("outcome = 'added'").select(named).join(target, "name").select("name.*", "data.*")
        fresh = assign_dense_ids(fresh, TERMINAL[::-1], "id_terminal", max_id(stored, "id_terminal"))

        held = run.affected("terminal", moved)
        rewritten = lookup_join(held.rows.withColumn("name", named), target, ["name"])
        columns = [F.when(F.col("data").isNotNull(), F.col(f"data.{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in held.rows.columns]
        new = lambda rows: rows.withColumn(SEGMENT_COLUMN, F.lit(run_id))
        return {"localizacao": Change(new(added), [run_id]),
                "terminal": Change(rewritten.select(*columns).unionByName(new(fresh)), [*held.segments, run_id])}

    run.stage_changes(plan)
    run.publish_changes(["localizacao", "terminal"], on_published)
    return spark.read.parquet(f"{run.dir}/report")
