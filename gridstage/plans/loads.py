"""Normalising loads: staged metadata and event rows into the keyed warehouse.

Each step returns the rows it would append; nothing here writes. ``jobs`` publishes
them. The rules of each step:

- areas: each distinct non-blank ``area`` text, used as both name and acronym;
- states: each distinct non-NULL ``state`` joined to areas by acronym, lowest area id;
- locations: distinct cleaned (state id, latitude, longitude) of rows with a latitude;
- terminals: distinct cleaned terminal tuples matched to stored locations;
- events: one TIPO1 event per data row in index order, on its agent's lowest terminal;
- links and markers: one oscillography link per non-blank link, one marker per event.

New ids continue densely after the largest stored id of each table, following the
natural-key order, so a load gives the same ids however its input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.functions.text import clean_decimal, clean_scaled_digits, not_blank
from gridstage.model import primary_key
from gridstage.operators.keys import assign_dense_ids, max_id, number_in_place
from gridstage.operators.lookups import first_match, lookup_join
from gridstage.plans.staging import data_rows, drop_reason, number_events

TERMINAL_KEY = ["nm_terminal", "tensao_base", "agente", "id_localizacao", "codigo_estacao"]
LOCATION_KEY = ["id_unidade_federativa", "latitude", "longitude"]


def _null_safe_anti(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    r = right.select(*columns).distinct()
    cond = [left[c].eqNullSafe(r[c]) for c in columns]
    return left.join(r, cond, "left_anti")


# -- dimensions -----------------------------------------------------------------------

def new_areas(metadata: DataFrame, area: DataFrame) -> DataFrame:
    """Areas named in the metadata and not yet stored as (v, v)."""
    candidates = metadata.where(not_blank("area")).select(F.col("area").alias("v")).distinct()
    stored = area.where(F.col("nm_area") == F.col("acr_area")).select(F.col("nm_area").alias("v"))
    fresh = candidates.join(stored.distinct(), "v", "left_anti")
    keyed = assign_dense_ids(fresh, ["v"], "id_area", max_id(area, "id_area"))
    return keyed.select("id_area", F.col("v").alias("nm_area"), F.col("v").alias("acr_area"))


def new_states(metadata: DataFrame, areas: DataFrame, states: DataFrame) -> DataFrame:
    """States named in the metadata with the lowest id of the areas their rows name
    by acronym; a state seen only with unknown or blank areas is absent."""
    pairs = metadata.where(F.col("state").isNotNull()).select("state", "area").distinct()
    by_acronym = (areas.where(F.col("acr_area").isNotNull() & F.col("id_area").isNotNull())
                  .groupBy(F.col("acr_area").alias("area")).agg(F.min("id_area").alias("id_area")))
    per_state = (lookup_join(pairs, by_acronym, ["area"], "inner")
                 .groupBy(F.col("state").alias("s")).agg(F.min("id_area").alias("id_area")))
    stored = states.where(F.col("nm_unidade_federativa") == F.col("acr_unidade_federativa")).select(
        F.col("nm_unidade_federativa").alias("s")).distinct()
    fresh = per_state.join(stored, "s", "left_anti")
    keyed = assign_dense_ids(fresh, ["s"], "id_unidade_federativa",
                             max_id(states, "id_unidade_federativa"))
    return keyed.select("id_unidade_federativa", F.col("s").alias("nm_unidade_federativa"),
                        F.col("s").alias("acr_unidade_federativa"), "id_area")


def _state_ids(states: DataFrame) -> DataFrame:
    """(state acronym, state id) pairs; an acronym stored twice gives two rows."""
    return (states.where(F.col("acr_unidade_federativa").isNotNull()
                         & F.col("id_unidade_federativa").isNotNull())
            .select(F.col("acr_unidade_federativa").alias("state"), "id_unidade_federativa")
            .distinct())


def _with_coordinates(metadata: DataFrame) -> DataFrame:
    return metadata.withColumn("_lat", clean_decimal("lat")).withColumn("_long", clean_decimal("long"))


@dataclass
class DimensionStep:
    rows: DataFrame          # new warehouse rows
    quarantine: DataFrame    # src_file, src_line, reason (one row per staged row)


def new_locations(metadata: DataFrame, states: DataFrame, locations: DataFrame,
                  skip_stored: bool = False) -> DimensionStep:
    """Points of rows with a non-blank latitude whose state is stored; rows whose
    coordinates do not clean are quarantined. With ``skip_stored`` a point already
    stored (NULLs equal) is not added again."""
    state_ids = _state_ids(states)
    source = _with_coordinates(
        metadata.where(not_blank("lat") & F.col("state").isNotNull())
        .select("src_file", "src_line", "state", "lat", "long"))
    ok = F.col("_lat").isNotNull() & F.col("_long").isNotNull()
    quarantine = (source.join(state_ids.select("state").distinct(), "state", "left_semi")
                  .where(~ok)
                  .select("src_file", "src_line",
                          F.when(F.col("_lat").isNull(), F.lit("bad_latitude"))
                          .otherwise(F.lit("bad_longitude")).alias("reason")))
    points = (source.where(ok).select("state", F.col("_lat").alias("latitude"),
                                     F.col("_long").alias("longitude")).distinct())
    fresh = lookup_join(points, state_ids, ["state"], "inner").select(*LOCATION_KEY).distinct()
    if skip_stored:
        fresh = _null_safe_anti(fresh, locations, LOCATION_KEY)
    keyed = assign_dense_ids(fresh, LOCATION_KEY, "id_localizacao", max_id(locations, "id_localizacao"))
    return DimensionStep(keyed.select("id_localizacao", *LOCATION_KEY), quarantine)


def new_terminals(metadata: DataFrame, states: DataFrame, locations: DataFrame, terminals: DataFrame,
                  skip_stored: bool = False) -> DimensionStep:
    """Terminals of rows whose state and cleaned coordinates match stored locations;
    matched rows without a name or a voltage digit are quarantined."""
    keys = (lookup_join(
        locations.where(F.col("id_localizacao").isNotNull()).select(
            "id_unidade_federativa", "latitude", "longitude", "id_localizacao"),
        _state_ids(states), ["id_unidade_federativa"], "inner")
        .select("state", F.col("latitude").alias("_lat"), F.col("longitude").alias("_long"),
                "id_localizacao"))
    source = _with_coordinates(
        metadata.where(F.col("state").isNotNull()).select(
            "src_file", "src_line", "state", "lat", "long", "idname", "voltlevel", "agente",
            "station_name")).where(F.col("_lat").isNotNull() & F.col("_long").isNotNull())
    source = source.withColumn("_volt", clean_scaled_digits("voltlevel"))
    ok = F.col("idname").isNotNull() & F.col("_volt").isNotNull()
    matched_keys = keys.select("state", "_lat", "_long").distinct()
    quarantine = (source.where(~ok).join(matched_keys, ["state", "_lat", "_long"], "left_semi")
                  .select("src_file", "src_line",
                          F.when(F.col("idname").isNull(), F.lit("missing_name"))
                          .otherwise(F.lit("bad_voltage")).alias("reason")))
    tuples = source.where(ok).select(
        "state", "_lat", "_long", F.col("idname").alias("nm_terminal"),
        F.col("_volt").alias("tensao_base"), "agente",
        F.col("station_name").alias("codigo_estacao")).distinct()
    fresh = tuples.join(keys, ["state", "_lat", "_long"], "inner").select(*TERMINAL_KEY).distinct()
    if skip_stored:
        fresh = _null_safe_anti(fresh, terminals, TERMINAL_KEY)
    order = [F.col(c).asc_nulls_last() for c in
             ["nm_terminal", "id_localizacao", "tensao_base", "agente", "codigo_estacao"]]
    keyed = assign_dense_ids(fresh, order, "id_terminal", max_id(terminals, "id_terminal"))
    return DimensionStep(
        keyed.select("id_terminal", "tensao_base", "nm_terminal", "id_localizacao", "agente",
                     "codigo_estacao"),
        quarantine)


@dataclass
class MetadataLoad:
    rows: dict[str, DataFrame]  # new rows by table, parents first
    quarantine: DataFrame  # table_name, src_file, src_line, reason

    def new_rows(self) -> dict[str, DataFrame]:
        return self.rows


def plan_metadata_load(metadata: DataFrame, tables: dict[str, DataFrame],
                       skip_stored: bool = False, upto: str = "terminal") -> MetadataLoad:
    """Areas, states, locations and terminals to add, each step seeing the rows the
    earlier steps add. Tables after ``upto`` are left out."""
    metadata = metadata.select("src_file", "src_line", "agente", "station_name", "idname",
                               "voltlevel", "area", "state", "lat", "long")
    none = metadata.limit(0).select("src_file", "src_line", F.lit("").alias("reason"))
    new: dict[str, DataFrame] = {}
    quarantine = none.select(F.lit("").alias("table_name"), "*")
    current = lambda name: tables[name].unionByName(new[name])
    steps = {
        "area": lambda: new_areas(metadata, tables["area"]),
        "unidade_federativa": lambda: new_states(metadata, current("area"), tables["unidade_federativa"]),
        "localizacao": lambda: new_locations(
            metadata, current("unidade_federativa"), tables["localizacao"], skip_stored),
        "terminal": lambda: new_terminals(
            metadata, current("unidade_federativa"), current("localizacao"), tables["terminal"], skip_stored),
    }
    for name, step in steps.items():
        found = step()
        if isinstance(found, DimensionStep):
            quarantine = quarantine.unionByName(found.quarantine.select(F.lit(name).alias("table_name"), "*"))
            found = found.rows
        new[name] = found
        if name == upto:
            break
    return MetadataLoad(new, quarantine)


# -- events -----------------------------------------------------------------------------

@dataclass
class EventLoad:
    rows: dict[str, DataFrame]  # new rows by table; evento has src_file and src_line as well
    dropped: DataFrame     # staged rows that give no event: src_file, src_line, reason
    keyed: DataFrame       # the staged rows that give one, with its id

    def new_rows(self) -> dict[str, DataFrame]:
        return self.rows


def keyed_events(events: DataFrame, terminal: DataFrame, last_id: int) -> DataFrame:
    """Data rows keyed after ``last_id`` in load order, with the agent's lowest terminal id.

    The agent lookup has one row per agent; its size is checked before it is
    broadcast, because one agent may report a large share of all rows.
    """
    rows = data_rows(events).select("src_file", "src_line", "idx", "agente", "link_oscilo")
    with_terminal = first_match(rows, terminal, "agente", "agente", "id_terminal", "id_terminal")
    return number_events(with_terminal, "id_evento", last_id)


def last_event_ids(tables: dict[str, DataFrame],
                   details: Sequence[str] = ("evento_og", "evento_cf")) -> dict[str, int]:
    """Largest stored id of evento and of the tables in ``details``."""
    return {name: max_id(tables[name], primary_key(name)) for name in ("evento", *details)}


def plan_event_load(events: DataFrame, tables: dict[str, DataFrame],
                    details: Sequence[str] = ("evento_og", "evento_cf"),
                    last_ids: dict[str, int] | None = None) -> EventLoad:
    """Events to add for the staged event rows, and their links and markers if wanted. Ids go on
    after ``last_ids``, which are read from the tables unless the caller knows them."""
    last = last_ids or last_event_ids(tables, details)
    keyed = keyed_events(events, tables["terminal"], last["evento"])
    new = {"evento": keyed.select(
        "id_evento", F.lit("TIPO1").alias("tipo_gatilho"),
        F.lit(None).cast("long").alias("id_evento_validado"), "id_terminal", "src_file", "src_line")}
    if "evento_og" in details:
        links = number_in_place(
            keyed.where(not_blank("link_oscilo")).select("id_evento", "link_oscilo"),
            "id_evento_og", last["evento_og"])
        new["evento_og"] = links.select("id_evento_og", F.col("link_oscilo").alias("link_og"), "id_evento")
    if "evento_cf" in details:
        # Event ids are dense, so each marker's rank is its event's offset.
        shift = last["evento_cf"] - last["evento"]
        new["evento_cf"] = keyed.select((F.col("id_evento") + F.lit(shift)).alias("id_evento_cf"), "id_evento")
    dropped = events.select("src_file", "src_line", drop_reason().alias("reason")).where(
        F.col("reason").isNotNull())
    return EventLoad(new, dropped, keyed)


def dropped_event_rows(events: DataFrame) -> DataFrame:
    """(src_file, src_line, reason, copies) of staged rows the event load skips."""
    return (events.select("src_file", "src_line", drop_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("src_file", "src_line", "reason").agg(F.count(F.lit(1)).alias("copies")))


# -- summaries --------------------------------------------------------------------------

def metadata_summary(load: MetadataLoad) -> list[tuple[str, int, int]]:
    """(table_name, rows_added, rows_rejected) of a planned metadata load."""
    rejected = {r["table_name"]: r["n"] for r in
                load.quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [(name, rows.count(), int(rejected.get(name, 0))) for name, rows in load.new_rows().items()]


def event_summary(load: EventLoad) -> list[tuple[str, int, int]]:
    """(table_name, rows_added, rows_dropped) of a planned event load."""
    counts = load.keyed.agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(not_blank("link_oscilo"), 1)).alias("links")).first()
    n_events, n_links = int(counts["events"]), int(counts["links"])
    return [("evento", n_events, load.dropped.count()),
            ("evento_og", n_links, n_events - n_links),
            ("evento_cf", n_events, 0)]


# -- folder-level entry points: read a warehouse folder, return the rows to add --------

def _warehouse(spark: SparkSession, root: str):
    from gridstage.sources.warehouse import Warehouse
    return Warehouse(spark, root)


def load_areas(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return new_areas(wh.staged_metadata(), wh.table("area"))


def load_states(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    meta, area = wh.staged_metadata(), wh.table("area")
    return new_states(meta, area.unionByName(new_areas(meta, area)), wh.table("unidade_federativa"))


def load_locations(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return plan_metadata_load(wh.staged_metadata(), wh.tables()).rows["localizacao"]


def load_terminals(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return plan_metadata_load(wh.staged_metadata(), wh.tables()).rows["terminal"]


def load_events(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return plan_event_load(wh.staged_events(), wh.tables()).rows["evento"]


def load_event_links(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return plan_event_load(wh.staged_events(), wh.tables()).rows["evento_og"]


def load_event_markers(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return plan_event_load(wh.staged_events(), wh.tables()).rows["evento_cf"]


def load_terminal_metadata_summary(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, rows_added, rows_rejected) the metadata load would produce."""
    wh = _warehouse(spark, root)
    rows = metadata_summary(plan_metadata_load(wh.staged_metadata(), wh.tables()))
    return spark.createDataFrame(rows, "table_name string, rows_added long, rows_rejected long")


def load_event_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, rows_added, rows_dropped) the event load would produce."""
    wh = _warehouse(spark, root)
    rows = event_summary(plan_event_load(wh.staged_events(), wh.tables()))
    return spark.createDataFrame(rows, "table_name string, rows_added long, rows_dropped long")


def dropped_event_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return dropped_event_rows(_warehouse(spark, root).staged_events())
