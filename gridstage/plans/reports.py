"""Reports over the warehouse and the staged metadata.

Hierarchy reports (events per area, state and agent) aggregate the events first and join
the small aggregate to each agent's region, so events are never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstage.functions.text import clean_decimal, clean_scaled_digits, is_blank, not_blank
from gridstage.operators import audits
from gridstage.operators.lookups import lookup_join
from gridstage.plans.events import with_types
from gridstage.plans.loads import new_areas, new_states
from gridstage.plans.staging import data_rows
from gridstage.sources.warehouse import Warehouse

# Hash values over which rows with a NULL join key are spread.
NULL_KEY_SPREAD = 64
_NULL_SALT = "_gs_null_salt"


def left_join_non_null(df: DataFrame, dim: DataFrame, key: str, spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """Left join on ``key``. A NULL key matches nothing, but every NULL hashes to the same
    task; those rows get a second join column with ``spread`` hashed values (0 on
    matched rows and on the dimension), so they fan out over many tasks. One join, one
    pass over ``df``."""
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(spread))).otherwise(F.lit(0))
    left = df.withColumn(_NULL_SALT, salt.cast("int"))
    right = dim.withColumn(_NULL_SALT, F.lit(0))
    return left.join(right, [key, _NULL_SALT], "left").drop(_NULL_SALT)


def agent_regions(metadata: DataFrame) -> DataFrame:
    """(agente, acr_unidade_federativa, nm_area): where the terminal lies that events of an
    agent get when the metadata is loaded into an empty warehouse.

    New ids follow the natural keys, so that terminal is the agent's first by name, state and
    coordinates, and a state's area the first that its rows name. Nothing has to be keyed.
    """
    areas = metadata.where(F.col("state").isNotNull() & not_blank("area")).groupBy("state").agg(F.min("area").alias("nm_area"))
    rows = metadata.select("agente", "idname", "state", clean_decimal("lat").alias("latitude"),
                           clean_decimal("long").alias("longitude"), clean_scaled_digits("voltlevel").alias("voltage"))
    first = F.min(F.struct("idname", "state", "latitude", "longitude", "nm_area")).alias("first")
    return (lookup_join(rows.dropna(), areas, ["state"], "inner").groupBy("agente").agg(first)
            .select("agente", F.col("first.state").alias("acr_unidade_federativa"), "first.nm_area"))


def event_counts_by_hierarchy(metadata: DataFrame, events: DataFrame) -> DataFrame:
    """Events and links per (area, state, agent) after loading both inputs into an empty
    warehouse. Events are counted per agent before anything is joined."""
    per_agent = data_rows(events).groupBy("agente").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(not_blank("link_oscilo"), 1)).alias("links"))
    return lookup_join(per_agent, agent_regions(metadata), ["agente"]).select(
        "nm_area", "acr_unidade_federativa", "agente", "events", "links")


def monthly_events_by_area(metadata: DataFrame, events: DataFrame) -> DataFrame:
    """Events per (area, month) after the same load."""
    typed = with_types(data_rows(events))
    per_agent_month = typed.groupBy("agente", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("events"))
    return (lookup_join(per_agent_month, agent_regions(metadata), ["agente"])
            .groupBy("nm_area", "month").agg(F.sum("events").alias("events")))


def event_detail_view(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct event with its parent chain, link flag and capture count."""
    ev = tables["evento"].distinct()
    term = tables["terminal"].distinct().select(
        "id_terminal", "nm_terminal", "tensao_base", "agente", "id_localizacao")
    loc = tables["localizacao"].distinct().select("id_localizacao", "latitude", "longitude",
                                                   "id_unidade_federativa")
    st = tables["unidade_federativa"].distinct().select("id_unidade_federativa",
                                                        "acr_unidade_federativa", "id_area")
    ar = tables["area"].distinct().select("id_area", "nm_area")
    links = (tables["evento_og"].where(F.col("id_evento").isNotNull())
             .groupBy("id_evento").agg(F.max(not_blank("link_og")).alias("has_link")))
    captures = (tables["evento_sp"].where(F.col("id_evento").isNotNull()).distinct()
                .groupBy("id_evento").agg(F.count(F.lit(1)).alias("captures")))
    out = left_join_non_null(ev, term, "id_terminal")
    out = left_join_non_null(out, loc, "id_localizacao")
    out = left_join_non_null(out, st, "id_unidade_federativa")
    out = left_join_non_null(out, ar, "id_area")
    out = left_join_non_null(out, links, "id_evento")
    out = left_join_non_null(out, captures, "id_evento")
    return out.select(
        "id_evento", "tipo_gatilho", "id_terminal", "nm_terminal", "tensao_base", "agente",
        "latitude", "longitude", "acr_unidade_federativa", "nm_area",
        F.coalesce("has_link", F.lit(False)).alias("has_link"),
        F.coalesce("captures", F.lit(0)).cast("long").alias("captures"))


def capture_quality_summary(evento_sp: DataFrame) -> DataFrame:
    drop = F.col("soc_inicial").isNotNull() & F.col("soc_final").isNotNull() & (
        F.col("soc_final") < F.col("soc_inicial"))
    return (evento_sp.where(F.col("id_evento").isNotNull()).groupBy("id_evento")
            .agg(F.count(F.lit(1)).alias("captures"),
                 F.sum(F.col("total_frames_faltantes").cast("long")).alias("missing_frames"),
                 F.max("taxa").alias("max_taxa"),
                 F.count(F.when(drop, 1)).alias("soc_drops")))


def capture_rate_by_voltage(tables: dict[str, DataFrame]) -> DataFrame:
    """Synchrophasor capture quality per base voltage: (tensao_base, captures, events,
    terminals, avg_taxa, frames_missing).

    Captures are summed per event first, so the capture table is aggregated map-side
    and only one row per event meets the joins. An event id stored several times
    counts on its lowest terminal id, a terminal id stored several times at its lowest
    voltage; captures without a known event, terminal or voltage form the NULL group.
    """
    per_event = (tables["evento_sp"].groupBy("id_evento")
                 .agg(F.count(F.lit(1)).alias("captures"),
                      F.sum(F.col("taxa").cast("long")).alias("_taxa_sum"),
                      F.count("taxa").alias("_taxa_n"),
                      F.sum(F.col("total_frames_faltantes").cast("long")).alias("frames_missing")))
    event_terminal = (tables["evento"].where(F.col("id_evento").isNotNull() & F.col("id_terminal").isNotNull())
                      .groupBy("id_evento").agg(F.min("id_terminal").alias("id_terminal")))
    terminal_voltage = (tables["terminal"].where(F.col("id_terminal").isNotNull() & F.col("tensao_base").isNotNull())
                        .groupBy("id_terminal").agg(F.min("tensao_base").alias("tensao_base")))
    joined = left_join_non_null(left_join_non_null(per_event, event_terminal, "id_evento"),
                                terminal_voltage, "id_terminal")
    return (joined.groupBy("tensao_base")
            .agg(F.sum("captures").alias("captures"), F.count("id_evento").alias("events"),
                 F.countDistinct("id_terminal").alias("terminals"),
                 F.try_divide(F.sum("_taxa_sum").cast("double"), F.sum("_taxa_n")).alias("avg_taxa"),
                 F.sum("frames_missing").alias("frames_missing")))


def busiest_terminals(evento: DataFrame, k: int = 20) -> DataFrame:
    """Top-k terminals by distinct events; the per-terminal count is a partial
    aggregation, so hot terminals collapse before the shuffle."""
    per_terminal = (evento.where(F.col("id_terminal").isNotNull() & F.col("id_evento").isNotNull())
                    .select("id_terminal", "id_evento").distinct()
                    .groupBy("id_terminal").agg(F.count(F.lit(1)).alias("events")))
    top = per_terminal.orderBy(F.col("events").desc(), F.col("id_terminal").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("id_terminal").asc())
    return top.select(F.row_number().over(w).alias("rank"), "id_terminal", "events")


def voltage_level_profile(terminal: DataFrame) -> DataFrame:
    return terminal.groupBy("tensao_base").agg(
        F.countDistinct("id_terminal").alias("terminals"),
        F.countDistinct("agente").alias("agents"),
        F.count(F.lit(1)).alias("rows"))


def validation_status_counts(evento: DataFrame) -> DataFrame:
    rows = evento.distinct()
    ids = evento.where(F.col("id_evento").isNotNull()).select(
        F.col("id_evento").alias("id_evento_validado")).distinct().withColumn("_exists", F.lit(True))
    joined = left_join_non_null(rows, ids, "id_evento_validado")
    status = (F.when(F.col("id_evento_validado").isNull(), F.lit("none"))
              .when(F.col("id_evento_validado") == F.col("id_evento"), F.lit("self"))
              .when(F.col("_exists"), F.lit("existing"))
              .otherwise(F.lit("missing")))
    return joined.groupBy("tipo_gatilho", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def state_area_conflicts(metadata: DataFrame) -> DataFrame:
    pairs = (metadata.where(F.col("state").isNotNull())
             .select("state", F.when(not_blank("area"), F.col("area")).alias("area")).distinct())
    per_state = pairs.groupBy("state").agg(
        F.count("area").alias("areas"), F.array_sort(F.collect_list("area")).alias("area_list"))
    return per_state.where(F.col("areas") != 1)


def distinct_metadata_rows(metadata: DataFrame) -> DataFrame:
    cols = ["agente", "station_name", "idname", "idfluxo", "idcode", "voltlevel", "area", "state",
            "station", "lat", "long"]
    return metadata.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def _states_after_load(metadata: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    area = tables["area"]
    areas_all = area.unionByName(new_areas(metadata, area))
    return tables["unidade_federativa"].unionByName(
        new_states(metadata, areas_all, tables["unidade_federativa"]))


def metadata_row_outcomes(metadata: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What the metadata load does with each staged row, first reason that applies."""
    acronyms = (_states_after_load(metadata, tables)
                .where(F.col("acr_unidade_federativa").isNotNull())
                .select(F.col("acr_unidade_federativa").alias("state")).distinct()
                .withColumn("_known", F.lit(True)))
    rows = left_join_non_null(metadata, acronyms, "state")
    outcome = (F.when(F.col("_known").isNull(), F.lit("no_state"))
               .when(is_blank("lat"), F.lit("blank_latitude"))
               .when(clean_decimal("lat").isNull(), F.lit("bad_latitude"))
               .when(clean_decimal("long").isNull(), F.lit("bad_longitude"))
               .when(F.col("idname").isNull(), F.lit("missing_name"))
               .when(clean_scaled_digits("voltlevel").isNull(), F.lit("bad_voltage"))
               .otherwise(F.lit("loaded")))
    return (rows.groupBy("src_file", "src_line", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("copies")))


def validate_metadata_strict(metadata: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Staged rows that abort the strict metadata load, one row per reason."""
    acronyms = (_states_after_load(metadata, tables)
                .where(F.col("acr_unidade_federativa").isNotNull())
                .select(F.col("acr_unidade_federativa").alias("state")).distinct())
    checked = metadata.where(F.col("state").isNotNull()).join(acronyms, "state", "left_semi")
    lat_ok, long_ok = clean_decimal("lat").isNotNull(), clean_decimal("long").isNotNull()
    clean = lat_ok & long_ok
    reasons = F.array(
        F.when(not_blank("lat") & ~lat_ok, F.lit("bad_latitude")),
        F.when(not_blank("lat") & ~long_ok, F.lit("bad_longitude")),
        F.when(F.col("idname").isNull() & clean, F.lit("missing_name")),
        F.when(clean_scaled_digits("voltlevel").isNull() & clean, F.lit("bad_voltage")))
    return (checked.select("src_file", "src_line", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("src_file", "src_line", "reason").agg(F.count(F.lit(1)).alias("copies")))


# -- folder-level entry points -------------------------------------------------------

def event_counts_by_hierarchy_of(spark, root):
    wh = Warehouse(spark, root)
    return event_counts_by_hierarchy(wh.staged_metadata(), wh.staged_events())


def monthly_events_by_area_of(spark, root):
    wh = Warehouse(spark, root)
    return monthly_events_by_area(wh.staged_metadata(), wh.staged_events())


def event_detail_view_of(spark, root):
    return event_detail_view(Warehouse(spark, root).tables())


def capture_quality_summary_of(spark, root):
    return capture_quality_summary(Warehouse(spark, root).table("evento_sp"))


def capture_rate_by_voltage_of(spark, root):
    return capture_rate_by_voltage(Warehouse(spark, root).tables())


def busiest_terminals_of(spark, root, k: int = 20):
    return busiest_terminals(Warehouse(spark, root).table("evento"), k)


def voltage_level_profile_of(spark, root):
    return voltage_level_profile(Warehouse(spark, root).table("terminal"))


def validation_status_counts_of(spark, root):
    return validation_status_counts(Warehouse(spark, root).table("evento"))


def state_area_conflicts_of(spark, root):
    return state_area_conflicts(Warehouse(spark, root).staged_metadata())


def distinct_metadata_rows_of(spark, root):
    return distinct_metadata_rows(Warehouse(spark, root).staged_metadata())


def metadata_row_outcomes_of(spark, root):
    wh = Warehouse(spark, root)
    return metadata_row_outcomes(wh.staged_metadata(), wh.tables())


def validate_metadata_strict_of(spark, root):
    wh = Warehouse(spark, root)
    return validate_metadata_strict(wh.staged_metadata(), wh.tables())


def _audit(fn):
    def run(spark, root):
        return fn(Warehouse(spark, root).tables())
    run.__name__ = fn.__name__ + "_of"
    run.__doc__ = fn.__doc__
    return run


audit_not_null_of = _audit(audits.audit_not_null)
audit_primary_key_of = _audit(audits.audit_primary_key)
audit_unique_of = _audit(audits.audit_unique)
audit_domain_of = _audit(audits.audit_domain)
audit_foreign_key_of = _audit(audits.audit_foreign_key)
audit_duplicate_points_of = _audit(audits.audit_duplicate_points)
audit_duplicate_terminals_of = _audit(audits.audit_duplicate_terminals)


def audit_all_constraints_of(spark, root):
    return audits.audit_all_constraints(spark, Warehouse(spark, root).tables())


def months_before_latest(instants: DataFrame, months: int) -> DataFrame:
    """One row with ``_limit``: the latest inicio_utc less so many calendar months, at the same
    time of day; NULL if no start is known."""
    limit = instants.agg(F.add_months(F.max("inicio_utc"), -months).alias("_day"), F.max("inicio_utc").alias("_end"))
    clock = F.col("_end") - F.date_trunc("day", "_end")
    return limit.select((F.col("_day").cast("timestamp_ntz") + clock).alias("_limit"))


def terminal_silence(terminal: DataFrame, evento: DataFrame, instants: DataFrame, months: int = 6) -> DataFrame:
    """Terminals without an event in the last ``months`` before the latest known start:
    (id_terminal, nm_terminal, agente, last_event), last_event NULL when none is known."""
    limit = months_before_latest(instants, months)
    starts = instants.where("inicio_utc is not null").groupBy("id_evento").agg(F.max("inicio_utc").alias("start"))
    last = (evento.where("id_terminal is not null").select("id_evento", "id_terminal").distinct()
            .join(starts, "id_evento").groupBy("id_terminal").agg(F.max("start").alias("last_event")))
    names = terminal.select("id_terminal", "nm_terminal", "agente").distinct()
    # The limit is a single row.
    return (names.join(last, "id_terminal", "left").join(F.broadcast(limit))
            .where(F.col("last_event").isNull() | (F.col("last_event") < F.col("_limit")))
            .drop("_limit"))


def terminal_silence_of(spark, root):
    wh = Warehouse(spark, root)
    instants = wh.raw("evento_instante")
    instants = instants.withColumn("inicio_utc", F.col("inicio_utc").cast("timestamp_ntz"))
    return terminal_silence(wh.table("terminal"), wh.table("evento"), instants)
