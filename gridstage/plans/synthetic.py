"""Synthetic warehouse rows for a front end, generated on the executors.

The seed writes n events alternating between two
trigger types and two named terminals, each validating the event two before it; one
capture, link and marker for each of the first n events; n numbered states attached
round-robin to the first five areas; one random point per state and one terminal per
point. Random values are hashed from (seed, column, row id), so they are the same on
any cluster and partitioning, and whole numbers round half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.functions.draws import rounded_draw, uniform_draw
from gridstage.operators.keys import assign_dense_ids, max_id

# Terminal names the seed attaches even and odd events to.
DEFAULT_TERMINALS = ("Terminal SP 1", "Terminal BA 1")
# Above this many rows a "first k" selection ranks densely instead of taking a top-k.
TOP_K_LIMIT = 100_000


def first_k(df: DataFrame, key: str, k: int, rank_col: str) -> DataFrame:
    """The first k rows by ascending ``key`` with their 1-based rank."""
    if k <= TOP_K_LIMIT:
        top = df.orderBy(F.col(key).asc_nulls_last()).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(F.col(key).asc_nulls_last())).cast("long"))
    return assign_dense_ids(df, [F.col(key).asc_nulls_last()], rank_col).where(F.col(rank_col) <= k)


class DuplicateTerminalName(ValueError):
    pass


def terminal_id_by_name(terminal: DataFrame, name: str):
    """The id of the one terminal with this exact name, None if there is none; fails
    when several rows have it, like a scalar subquery."""
    rows = (terminal.where(F.col("nm_terminal") == F.lit(name))
            .agg(F.count(F.lit(1)).alias("n"), F.min("id_terminal").alias("id")).first())
    if rows["n"] > 1:
        raise DuplicateTerminalName(f"{rows['n']} terminals are named {name!r}")
    return rows["id"] if rows["n"] == 1 else None


def gen_events(spark: SparkSession, terminal: DataFrame, n: int = 50,
               names: tuple[str, str] = DEFAULT_TERMINALS) -> DataFrame:
    even_id = terminal_id_by_name(terminal, names[0])
    odd_id = terminal_id_by_name(terminal, names[1])
    i = F.col("id")
    return spark.range(1, n + 1).select(
        i.alias("id_evento"),
        F.when(i % 2 == 0, F.lit("TIPO1")).otherwise(F.lit("TIPO2")).alias("tipo_gatilho"),
        F.when(i > 2, i - 2).alias("id_evento_validado"),
        F.when(i % 2 == 0, F.lit(even_id).cast("long")).otherwise(F.lit(odd_id).cast("long")).alias("id_terminal"))


def gen_event_captures(events: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    first = first_k(events.select("id_evento"), "id_evento", n, "id_evento_sp")
    rid = F.col("id_evento_sp")
    return first.select(
        "id_evento_sp",
        rounded_draw(seed, "soc_inicial", rid, 0, 50).alias("soc_inicial"),
        rounded_draw(seed, "soc_final", rid, 0, 100).alias("soc_final"),
        rounded_draw(seed, "taxa", rid, 1, 2).alias("taxa"),
        rounded_draw(seed, "total_frames_faltantes", rid, 0, 5).alias("total_frames_faltantes"),
        "id_evento")


def gen_event_links(events: DataFrame, n: int = 50) -> DataFrame:
    first = first_k(events.select("id_evento"), "id_evento", n, "_rank")
    return first.select(
        F.col("id_evento").alias("id_evento_og"),
        F.concat(F.lit("http://servidor/og/evento"), F.col("id_evento").cast("string"), F.lit(".mp4")).alias("link_og"),
        "id_evento")


def gen_event_markers(events: DataFrame, n: int = 50) -> DataFrame:
    first = first_k(events.select("id_evento"), "id_evento", n, "id_evento_cf")
    return first.select("id_evento_cf", "id_evento")


class DuplicateState(ValueError):
    pass


def generated_state_names(spark: SparkSession, n: int) -> DataFrame:
    i = F.col("id")
    return spark.range(1, n + 1).select(
        i.alias("i"),
        F.concat(F.lit("Estado "), i.cast("string")).alias("nm_unidade_federativa"),
        F.concat(F.lit("E"), i.cast("string")).alias("acr_unidade_federativa"))


def check_new_state_names(spark: SparkSession, states: DataFrame, n: int) -> None:
    """Fail when a state to be generated already exists (the states' unique key)."""
    clash = generated_state_names(spark, n).join(
        states.select("nm_unidade_federativa", "acr_unidade_federativa"),
        ["nm_unidade_federativa", "acr_unidade_federativa"], "left_semi").count()
    if clash:
        raise DuplicateState(f"{clash} generated states already exist")


def gen_states(spark: SparkSession, area: DataFrame, states: DataFrame, n: int = 50) -> DataFrame:
    check_new_state_names(spark, states, n)
    # The first five areas by id, as an array indexed by position (at most five rows).
    first_areas = [r["id_area"] for r in
                   area.where(F.col("id_area").isNotNull()).orderBy("id_area").limit(5)
                   .select("id_area").collect()]
    ids = F.array(*[F.lit(a).cast("long") for a in first_areas]) if first_areas else F.array().cast("array<long>")
    start = max_id(states, "id_unidade_federativa")
    return generated_state_names(spark, n).select(
        (F.lit(start) + F.col("i")).alias("id_unidade_federativa"),
        "nm_unidade_federativa", "acr_unidade_federativa",
        F.try_element_at(ids, (F.col("i") % 5 + 1).cast("int")).alias("id_area"))


def gen_locations(states: DataFrame, locations: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    first = first_k(states.select("id_unidade_federativa"), "id_unidade_federativa", n, "_rank")
    start = max_id(locations, "id_localizacao")
    keyed = first.withColumn("id_localizacao", F.lit(start) + F.col("_rank"))
    rid = F.col("id_localizacao")
    return keyed.select(
        "id_localizacao",
        (F.lit(-30.0) + F.lit(20.0) * uniform_draw(seed, "latitude", rid)).alias("latitude"),
        (F.lit(-60.0) + F.lit(20.0) * uniform_draw(seed, "longitude", rid)).alias("longitude"),
        "id_unidade_federativa")


def gen_terminals(locations: DataFrame, terminals: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    first = first_k(locations.select("id_localizacao"), "id_localizacao", n, "_rank")
    start = max_id(terminals, "id_terminal")
    keyed = first.withColumn("id_terminal", F.lit(start) + F.col("_rank"))
    return keyed.select(
        "id_terminal",
        rounded_draw(seed, "tensao_base", F.col("id_terminal"), 100, 300).cast("double").alias("tensao_base"),
        F.concat(F.lit("Terminal "), F.col("id_localizacao").cast("string")).alias("nm_terminal"),
        "id_localizacao",
        F.lit(None).cast("string").alias("agente"),
        F.lit(None).cast("string").alias("codigo_estacao"))


def plan_seed(spark: SparkSession, tables: dict[str, DataFrame], n: int = 50, seed: int = 0,
              names: tuple[str, str] = DEFAULT_TERMINALS) -> dict[str, DataFrame]:
    """Rows the seed writes: the four event tables replace their contents, the three
    dimension tables receive appended rows. Fails before anything is written when a
    generated state already exists."""
    check_new_state_names(spark, tables["unidade_federativa"], n)
    events = gen_events(spark, tables["terminal"], n, names)
    states = gen_states(spark, tables["area"], tables["unidade_federativa"], n)
    all_states = tables["unidade_federativa"].unionByName(states)
    locations = gen_locations(all_states, tables["localizacao"], n, seed)
    all_locations = tables["localizacao"].unionByName(locations)
    terminals = gen_terminals(all_locations, tables["terminal"], n, seed)
    return {
        "evento": events,
        "evento_sp": gen_event_captures(events, n, seed),
        "evento_og": gen_event_links(events, n),
        "evento_cf": gen_event_markers(events, n),
        "unidade_federativa": states,
        "localizacao": locations,
        "terminal": terminals,
    }


# -- folder-level entry points -------------------------------------------------------

def _tables(spark, root):
    from gridstage.sources.warehouse import Warehouse
    return Warehouse(spark, root).tables()


def gen_events_of(spark, root, n: int = 50):
    return gen_events(spark, _tables(spark, root)["terminal"], n)


def gen_event_captures_of(spark, root, n: int = 50, seed: int = 0):
    return gen_event_captures(gen_events_of(spark, root, n), n, seed)


def gen_event_links_of(spark, root, n: int = 50):
    return gen_event_links(gen_events_of(spark, root, n), n)


def gen_event_markers_of(spark, root, n: int = 50):
    return gen_event_markers(gen_events_of(spark, root, n), n)


def gen_states_of(spark, root, n: int = 50):
    t = _tables(spark, root)
    return gen_states(spark, t["area"], t["unidade_federativa"], n)


def gen_locations_of(spark, root, n: int = 50, seed: int = 0):
    t = _tables(spark, root)
    states = t["unidade_federativa"].unionByName(gen_states(spark, t["area"], t["unidade_federativa"], n))
    return gen_locations(states, t["localizacao"], n, seed)


def gen_terminals_of(spark, root, n: int = 50, seed: int = 0):
    t = _tables(spark, root)
    states = t["unidade_federativa"].unionByName(gen_states(spark, t["area"], t["unidade_federativa"], n))
    locations = t["localizacao"].unionByName(gen_locations(states, t["localizacao"], n, seed))
    return gen_terminals(locations, t["terminal"], n, seed)
