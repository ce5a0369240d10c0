"""Row selection rules of the event load, shared by the loads and the analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstage.functions.text import clean_optional_int, is_blank, not_blank
from gridstage.operators.keys import assign_dense_ids, max_id


def is_data_row() -> Column:
    """An event-log row the load turns into an event: a non-blank agent and an index
    that is neither NULL nor the header's '#'. A quoted-empty index '' passes."""
    return not_blank("agente") & F.col("idx").isNotNull() & (F.col("idx") != F.lit("#"))


def data_rows(events: DataFrame) -> DataFrame:
    """Staged event rows that the load keeps; every copy of a redelivered file counts."""
    return events.where(is_data_row())


def distinct_lines(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (src_file, src_line): rows sharing a file and line are identical
    copies of a redelivered file, so a hash distinct over the needed columns (the
    line's key among them) gives one row per line, and partial aggregation drops the
    copies before the shuffle."""
    keep = ["src_file", "src_line"] + [c for c in (columns or events.columns)
                                       if c not in ("src_file", "src_line")]
    return events.select(*keep).distinct()


def drop_reason() -> Column:
    """Why the event load skips a staged row, or NULL when it loads it."""
    return (F.when(F.col("idx") == F.lit("#"), F.lit("header"))
            .when(F.col("idx").isNull(), F.lit("no_index"))
            .when(is_blank("agente"), F.lit("no_agent")))


def number_events(rows: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start + 1..N in load order: index as an integer ascending, '' (and
    non-integers) last, then file and line."""
    order = [F.col("_index").asc_nulls_last(), F.col("src_file").asc(), F.col("src_line").asc()]
    return assign_dense_ids(rows.withColumn("_index", clean_optional_int("idx")), order, id_col, start).drop("_index")


# -- staging operators as jobs over a warehouse folder ----------------------------------

def _wh(spark, root):
    from gridstage.sources.warehouse import Warehouse
    return Warehouse(spark, root)


def filter_header_rows(spark, root) -> DataFrame:
    """Staged event rows the load keeps, every column unchanged."""
    return data_rows(_wh(spark, root).staged_events())


def sort_numeric_text(spark, root) -> DataFrame:
    """Data rows with their 1-based position in load order."""
    rows = data_rows(_wh(spark, root).staged_events()).select("src_file", "src_line", "idx")
    return number_events(rows, "position").select("src_file", "src_line", "idx", "position")


def assign_surrogate_keys(spark, root) -> DataFrame:
    """Data rows with event ids continuing after the largest stored id."""
    wh = _wh(spark, root)
    rows = data_rows(wh.staged_events()).select("src_file", "src_line", "idx")
    keyed = number_events(rows, "id_evento", max_id(wh.table("evento"), "id_evento"))
    return keyed.select("src_file", "src_line", "id_evento")


def join_first_match(spark, root) -> DataFrame:
    """Per reporting agent: the lowest terminal id the load attaches its events to."""
    from gridstage.operators.lookups import lookup_join
    wh = _wh(spark, root)
    per_agent = data_rows(wh.staged_events()).groupBy("agente").agg(F.count(F.lit(1)).alias("data_rows"))
    terminals = (wh.table("terminal").where(F.col("agente").isNotNull() & F.col("id_terminal").isNotNull())
                 .groupBy("agente").agg(F.min("id_terminal").alias("id_terminal"),
                                        F.countDistinct("id_terminal").alias("terminals")))
    return (lookup_join(per_agent, terminals, ["agente"], "left")
            .select("agente", "id_terminal", F.coalesce("terminals", F.lit(0)).alias("terminals"),
                    "data_rows"))


def top_k_by_key(spark, root, k: int = 50) -> DataFrame:
    """First k events by ascending id, NULL ids last (a top-k, not a full sort)."""
    ev = _wh(spark, root).table("evento")
    return ev.orderBy(F.col("id_evento").asc_nulls_last()).limit(k)


def clean_decimal_text(spark, root) -> DataFrame:
    from gridstage.functions.text import clean_decimal
    meta = _wh(spark, root).staged_metadata()
    values = meta.select(F.explode(F.array("lat", "long")).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", clean_decimal("raw").alias("value")).withColumn(
        "rejected", F.col("value").isNull())


def clean_voltage_text(spark, root) -> DataFrame:
    from gridstage.functions.text import clean_scaled_digits as scaled
    meta = _wh(spark, root).staged_metadata()
    values = meta.select(F.col("voltlevel").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", scaled("raw").alias("tensao_base")).withColumn(
        "rejected", F.col("tensao_base").isNull())


def clean_index_text(spark, root) -> DataFrame:
    ev = _wh(spark, root).staged_events()
    values = ev.select(F.col("idx").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", clean_optional_int("raw").alias("value")).withColumn(
        "rejected", (F.col("raw") != "") & F.col("value").isNull())
