"""Event-log files that are delivered again: what changed, and stored events kept in line.

A delivery is a file name and the time it arrived; each one replaces the file's content. Lines
of two deliveries belong together when file and line number are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.functions.text import not_blank
from gridstage.model import EVENT_FILE_COLUMNS
from gridstage.operators.keys import assign_dense_ids, max_id
from gridstage.operators.lookups import first_match, lookup_join
from gridstage.plans.rewrites import Change, RewriteRun
from gridstage.plans.staging import data_rows, number_events
from gridstage.sources.warehouse import SEGMENT_COLUMN, Warehouse, list_names, touch

DELIVERY = ["src_file", "delivered_at"]
LINE = ["src_file", "src_line"]
LINES_SCHEMA = "src_file string, src_line long, id_evento long, created_at timestamp_ntz, id_terminal long, link_og string"


def numbered_deliveries(lines: DataFrame) -> DataFrame:
    """(src_file, delivered_at, number, previous_at, next_at): the deliveries of each file in
    order, from 1. One row per delivery."""
    order = Window.partitionBy("src_file").orderBy("delivered_at")
    return lines.select(*DELIVERY).distinct().select(
        *DELIVERY, F.row_number().over(order).alias("number"),
        F.lag("delivered_at").over(order).alias("previous_at"), F.lead("delivered_at").over(order).alias("next_at"))


def reconcile_redelivered_files(lines: DataFrame) -> DataFrame:
    """Lines that differ from one delivery of a file to the next: (src_file, delivered_at,
    src_line, previous_at, change, changed_columns), with change 'changed', 'added' or
    'removed' and the names of the columns that differ. NULL equals NULL and nothing else.

    All deliveries of a line meet in one task, where each is compared with its neighbours, so
    no two deliveries are joined. Equal copies of a line in one delivery count once.
    """
    placed = lookup_join(lines, numbered_deliveries(lines), DELIVERY, "inner")
    # Partitioned by line once, for the copies as well as for the comparison.
    placed = placed.repartition(*LINE).dropDuplicates([*LINE, "delivered_at"])
    order = Window.partitionBy(*LINE).orderBy("number")
    before = F.lag(F.struct("number", *EVENT_FILE_COLUMNS)).over(order)
    rows = placed.withColumn("before", before).withColumn("next_number", F.lead("number").over(order))
    follows = F.coalesce(F.col("before.number") == F.col("number") - 1, F.lit(False))
    differ = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in EVENT_FILE_COLUMNS]), lambda c: c.isNotNull())
    none = F.array().cast("array<string>")

    def change(at: str, previous: str, kind: str, columns: Column) -> Column:
        return F.struct(F.col(at).alias("delivered_at"), F.col(previous).alias("previous_at"),
                        F.lit(kind).alias("change"), columns.alias("changed_columns"))

    found = F.array(
        F.when(follows & (F.size(differ) > 0), change("delivered_at", "previous_at", "changed", differ))
        .when(~follows & (F.col("number") > 1), change("delivered_at", "previous_at", "added", none)),
        F.when(F.col("next_at").isNotNull() & ~F.coalesce(F.col("next_number") == F.col("number") + 1, F.lit(False)),
               change("next_at", "delivered_at", "removed", none)))
    return (rows.select(*LINE, F.explode(F.filter(found, lambda c: c.isNotNull())).alias("c"))
            .select("src_file", "c.delivered_at", "src_line", "c.previous_at", "c.change", "c.changed_columns"))


def surviving_lines(deliveries: DataFrame) -> DataFrame:
    """The lines that are data rows in the last of these deliveries of their file: LINE, the
    newest idx, agente and link_oscilo, since (when the unbroken row of deliveries that have
    the line began) and from_first, whether that was the first delivery given."""
    numbers = numbered_deliveries(deliveries)
    last = numbers.where("next_at is null").select("src_file", F.col("number").alias("last"))
    rows = data_rows(deliveries).select(*LINE, "delivered_at", "idx", "agente", "link_oscilo").distinct()
    newest = F.max(F.struct("number", "idx", "agente", "link_oscilo")).alias("newest")
    held = F.array_sort(F.collect_set(F.struct("number", "delivered_at"))).alias("held")
    lines = lookup_join(rows, numbers.select(*DELIVERY, "number"), DELIVERY, "inner").groupBy(*LINE).agg(newest, held)
    lines = lookup_join(lines, last, ["src_file"], "inner").where("newest.number = last")
    # In the last unbroken row, number and place in the list grow alike.
    begun = F.filter("held", lambda h, i: h["number"] - i - 1 == F.col("last") - F.size("held"))[0]
    return lines.select(*LINE, "newest.idx", "newest.agente", "newest.link_oscilo",
                        begun["delivered_at"].alias("since"), (begun["number"] == 1).alias("from_first"))


def apply_event_corrections(spark: SparkSession, warehouse: Warehouse, deliveries: DataFrame,
                            on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Bring the stored events of delivered event logs in line with their newest deliveries.

    A line that becomes a data row gets an event, with its link and marker. The event keeps its
    id while every further delivery has the line as a data row, and takes the newer values;
    otherwise event, link and marker are deleted. Deliveries that were applied are remembered
    and not applied again, nor are older ones of the same file. Returns the line of every event
    left, with id_evento, created_at (the delivery that created it), id_terminal and link_og.

    A stopped run is finished by the next call before it looks at new deliveries.
    """
    warehouse.create_missing()
    order = ["evento", "evento_og", "evento_cf"]
    log = f"{warehouse.root}/_corrections"
    runs = [RewriteRun(warehouse, name) for name in list_names(spark, log)]
    if runs and not runs[-1].done("published"):
        runs[-1].publish_changes(order, on_published)

    if runs:
        lines, applied = (spark.read.parquet(f"{runs[-1].dir}/{n}") for n in ("lines", "applied"))
    else:
        lines, applied = spark.createDataFrame([], LINES_SCHEMA), spark.createDataFrame([], "src_file string, delivered_at timestamp_ntz")
    latest = applied.groupBy("src_file").agg(F.max("delivered_at").alias("latest"))
    fresh = lookup_join(deliveries, latest, ["src_file"], "left").where("latest is null or delivered_at > latest").drop("latest")
    if fresh.isEmpty():
        return lines
    run = RewriteRun(warehouse, f"corrections-{len(runs) + 1:08d}")

    def plan() -> dict[str, Change]:
        files = fresh.select("src_file").distinct()
        known = lines.join(files, "src_file", "left_semi").select(*LINE, "id_evento", "created_at")
        left = first_match(surviving_lines(fresh), warehouse.table("terminal"), "agente", "agente", "id_terminal", "id_terminal")
        left = left.withColumn("link_og", F.when(not_blank("link_oscilo"), F.col("link_oscilo"))).join(known, LINE, "left")
        kept = F.col("from_first") & F.col("id_evento").isNotNull()
        left = run.keep("left", left.select(*LINE, "idx", "id_terminal", "link_og", F.when(kept, F.col("id_evento")).alias("id_evento"),
                                            F.when(kept, F.col("created_at")).otherwise(F.col("since")).alias("created_at")))
        top = max(max_id(warehouse.table("evento"), "id_evento"), max_id(lines, "id_evento"))
        added = run.keep("added", number_events(left.where("id_evento is null").drop("id_evento"), "id_evento", top))
        updated = left.where("id_evento is not null")
        deleted = run.keep("deleted", known.join(updated, "id_evento", "left_anti").select("id_evento"))
        columns = [c.split()[0] for c in LINES_SCHEMA.split(", ")]
        current = updated.select(*columns).unionByName(added.select(*columns))
        run.keep("lines", lines.join(files, "src_file", "left_anti").unionByName(current))
        run.keep("applied", applied.unionByName(fresh.select(*DELIVERY).distinct()))

        def changed(name: str, rewrite: Callable[[DataFrame], DataFrame], new: DataFrame) -> Change:
            held = run.affected(name, known.select("id_evento"))
            rows = rewrite(held.rows.join(deleted, "id_evento", "left_anti"))
            return Change(rows.unionByName(new.withColumn(SEGMENT_COLUMN, F.lit(run.load_id))), [*held.segments, run.load_id])

        def newer(rows: DataFrame, column: str) -> DataFrame:
            """The stored rows with the newest value of a column."""
            values = updated.select("id_evento", F.struct(column).alias("newest"))
            value = F.when(F.col("newest").isNotNull(), F.col(f"newest.{column}")).otherwise(F.col(column))
            return lookup_join(rows, values, ["id_evento"]).withColumn(column, value).select(*rows.columns)

        linked = warehouse.table("evento_og").select("id_evento").distinct()
        links = added.where("link_og is not null").select("id_evento", "link_og").unionByName(
            updated.where("link_og is not null").join(linked, "id_evento", "left_anti").select("id_evento", "link_og"))
        links = assign_dense_ids(links, ["id_evento"], "id_evento_og", max_id(warehouse.table("evento_og"), "id_evento_og"))
        markers = assign_dense_ids(added.select("id_evento"), ["id_evento"], "id_evento_cf", max_id(warehouse.table("evento_cf"), "id_evento_cf"))
        events = added.select("id_evento", F.lit("TIPO1").alias("tipo_gatilho"), F.lit(None).cast("long").alias("id_evento_validado"), "id_terminal")
        unlinked = updated.where("link_og is null").select("id_evento")
        return {
            "evento": changed("evento", lambda rows: newer(rows, "id_terminal"), events),
            "evento_og": changed("evento_og", lambda rows: newer(rows.join(unlinked, "id_evento", "left_anti"), "link_og"), links),
            "evento_cf": changed("evento_cf", lambda rows: rows, markers),
        }

    run.stage_changes(plan)
    touch(spark, f"{log}/{run.load_id}")
    run.publish_changes(order, on_published)
    return spark.read.parquet(f"{run.dir}/lines")


def reconcile_redelivered_files_of(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_redelivered_files(Warehouse(spark, folder).raw("eventos_entregas"))
