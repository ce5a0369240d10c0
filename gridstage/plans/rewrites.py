"""Change stored rows: updates and deletes in warehouse tables, safe to stop and restart.

A table is kept in segments, one per load. A change writes new versions of just the segments
that hold changed rows, then swaps them in table by table by renaming folders. The replaced
segments stay in the run's own folder. A run that was stopped goes on where it ended, with the
rows that it had written, so no change is made twice or half.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.operators.lookups import lookup_join
from gridstage.plans.jobs import LoadRun
from gridstage.plans.loads import LOCATION_KEY, TERMINAL_KEY
from gridstage.sources.warehouse import SEGMENT_COLUMN, Warehouse


@dataclass
class Change:
    rows: DataFrame  # everything that the segments hold afterwards, with their names
    segments: list[str]


class RewriteRun(LoadRun):
    """Progress of one change of stored rows."""

    def affected(self, name: str, *ids: DataFrame) -> Change:
        """The segments of a table that hold rows with any of these ids, as they are. The
        only column of each of ``ids`` is one of the table."""
        rows = self.wh.with_segments(name)
        segments: set[str] = set()
        for wanted in ids:
            found = rows.join(wanted.distinct(), wanted.columns, "left_semi").select(SEGMENT_COLUMN).distinct()
            segments |= {r[0] for r in found.collect()}
        return Change(rows.where(F.col(SEGMENT_COLUMN).isin(sorted(segments))), sorted(segments))

    def stage_changes(self, plan: Callable[[], dict[str, Change]]) -> None:
        """Write the new segments of all tables, unless an earlier attempt has done so."""
        if self.done("staged"):
            return
        for name, change in plan().items():
            rows = change.rows.hint("rebalance", SEGMENT_COLUMN)
            rows.write.mode("overwrite").partitionBy(SEGMENT_COLUMN).parquet(self.staged.path(name))
            self.keep(f"segments/{name}", self.spark.createDataFrame([(s,) for s in change.segments], "name string"))
        self.mark("staged")

    def publish_changes(self, order: list[str], on_published: Callable[[str], None] | None = None) -> None:
        """Swap in the new segments, in an order that leaves no reference without its row."""
        for name in order:
            if not self.done(f"published_{name}"):
                segments = [r["name"] for r in self.spark.read.parquet(f"{self.dir}/segments/{name}").collect()]
                self.wh.swap_segments(name, segments, self.staged.path(name), f"{self.dir}/replaced/{name}.parquet")
                self.mark(f"published_{name}")
                if on_published is not None:
                    on_published(name)
        self.mark("published")


def duplicate_ids(rows: DataFrame, id_column: str, key: list[str], required: list[str]) -> DataFrame:
    """(id_column, kept_id) of the ids whose row equals that of a lower id in ``key``, NULLs
    equal. Rows with a NULL in ``required`` and ids with different rows have no duplicates."""
    filled = rows.dropna(subset=[id_column, *required]).select(id_column, F.struct(*key).alias("key")).distinct()
    # An id with an incomplete row as well as a complete one also has different rows.
    partial = rows.where(" or ".join(f"{c} is null" for c in required)).select(id_column).distinct()
    single = (filled.groupBy(id_column).agg(F.min("key").alias("key"), F.count("*").alias("n")).where("n = 1").drop("n")
              .join(partial, id_column, "left_anti"))
    kept = single.groupBy("key").agg(F.min(id_column).alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return lookup_join(single, kept, ["key"], "inner").where(F.col(id_column) != F.col("kept_id")).select(id_column, "kept_id")


def repointed(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The same rows, naming the kept id wherever ``column`` named a duplicate."""
    columns = [F.coalesce("kept_id", column).alias(c) if c == column else F.col(c) for c in rows.columns]
    return lookup_join(rows, ids, [column], "left").select(*columns)


def merge_duplicate_dimensions(spark: SparkSession, warehouse: Warehouse, run_id: str,
                               on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Merge locations, then terminals, that repeated loads have stored under several ids.

    Returns (table_name, removed_id, kept_id, repointed): each deleted id, the lowest id with
    the same values, and how many rows named the deleted one. Events are changed first and
    locations last, so a run stopped between two tables leaves no id without its row; the same
    ``run_id`` finishes it. A later run finds nothing to merge.
    """
    run = RewriteRun(warehouse, run_id)

    def plan() -> dict[str, Change]:
        evento, terminal, localizacao = (warehouse.table(n) for n in ("evento", "terminal", "localizacao"))
        points = run.keep("points", duplicate_ids(localizacao, "id_localizacao", LOCATION_KEY, ["latitude", "longitude"]))
        moved = repointed(terminal, "id_localizacao", points)
        terminals = run.keep("terminals", duplicate_ids(moved, "id_terminal", TERMINAL_KEY, ["tensao_base", "nm_terminal"]))

        def report(name: str, ids: DataFrame, column: str, children: DataFrame) -> DataFrame:
            named = children.groupBy(column).agg(F.count("*").alias("rows"))
            return ids.join(named, column, "left").select(
                F.lit(name).alias("table_name"), F.col(column).alias("removed_id"), "kept_id",
                F.coalesce("rows", F.lit(0)).cast("long").alias("repointed"))

        run.keep("report", report("localizacao", points, "id_localizacao", terminal)
                 .unionByName(report("terminal", terminals, "id_terminal", evento)))
        gone_points, gone_terminals = points.select("id_localizacao"), terminals.select("id_terminal")
        changes = {
            "evento": run.affected("evento", gone_terminals),
            "terminal": run.affected("terminal", gone_points, gone_terminals),
            "localizacao": run.affected("localizacao", gone_points),
        }
        changes["evento"].rows = repointed(changes["evento"].rows, "id_terminal", terminals)
        left = changes["terminal"].rows.join(gone_terminals, "id_terminal", "left_anti")
        changes["terminal"].rows = repointed(left, "id_localizacao", points)
        changes["localizacao"].rows = changes["localizacao"].rows.join(gone_points, "id_localizacao", "left_anti")
        return changes

    run.stage_changes(plan)
    run.publish_changes(["evento", "terminal", "localizacao"], on_published)
    return spark.read.parquet(f"{run.dir}/report")
