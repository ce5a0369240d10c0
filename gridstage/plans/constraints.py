"""Turn an unenforced warehouse into one that keeps its constraints."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.model import DOMAINS, FOREIGN_KEYS, REQUIRED, TABLES, UNIQUE, WAREHOUSE_SCHEMAS, primary_key
from gridstage.operators.audits import audit_all_constraints
from gridstage.operators.lookups import lookup_join
from gridstage.plans.jobs import AuditFailed
from gridstage.plans.rewrites import Change, RewriteRun
from gridstage.sources.warehouse import SEGMENT_COLUMN, Warehouse


def judged_rows(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The different rows of a table, with ``stays`` and ``gone``: why and how many copies of
    a row are removed. ``parents`` has the ids left in each table that this one refers to.

    The first broken rule counts: a missing required value, a value outside its domain, a
    parent that is not left, an id that another row has, a name and acronym of a lower id.
    """
    key, columns = primary_key(name), rows.columns
    rows = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED.get(name, [])], F.lit(False))
    column, allowed = DOMAINS.get(name, (key, None))
    outside = F.col(column).isNotNull() & ~F.col(column).isin(allowed) if allowed else F.lit(False)
    orphan = F.lit(False)
    for fk in FOREIGN_KEYS:
        if fk.child == name:
            known = parents[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).distinct().withColumn("known", F.lit(True))
            rows = lookup_join(rows, known, [fk.column])
            orphan = F.col(fk.column).isNotNull() & F.col("known").isNull()
    reason = F.when(missing, "not_null").when(outside, "domain").when(orphan, "foreign_key").when(F.col(key).isNull(), "primary_key")
    rows = rows.select(*columns, "copies", reason.alias("reason"))
    # Of the rows without a fault, the first of each id can stay, once.
    order = Window.partitionBy(key, F.col("reason").isNull()).orderBy(*columns)
    rows = rows.withColumn("first", F.col("reason").isNull() & (F.row_number().over(order) == 1))
    repeated = F.lit(False)
    if name in UNIQUE:
        pair = [F.when(F.col("first"), F.col(c)) for c in UNIQUE[name]]
        lowest = F.min(F.when(F.col("first"), F.col(key))).over(Window.partitionBy(*pair))
        repeated = F.col("first") & pair[0].isNotNull() & pair[1].isNotNull() & (F.col(key) > lowest)
    rows = rows.withColumn("repeated", repeated)
    entry = lambda why, count: F.struct(F.lit(why).alias("reason") if isinstance(why, str) else why.alias("reason"), count.cast("long").alias("rows"))
    gone = F.when(F.col("first"), F.array(entry("primary_key", F.col("copies") - 1), entry("unique", F.col("repeated").cast("int")))).otherwise(
        F.array(entry(F.coalesce("reason", F.lit("primary_key")), F.col("copies"))))
    return rows.select(*columns, (F.col("first") & ~F.col("repeated")).alias("stays"), F.filter(gone, lambda g: g["rows"] > 0).alias("gone"))


def enforce_constraints(spark: SparkSession, warehouse: Warehouse, run_id: str,
                        on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Remove every row that breaks a constraint: (table_name, row_id, reason, rows).

    Parents are cleaned before their children, so all references that are left hold. Removed
    rows are kept whole in the run's ``quarantine`` folder, by table and with their reason. The
    cleaned tables are audited before they replace the stored ones, children first; the same
    ``run_id`` finishes a stopped run, and a later run finds nothing to remove.
    """
    run = RewriteRun(warehouse, run_id)

    def plan() -> dict[str, Change]:
        cleaned: dict[str, DataFrame] = {}
        reports, changes = [], {}
        for name in TABLES:
            columns = WAREHOUSE_SCHEMAS[name].names
            judged = run.keep(f"judged/{name}", judged_rows(name, warehouse.table(name), cleaned))
            cleaned[name] = judged.where("stays").select(*columns)
            gone = judged.select(*columns, F.explode("gone").alias("gone")).select(*columns, "gone.*")
            reports.append(gone.groupBy(F.lit(name).alias("table_name"), F.col(primary_key(name)).alias("row_id"), "reason").agg(F.sum("rows").alias("rows")))
            copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("copy")
            run.keep(f"quarantine/{name}", gone.select(*columns, "reason", copies).drop("copy"))
            if not gone.isEmpty():
                segments = [r[0] for r in warehouse.with_segments(name).select(SEGMENT_COLUMN).distinct().collect()]
                changes[name] = Change(cleaned[name].withColumn(SEGMENT_COLUMN, F.lit(run_id)), [*segments, run_id])
            else:
                changes[name] = Change(warehouse.with_segments(name).limit(0), [])
        run.keep("report", reduce(DataFrame.unionByName, reports))
        if failed := audit_all_constraints(spark, cleaned).where("not passed").collect():
            raise AuditFailed(f"run {run_id} not published: {failed}")
        return changes

    run.stage_changes(plan)
    run.publish_changes(TABLES[::-1], on_published)
    return spark.read.parquet(f"{run.dir}/report")
