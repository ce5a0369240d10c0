"""Jobs that write the warehouse.

Publishing goes parents first and is made safe for a
cluster where an executor or the whole job can be lost:

1. Plan every table's new rows from the current warehouse and stage them as Parquet
   under the load's own folder.
2. Audit the staged rows (required columns, ids unique within and against the table,
   trigger domain, foreign keys against the tables as they will be). A failed audit
   raises before the staging is marked complete, so no table changes. Otherwise the
   staging is marked complete and a restart reuses it, so ids never change between
   attempts.
3. Publish each table as the load's own segment (dynamic partition overwrite: a
   repeated publish replaces the segment instead of adding to it) and mark it done.

The progress markers live in ``<warehouse>/_loads/<load id>/``. One writer per
warehouse is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.model import (
    DOMAINS, EVENT_TABLES, FOREIGN_KEYS, REQUIRED, TABLES, WAREHOUSE_SCHEMAS, primary_key,
    referencing,
)
from gridstage.operators.lookups import lookup_join
from gridstage.plans.events import typed_event_log
from gridstage.plans.loads import (
    event_summary, plan_event_load, plan_metadata_load,
)
from gridstage.plans.staging import distinct_lines
from gridstage.plans.synthetic import plan_seed
from gridstage.functions.text import not_blank
from gridstage.plans.reports import metadata_row_outcomes, validate_metadata_strict
from gridstage.sources.delimited import (
    parse_event_lines, parse_metadata_lines, read_file_lines, staged_from_records,
)
from gridstage.sources.warehouse import Warehouse, conform, list_names, path_exists, touch

# What the event load reads of a staged row.
EVENT_LOAD_COLUMNS = ["idx", "agente", "link_oscilo"]
SUMMARY_SCHEMA = "table_name string, rows_added long, rows_rejected long"


class AuditFailed(RuntimeError):
    pass


def audit_new_rows(new: dict[str, DataFrame], current: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Violations (table, check, rows) among rows about to be appended.

    One grouping by id for each table that gets rows or is referred to by them: an id meets its
    new rows, with their missing required values and trigger types outside the domain, its stored
    rows and the new rows that refer to it. Keys shared by several new rows and missing ids that
    are referred to count once.
    """
    checks: list[DataFrame] = []
    for table in TABLES:
        key = primary_key(table)
        children = [fk for fk in FOREIGN_KEYS if fk.parent == table and fk.child in new]
        if table not in new and not children:
            continue
        faults = {"not_null": [F.col(c).isNull() for c in REQUIRED.get(table, [])], "domain": []}
        if table in DOMAINS:
            column, allowed = DOMAINS[table]
            faults["domain"] = [F.col(column).isNotNull() & ~F.col(column).isin(allowed)]
        faults = {kind: sum((found.cast("long") for found in each), F.lit(0)) for kind, each in faults.items() if each}
        tallies = ["stored", "added", *faults, *[fk.child for fk in children]]

        def tally(rows: DataFrame, column: str, **counted: Column) -> DataFrame:
            return rows.select(F.col(column).alias("id"), *[counted.get(t, F.lit(0)).cast("long").alias(t) for t in tallies])

        met = [tally(current[table], key, stored=F.lit(1))]
        if table in new:
            met.append(tally(new[table], key, added=F.lit(1), **faults))
        met += [tally(new[fk.child], fk.column, **{fk.child: F.lit(1)}) for fk in children]
        per_id = reduce(DataFrame.unionByName, met).groupBy("id").agg(*[F.sum(t).alias(t) for t in tallies])
        shared = (F.col("added") > 1).cast("long") + F.when(F.col("stored") > 0, F.col("added")).otherwise(0)
        found = [(table, "primary_key", F.when(F.col("id").isNull(), F.col("added")).otherwise(shared))]
        found += [(table, kind, F.col(kind)) for kind in faults]
        missing = F.col("id").isNotNull() & (F.col("stored") + F.col("added") == 0)
        found += [(fk.child, "foreign_key", (missing & (F.col(fk.child) > 0)).cast("long")) for fk in children]
        totals = per_id.agg(*[F.sum(rows).alias(f"{name}:{kind}") for name, kind, rows in found])
        checks.append(totals.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(kind).alias("check_kind"), F.col(f"`{name}:{kind}`").alias("rows"))
            for name, kind, _ in found])).alias("c")).select("c.*"))
    violations = reduce(DataFrame.unionByName, checks).where("rows > 0").collect()
    return [(r["table_name"], r["check_kind"], int(r["rows"])) for r in violations]


class LoadRun:
    """Progress of one load id inside a warehouse."""

    def __init__(self, warehouse: Warehouse, load_id: str):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.load_id = load_id
        self.dir = f"{warehouse.root}/_loads/{load_id}"
        self.staged = Warehouse(self.spark, f"{self.dir}/staged")

    def _marker(self, name: str) -> str:
        return f"{self.dir}/markers/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, self._marker(name))

    def mark(self, name: str) -> None:
        touch(self.spark, self._marker(name))

    def stage(self, plan: Callable[[], tuple[dict[str, DataFrame], list[tuple]]],
              audit: Callable[[dict[str, DataFrame]], list[tuple[str, str, int]]]) -> None:
        """Run ``plan`` (new rows per table and summary rows) unless already staged,
        write its rows under the load's folder and audit the written rows; a failed
        audit raises before the staging is marked complete, so nothing is published."""
        if self.done("staged"):
            return
        new, summary = plan()
        for name, rows in new.items():
            conform(rows, WAREHOUSE_SCHEMAS[name]).write.mode("overwrite").parquet(self.staged.path(name))
        failures = audit({name: self.staged.table(name) for name in new})
        if failures:
            raise AuditFailed(f"load {self.load_id} not published: {failures}")
        self.spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.dir}/summary")
        self.mark("staged")

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write side output of the load (quarantined or dropped rows) and read it back."""
        path = f"{self.dir}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/summary")

    def publish(self, names: list[str], on_published: Callable[[str], None] | None = None,
                replace: tuple[str, ...] = ()) -> bool:
        """Publish staged tables in order; returns False when everything had already
        been published by an earlier attempt."""
        if self.done("published"):
            return False
        for name in names:
            if self.done(f"published_{name}"):
                continue
            rows = self.staged.table(name)
            if name in replace:
                self.wh.truncate(name)
            self.wh.write_segment(name, rows, self.load_id)
            self.mark(f"published_{name}")
            if on_published is not None:
                on_published(name)
        self.mark("published")
        return True


def _plan_full_load(metadata: DataFrame, events: DataFrame, tables: dict[str, DataFrame]):
    meta = plan_metadata_load(metadata, tables)
    after = dict(tables)
    for name, rows in meta.new_rows().items():
        after[name] = tables[name].unionByName(rows)
    ev = plan_event_load(events, after)
    new = {**meta.new_rows(), **{k: v.select(*WAREHOUSE_SCHEMAS[k].names) for k, v in ev.new_rows().items()}}
    return meta, ev, new


def load_all(spark: SparkSession, warehouse: Warehouse, metadata: DataFrame, events: DataFrame,
             load_id: str, on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Metadata then event logs into the warehouse: (table_name, rows_added,
    rows_rejected) for the seven tables written. Restartable under the same load id;
    a run after a completed one adds nothing and reports rows_added 0."""
    run = LoadRun(warehouse, load_id)
    warehouse.create_missing()

    def plan():
        tables = warehouse.tables()
        meta, ev, new = _plan_full_load(metadata, events, tables)
        quarantine = run.keep("quarantine", meta.quarantine)
        ev.dropped = run.keep("dropped", ev.dropped)
        rejected = {r["table_name"]: int(r["n"]) for r in quarantine.groupBy("table_name").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        summary = [(n, None, rejected.get(n, 0)) for n in meta.new_rows()]
        summary += [(n, None, dropped) for n, _, dropped in event_summary(ev)]
        return new, summary

    run.stage(plan, lambda staged: audit_new_rows(staged, warehouse.tables()))
    # Added counts come from the staged rows, which are what gets published.
    order = [t for t in TABLES if t != "evento_sp"]
    published_now = run.publish(order, on_published)
    counts = {n: (run.staged.table(n).count() if published_now else 0) for n in order}
    summary = run.summary().collect()
    rows = [(r["table_name"], counts[r["table_name"]], r["rows_rejected"]) for r in summary]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def truncate_cascade(spark: SparkSession, warehouse: Warehouse, table: str = "evento") -> DataFrame:
    """Empty ``table`` and every table referring to it, children first:
    (table_name, rows_before, rows_after)."""
    names = referencing(table) + [table]
    before = {n: warehouse.table(n).count() for n in names}
    for n in names:
        warehouse.truncate(n)
    rows = [(n, before[n], warehouse.table(n).count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def seed_synthetic(spark: SparkSession, warehouse: Warehouse, load_id: str, n: int = 50,
                   seed: int = 0) -> DataFrame:
    """The seed: check the generated states are new, empty the four event tables,
    generate events with captures, links and markers, and append states, locations
    and terminals. Returns (table_name, rows_after) for all eight tables."""
    run = LoadRun(warehouse, load_id)
    warehouse.create_missing()

    def emptied() -> dict[str, DataFrame]:
        # The event tables are replaced, so generation and audit see them empty.
        tables = warehouse.tables()
        for name in EVENT_TABLES:
            tables[name] = spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        return tables

    def plan():
        new = plan_seed(spark, emptied(), n, seed)
        return new, [(name, None, 0) for name in new]

    run.stage(plan, lambda staged: audit_new_rows(staged, emptied()))
    order = ["evento", "evento_sp", "evento_og", "evento_cf", "unidade_federativa", "localizacao",
             "terminal"]
    run.publish(order, replace=tuple(EVENT_TABLES))
    rows = [(name, warehouse.table(name).count()) for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_after long")


def file_fingerprint(files: DataFrame) -> str:
    """Order-independent name for a set of file names, computed on the executors."""
    value = files.select(F.xxhash64("src_file").alias("h")).agg(
        F.sum(F.col("h").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")).first()
    return f"files-{value['n']}-{value['s']}"


def append_new_event_files(spark: SparkSession, warehouse: Warehouse, events: DataFrame,
                           retry_refused: bool = False) -> DataFrame:
    """Load each delivered event file once by name: (src_file, events_added,
    links_added) for the files loaded by this run.

    Files whose rows fail the audit are refused, which raises ``AuditFailed`` once. Later calls
    go on without them, unless ``retry_refused`` asks to try them again."""
    log_path = f"{warehouse.root}/_file_log.parquet"
    open_runs = f"{warehouse.root}/_open_file_runs"
    warehouse.create_missing()

    def logged() -> DataFrame:
        return (spark.read.parquet(log_path).select("src_file", "load_id") if path_exists(spark, log_path)
                else spark.createDataFrame([], "src_file string, load_id string"))

    def load(run: LoadRun, files: DataFrame) -> DataFrame:
        """Load these files under one load id, then record them."""
        def plan():
            fresh = distinct_lines(events, EVENT_LOAD_COLUMNS).join(files, "src_file", "left_semi")
            ev = plan_event_load(fresh, warehouse.tables())
            per_file = ev.keyed.groupBy("src_file").agg(
                F.count(F.lit(1)).alias("events_added"),
                F.count(F.when(not_blank("link_oscilo"), 1)).alias("links_added"))
            run.keep("report", files.join(per_file, "src_file", "left").select(
                "src_file", F.coalesce("events_added", F.lit(0)).alias("events_added"),
                F.coalesce("links_added", F.lit(0)).alias("links_added")))
            return {k: v.select(*WAREHOUSE_SCHEMAS[k].names) for k, v in ev.new_rows().items()}, []

        try:
            run.stage(plan, lambda staged: audit_new_rows(staged, warehouse.tables()))
        except AuditFailed:
            run.mark("refused")
            raise
        run.publish(["evento", "evento_og", "evento_cf"])
        result = spark.read.parquet(f"{run.dir}/report")
        (result.select("src_file", F.lit(run.load_id).alias("load_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(log_path))
        return result

    # A run names its files before it plans, so that a restart finishes just those, under
    # the same load id, before it looks at files that arrived since.
    finished = {r["load_id"] for r in logged().select("load_id").distinct().collect()}
    reports, seen = [], []
    for load_id in list_names(spark, open_runs):
        if load_id not in finished:
            run = LoadRun(warehouse, load_id)
            files = spark.read.parquet(f"{run.dir}/files")
            if run.done("refused") and not retry_refused:
                seen.append(files)
            else:
                reports.append(load(run, files))
    seen = reduce(DataFrame.unionByName, seen, logged().select("src_file")).distinct()
    arrived = events.select("src_file").distinct().join(seen, "src_file", "left_anti")
    if not arrived.isEmpty():
        run = LoadRun(warehouse, file_fingerprint(arrived))
        files = run.keep("files", arrived)
        touch(spark, f"{open_runs}/{run.load_id}")
        reports.append(load(run, files))
    empty = spark.createDataFrame([], "src_file string, events_added long, links_added long")
    return reduce(lambda a, b: a.unionByName(b), reports) if reports else empty


def load_metadata(spark: SparkSession, warehouse: Warehouse, metadata: DataFrame, load_id: str,
                  strict: bool = False, skip_stored: bool = False, upto: str = "terminal") -> DataFrame:
    """Terminal metadata into the four dimension tables: (table_name, rows_added,
    rows_rejected). Rejected rows are kept in the load's ``quarantine`` folder.

    A ``strict`` load writes nothing if any row has a bad coordinate, name or voltage.
    With ``skip_stored``, points and terminals whose natural key is stored are not added
    again, so the same metadata can be loaded repeatedly. Tables after ``upto`` are left alone.
    """
    run = LoadRun(warehouse, load_id)
    warehouse.create_missing()

    def plan():
        tables = warehouse.tables()
        if strict and not (bad := validate_metadata_strict(metadata, tables)).isEmpty():
            raise AuditFailed(f"load {load_id} refused: {bad.count()} bad metadata rows")
        load = plan_metadata_load(metadata, tables, skip_stored, upto)
        quarantine = run.keep("quarantine", load.quarantine)
        rejected = {r["table_name"]: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
        return load.new_rows(), [(name, None, rejected.get(name, 0)) for name in load.new_rows()]

    run.stage(plan, lambda staged: audit_new_rows(staged, warehouse.tables()))
    order = TABLES[: TABLES.index(upto) + 1]
    added = run.publish(order)
    rejected = {r["table_name"]: r["rows_rejected"] for r in run.summary().collect()}
    rows = [(n, run.staged.table(n).count() if added else 0, rejected[n]) for n in order]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def report_metadata_rows(metadata: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """The outcome of every metadata row (see ``metadata_row_outcomes``). The rows that a load
    quarantines are written to ``out`` with file, line and reason."""
    outcomes = metadata_row_outcomes(metadata, tables)
    bad = outcomes.where(F.col("outcome").isin("bad_latitude", "bad_longitude", "missing_name", "bad_voltage"))
    bad.select("src_file", "src_line", F.col("outcome").alias("reason")).write.parquet(out)
    return outcomes


def load_event_log(spark: SparkSession, warehouse: Warehouse, events: DataFrame, load_id: str,
                   details: Sequence[str] = ("evento_og", "evento_cf")) -> DataFrame:
    """Event logs into evento and the tables in ``details``: (table_name, rows_added,
    rows_dropped). The load's folder keeps the ``dropped`` rows with their reason, and
    in ``keyed`` the new events with the file and line they come from."""
    run = LoadRun(warehouse, load_id)
    warehouse.create_missing()

    def plan():
        load = plan_event_load(events, warehouse.tables(), details)
        load.dropped = run.keep("dropped", load.dropped)
        run.keep("keyed", load.rows["evento"])
        new = {k: v.select(*WAREHOUSE_SCHEMAS[k].names) for k, v in load.new_rows().items()}
        return new, [(name, None, dropped) for name, _, dropped in event_summary(load)]

    run.stage(plan, lambda staged: audit_new_rows(staged, warehouse.tables()))
    order = ["evento", *details]
    added = run.publish(order)
    dropped = {r["table_name"]: r["rows_rejected"] for r in run.summary().collect()}
    rows = [(n, run.staged.table(n).count() if added else 0, dropped[n]) for n in order]
    return spark.createDataFrame(rows, "table_name string, rows_added long, rows_dropped long")


def load_delivered_files(spark: SparkSession, warehouse: Warehouse, metadata_path: str, events_path: str,
                         load_id: str) -> DataFrame:
    """Load a folder of terminal-metadata files and one of event-log files, as ``load_all``
    does with staged rows: (table_name, rows_added, rows_rejected, lines_malformed). Malformed
    lines are kept in the load's ``malformed`` folder with file, line and reason, and counted
    for each table that the files of their kind fill."""
    metadata, bad_metadata = parse_metadata_lines(read_file_lines(spark, metadata_path))
    events, bad_events = parse_event_lines(read_file_lines(spark, events_path))
    malformed = LoadRun(warehouse, load_id).keep("malformed", bad_metadata.withColumn("kind", F.lit("metadata")).unionByName(
        bad_events.withColumn("kind", F.lit("events"))))
    counts = {r["kind"]: r["count"] for r in malformed.groupBy("kind").count().collect()}
    loaded = load_all(spark, warehouse, staged_from_records(metadata), staged_from_records(events), load_id)
    lines = F.when(F.col("table_name").isin(EVENT_TABLES), counts.get("events", 0)).otherwise(counts.get("metadata", 0))
    return loaded.withColumn("lines_malformed", lines.cast("long"))


def load_metadata_strict(spark: SparkSession, warehouse: Warehouse, metadata: DataFrame, load_id: str) -> DataFrame:
    """Load terminal-metadata files all or nothing, each file on its own: (src_file, status,
    rows, bad_rows) with status 'loaded' or 'refused'.

    A file with a bad coordinate, name or voltage is refused; nothing of it is stored, not even
    its areas and states. Its bad rows are kept in the load's ``violations`` folder with file,
    line and reason. The rows of all other files are loaded together.
    """
    run = LoadRun(warehouse, load_id)
    warehouse.create_missing()
    # Decided once: after a restart, states that this load has stored must not change it.
    if not run.done("checked"):
        found = run.keep("violations", validate_metadata_strict(metadata, warehouse.tables()))
        bad = (found.groupBy("src_file", "src_line").agg(F.max("copies").alias("copies"))
               .groupBy("src_file").agg(F.sum("copies").alias("bad_rows")))
        files = metadata.groupBy("src_file").agg(F.count("*").alias("rows")).join(bad, "src_file", "left")
        run.keep("files", files.select(
            "src_file", F.when(F.col("bad_rows").isNull(), "loaded").otherwise("refused").alias("status"),
            "rows", F.coalesce("bad_rows", F.lit(0)).alias("bad_rows")))
        run.mark("checked")
    files = spark.read.parquet(f"{run.dir}/files")
    sound = lookup_join(metadata, files.where("status = 'loaded'").select("src_file"), ["src_file"], "inner")
    load_metadata(spark, warehouse, sound, load_id)
    return files


def reload_metadata_idempotent(spark: SparkSession, metadata: DataFrame,
                               tables: dict[str, DataFrame]) -> DataFrame:
    """Two runs of the metadata load that skips stored natural keys: (table_name, run,
    rows_added); the second run adds nothing."""
    out = []
    current = dict(tables)
    for run in (1, 2):
        load = plan_metadata_load(metadata, current, skip_stored=True)
        for name, rows in load.new_rows().items():
            rows = rows.checkpoint(eager=True)
            out.append((name, run, rows.count()))
            current[name] = current[name].unionByName(rows)
    return spark.createDataFrame(out, "table_name string, run int, rows_added long")


def write_typed_events_by_month(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write the typed event log partitioned by month (NULL month in its own
    partition), replacing only the months present: (month, rows) written."""
    typed = typed_event_log(events).withColumn("month", F.trunc("event_date", "month"))
    staged = typed.checkpoint(eager=True)
    # Large months are split over several tasks and files.
    (staged.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return staged.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# -- folder-level entry points that only read ------------------------------------------

def reload_metadata_idempotent_of(spark, root):
    wh = Warehouse(spark, root)
    return reload_metadata_idempotent(spark, wh.staged_metadata(), wh.tables())
