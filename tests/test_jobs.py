"""Jobs that write the warehouse: restarts, reruns, failed audits and partial rewrites."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridstage.model import EVENT_TABLES, TABLES, WAREHOUSE_SCHEMAS, referencing
from gridstage.plans import jobs
from gridstage.plans.events import typed_event_log
from gridstage.plans.loads import plan_event_load
from gridstage.plans.staging import data_rows, distinct_lines
from gridstage.sources.warehouse import Warehouse


def copy_of(spark, source_dir, root):
    wh = Warehouse(spark, str(root))
    wh.copy_from(Warehouse(spark, source_dir), TABLES)
    return wh


def contents(wh):
    return {name: Counter(tuple(r) for r in wh.table(name).collect()) for name in TABLES}


def counts(wh):
    return {name: wh.table(name).count() for name in TABLES}


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def staged(spark, sf_small):
    src = Warehouse(spark, sf_small)
    return src.staged_metadata(), src.staged_events()


def test_restart_equals_uninterrupted_run(spark, sf_small, staged, tmp_path):
    metadata, events = staged
    once = copy_of(spark, sf_small, tmp_path / "once")
    first = {r["table_name"]: r["rows_added"]
             for r in jobs.load_all(spark, once, metadata, events, "load-1").collect()}
    assert sum(first.values()) > 0

    broken = copy_of(spark, sf_small, tmp_path / "broken")
    published = []

    def stop_after_third(name):
        published.append(name)
        if len(published) == 3:
            raise Stop(name)

    with pytest.raises(Stop):
        jobs.load_all(spark, broken, metadata, events, "load-1", stop_after_third)
    again = {r["table_name"]: r["rows_added"]
             for r in jobs.load_all(spark, broken, metadata, events, "load-1").collect()}
    assert again == first
    assert contents(broken) == contents(once)


def test_rerun_of_a_finished_load_adds_nothing(spark, sf_small, staged, tmp_path):
    metadata, events = staged
    wh = copy_of(spark, sf_small, tmp_path / "wh")
    jobs.load_all(spark, wh, metadata, events, "load-1")
    before = counts(wh)
    rerun = jobs.load_all(spark, wh, metadata, events, "load-1").collect()
    assert all(r["rows_added"] == 0 for r in rerun)
    assert counts(wh) == before


def test_failed_audit_writes_nothing(spark, sf_small, staged, tmp_path, monkeypatch):
    metadata, events = staged
    wh = copy_of(spark, sf_small, tmp_path / "wh")
    before = contents(wh)
    monkeypatch.setattr(jobs, "audit_new_rows", lambda new, current: [("evento", "domain", 1)])
    with pytest.raises(jobs.AuditFailed):
        jobs.load_all(spark, wh, metadata, events, "load-1")
    assert contents(wh) == before


def test_audit_new_rows_finds_each_kind(spark, sf_small):
    tables = Warehouse(spark, sf_small).tables()
    top = tables["evento"].agg(F.max("id_evento")).first()[0]
    bad = spark.createDataFrame(
        [(top, "TIPO1", None, None),          # id already stored
         (top + 1, "TIPO9", None, None),      # trigger outside the allowed list
         (top + 2, None, None, None),         # required trigger missing
         (top + 3, "TIPO1", None, -5)],       # terminal that does not exist
        "id_evento long, tipo_gatilho string, id_evento_validado long, id_terminal long")
    kinds = {kind for _, kind, _ in jobs.audit_new_rows({"evento": bad}, tables)}
    assert kinds == {"primary_key", "domain", "not_null", "foreign_key"}


def test_audit_new_rows_counts_odd_ids_and_reads_new_rows_once_per_key(spark, tmp_path, monkeypatch):
    """NULL ids, ids shared by new rows, ids stored twice, and missing ids that are referred to."""
    rows = lambda name, *values: spark.createDataFrame(list(values), WAREHOUSE_SCHEMAS[name])
    tables = {name: rows(name) for name in TABLES}
    tables["terminal"] = rows("terminal", (1, 1.0, "a", None, None, None), (None, 1.0, "b", None, None, None))
    tables["evento"] = rows("evento", *[(1, "TIPO1", None, 1)] * 2, (2, "TIPO2", None, None), (None, None, None, None))
    staged = Warehouse(spark, str(tmp_path / "staged"))
    for name, new in {
            "evento": rows("evento", (1, "TIPO1", None, 1), (1, "X", None, 9), (5, None, None, 9), (5, "TIPO1", None, 8),
                           (None, None, None, None), (7, "TIPO1", None, 1)),
            "evento_og": rows("evento_og", (1, "a", 1), (2, "b", 77), (3, "c", 77), (4, "d", None), (5, "e", 7)),
            "evento_cf": rows("evento_cf", (1, 2), (1, 78), (2, 79))}.items():
        staged.write_segment(name, new, "new")
    frame, collected = type(tables["evento"]), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda rows: collected.append(rows) or collect(rows))
    found = jobs.audit_new_rows({n: staged.table(n) for n in ("evento", "evento_og", "evento_cf")}, tables)
    assert sorted(found) == [
        ("evento", "domain", 1), ("evento", "foreign_key", 2), ("evento", "not_null", 2),
        ("evento", "primary_key", 5),  # one NULL, two shared, two rows with a stored id
        ("evento_cf", "foreign_key", 2), ("evento_cf", "primary_key", 1), ("evento_og", "foreign_key", 1)]
    plan = collected[0]._jdf.queryExecution().optimizedPlan().toString()
    # Each table once for its own key and once for the one that it refers to.
    assert plan.count("parquet") == 6
    assert "Join" not in plan


def test_truncate_cascade_empties_event_tables_and_restarts_ids(spark, sf_small, staged, tmp_path):
    _, events = staged
    wh = copy_of(spark, sf_small, tmp_path / "wh")
    before = counts(wh)
    report = {r["table_name"]: (r["rows_before"], r["rows_after"])
              for r in jobs.truncate_cascade(spark, wh, "evento").collect()}
    emptied = set(referencing("evento")) | {"evento"}
    assert set(report) == emptied
    after = counts(wh)
    for name in TABLES:
        assert after[name] == (0 if name in emptied else before[name])
        if name in emptied:
            assert report[name] == (before[name], 0)
    new_ids = plan_event_load(events, wh.tables()).new_rows()["evento"]
    assert new_ids.agg(F.min("id_evento")).first()[0] == 1


def test_seed_replaces_event_tables_and_appends_dimensions(spark, sf_small, tmp_path):
    wh = copy_of(spark, sf_small, tmp_path / "wh")
    before = counts(wh)
    after = {r["table_name"]: r["rows_after"]
             for r in jobs.seed_synthetic(spark, wh, "seed-1", n=12, seed=3).collect()}
    for name in EVENT_TABLES:
        assert after[name] == 12
    for name in ("unidade_federativa", "localizacao", "terminal"):
        assert after[name] == before[name] + 12
    assert after["area"] == before["area"]
    assert after == counts(wh)


def test_append_new_event_files_loads_each_file_once(spark, sf_small, staged, tmp_path):
    _, events = staged
    wh = copy_of(spark, sf_small, tmp_path / "wh")
    top = wh.table("evento").agg(F.max("id_evento")).first()[0] or 0
    before = counts(wh)
    report = jobs.append_new_event_files(spark, wh, events).collect()
    expected = Counter(r["src_file"] for r in data_rows(distinct_lines(events)).collect())
    assert {r["src_file"] for r in report} == {r["src_file"] for r in events.select("src_file").distinct().collect()}
    assert {r["src_file"]: r["events_added"] for r in report if r["events_added"]} == dict(expected)
    added = sum(r["events_added"] for r in report)
    assert counts(wh)["evento"] == before["evento"] + added
    ids = wh.table("evento").where(F.col("id_evento") > top).agg(F.min("id_evento"), F.count("*")).first()
    assert ids[0] == top + 1 and ids[1] == added
    assert jobs.append_new_event_files(spark, wh, events).count() == 0
    assert counts(wh)["evento"] == before["evento"] + added


def test_month_partitions_replace_only_present_months(spark, staged, tmp_path):
    _, events = staged
    path = str(tmp_path / "typed")
    written = {r["month"]: r["rows"] for r in jobs.write_typed_events_by_month(spark, events, path).collect()}
    months = sorted(m for m in written if m is not None)
    assert len(months) >= 2
    target = months[0]
    typed = typed_event_log(events).withColumn("month", F.trunc("event_date", "month"))
    keys = typed.where(F.col("month") == F.lit(target)).select("src_file", "src_line").limit(1)
    subset = events.join(keys, ["src_file", "src_line"], "left_semi")
    jobs.write_typed_events_by_month(spark, subset, path)
    stored = {r["month"]: r["n"] for r in spark.read.parquet(path).groupBy("month").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert stored[target] == typed_event_log(subset).count()
    for m in months[1:]:
        assert stored[m] == written[m]


def test_reports_read_a_loaded_warehouse(spark, sf_small, staged, tmp_path):
    from gridstage.plans import reports
    metadata, events = staged
    wh = copy_of(spark, sf_small, tmp_path / "wh")
    jobs.load_all(spark, wh, metadata, events, "load-1")
    tables = wh.tables()
    view = reports.event_detail_view(tables)
    assert view.count() == tables["evento"].distinct().count()
    assert view.where(F.col("id_evento") > 0).count() > 0


def test_reported_metadata_rows_are_quarantined(spark, odd_dir, tmp_path):
    source = Warehouse(spark, odd_dir)
    outcomes = jobs.report_metadata_rows(source.staged_metadata(), source.tables(), str(tmp_path / "bad")).collect()
    written = Counter(map(tuple, spark.read.parquet(str(tmp_path / "bad")).collect()))
    passed = ("loaded", "no_state", "blank_latitude")
    assert written == Counter((r["src_file"], r["src_line"], r["outcome"]) for r in outcomes if r["outcome"] not in passed)
    assert written


def test_region_reports_equal_a_full_load(spark, staged, tmp_path):
    """Both reports against the tables of a load into an empty warehouse."""
    from gridstage.plans import reports
    metadata, events = staged
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_all(spark, wh, metadata, events, "load-1")
    area, state, point, terminal = ({r[0]: r for r in wh.table(n).collect()} for n in TABLES[:4])
    first = {}
    for r in sorted(terminal.values(), reverse=True):
        home = state[point[r["id_localizacao"]]["id_unidade_federativa"]]
        first[r["agente"]] = (area[home["id_area"]]["nm_area"], home["acr_unidade_federativa"])
    by_agent, by_month = {}, Counter()
    for r in data_rows(events).collect():
        n = by_agent.setdefault((*first.get(r["agente"], (None, None)), r["agente"]), [0, 0])
        n[0] += 1
        n[1] += bool(r["link_oscilo"])
    months = typed_event_log(events).select("src_file", "src_line", F.trunc("event_date", "month").alias("month")).distinct()
    for r in data_rows(events).join(months, ["src_file", "src_line"]).collect():
        by_month[first.get(r["agente"], (None,))[0], r["month"]] += 1
    assert {tuple(r)[:3]: list(r)[3:] for r in reports.event_counts_by_hierarchy(metadata, events).collect()} == by_agent
    assert {tuple(r)[:2]: r["events"] for r in reports.monthly_events_by_area(metadata, events).collect()} == by_month
