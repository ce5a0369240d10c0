"""Loads from delivered files, strict loads, repeated loads and refused files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridstage.model import TABLES
from gridstage.plans import jobs, loads
from gridstage.sources.warehouse import Warehouse


def copy_of(spark, source_dir, root):
    wh = Warehouse(spark, str(root))
    wh.copy_from(Warehouse(spark, source_dir), TABLES)
    return wh


def contents(wh, names=TABLES):
    return {name: Counter(map(tuple, wh.table(name).collect())) for name in names}


def test_strict_load_refuses_whole_files(spark, sf_small, tmp_path):
    metadata = Warehouse(spark, sf_small).raw("metadados_datados")
    strict, plain = copy_of(spark, sf_small, tmp_path / "a"), copy_of(spark, sf_small, tmp_path / "b")
    bad = Counter(r["src_file"] for r in jobs.validate_metadata_strict(metadata, strict.tables()).select("src_file", "src_line").distinct().collect())
    rows = Counter(r["src_file"] for r in metadata.select("src_file").collect())
    found = {r["src_file"]: tuple(r)[1:] for r in jobs.load_metadata_strict(spark, strict, metadata, "load-1").collect()}
    assert found == {f: ("refused" if bad[f] else "loaded", n, bad[f]) for f, n in rows.items()}
    assert {status for status, _, _ in found.values()} == {"loaded", "refused"}
    sound = metadata.where(F.col("src_file").isin([f for f in rows if not bad[f]]))
    summary = jobs.load_metadata(spark, plain, sound, "load-1").collect()
    assert all(r["rows_rejected"] == 0 for r in summary)
    assert contents(strict) == contents(plain)
    untouched = copy_of(spark, sf_small, tmp_path / "c")
    before = contents(untouched)
    jobs.load_metadata_strict(spark, untouched, metadata.where(F.col("src_file").isin(list(bad))), "load-1")
    assert contents(untouched) == before


def test_repeated_load_stores_nothing_twice(spark, sf_small, tmp_path):
    wh, metadata = copy_of(spark, sf_small, tmp_path / "wh"), Warehouse(spark, sf_small).staged_metadata()
    names = ["area", "unidade_federativa", "localizacao", "terminal"]
    first = jobs.load_metadata(spark, wh, metadata, "load-1", skip_stored=True).collect()
    stored = contents(wh, names)
    second = jobs.load_metadata(spark, wh, metadata, "load-2", skip_stored=True).collect()
    assert sum(r["rows_added"] for r in first) > 0 and all(r["rows_added"] == 0 for r in second)
    assert contents(wh, names) == stored
    points = [r[1:] for r in stored["localizacao"] if r[0] > Warehouse(spark, sf_small).table("localizacao").agg(F.max("id_localizacao")).first()[0]]
    assert len(set(points)) == len(points)


def test_event_log_load_stores_what_was_planned(spark, sf_small, tmp_path):
    wh, events = copy_of(spark, sf_small, tmp_path / "wh"), Warehouse(spark, sf_small).staged_events()
    planned = {n: rows.count() for n, rows in loads.plan_event_load(events, wh.tables()).new_rows().items()}
    result = {r["table_name"]: r["rows_added"] for r in jobs.load_event_log(spark, wh, events, "load-1").collect()}
    assert result == planned == {n: wh.segment(n, "load-1").count() for n in planned}


def test_refused_files_do_not_hold_up_later_ones(spark, sf_small, tmp_path, monkeypatch):
    wh, events = copy_of(spark, sf_small, tmp_path / "wh"), Warehouse(spark, sf_small).staged_events()
    files = sorted(r["src_file"] for r in events.select("src_file").distinct().collect())
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "audit_new_rows", lambda new, current: [("evento", "domain", 1)])
        with pytest.raises(jobs.AuditFailed):
            jobs.append_new_event_files(spark, wh, events.where(F.col("src_file") == files[0]))
    loaded = lambda **options: {r["src_file"] for r in jobs.append_new_event_files(spark, wh, events, **options).collect()}
    assert loaded() == set(files[1:])
    assert loaded() == set()
    assert loaded(retry_refused=True) == {files[0]}
