"""Dated terminals against a plain replay of the metadata."""

import re
from collections import defaultdict
from datetime import datetime

import pytest

from gridstage.model import TABLES
from gridstage.plans import history
from gridstage.sources.warehouse import Warehouse


def number(text):
    kept = re.sub("[^0-9,.-]", "", text or "").replace(",", ".")
    return float(kept) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", kept) else None


def replayed_versions(rows):
    """{(agente, name): [(valid_from, valid_to, data)]} and the bad lines."""
    dated, bad = defaultdict(dict), set()
    for r in sorted(rows, key=lambda r: (r["src_file"], r["src_line"])):
        digits = re.sub("[^0-9]", "", r["voltlevel"] or "")
        lat, long = number(r["lat"]), number(r["long"])
        if r["idname"] is None or not digits or lat is None or long is None:
            bad.add((r["src_file"], r["src_line"]))
            continue
        dated[r["agente"], r["idname"]][r["valid_from"]] = (int(digits) / 1000, lat, long, r["state"], r["station_name"])
    versions = {}
    for terminal, data in dated.items():
        changes = [(at, d) for i, (at, d) in enumerate(sorted(data.items(), key=lambda x: x[0])) if i == 0 or d != sorted(data.items(), key=lambda x: x[0])[i - 1][1]]
        ends = [at for at, _ in changes[1:]] + [None]
        versions[terminal] = [(at, end, d) for (at, d), end in zip(changes, ends)]
    return versions, bad


@pytest.mark.parametrize("source", ["sf_small", "odd_dir"])
def test_history_equals_a_replay(spark, request, tmp_path, source):
    metadata = Warehouse(spark, request.getfixturevalue(source)).raw("metadados_datados")
    versions, bad = replayed_versions(metadata.collect())
    found = history.build_terminal_history(spark, metadata, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(*t, at, end, *d) for t, vs in versions.items() for at, end, d in vs}
    assert len(found) == sum(map(len, versions.values())) > len(versions)
    kept = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {(r["src_file"], r["src_line"]) for r in kept} == bad and all(r["reason"] for r in kept)


@pytest.mark.parametrize("source", ["sf_small", "odd_dir"])
def test_terminals_are_updated_under_their_ids(spark, request, tmp_path, source):
    folder = request.getfixturevalue(source)
    wh, metadata = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, folder).raw("metadados_datados")
    wh.copy_from(Warehouse(spark, folder), TABLES)
    states = {}
    for r in wh.table("unidade_federativa").collect():
        states[r["acr_unidade_federativa"]] = min(r["id_unidade_federativa"], states.get(r["acr_unidade_federativa"], 10**9))
    before = [tuple(r) for r in wh.table("terminal").collect()]
    result = {(r["agente"], r["nm_terminal"]): (r["outcome"], r["terminals"]) for r in history.update_terminals(spark, wh, metadata, "update-1").collect()}
    points = {r["id_localizacao"]: (r["id_unidade_federativa"], r["latitude"], r["longitude"]) for r in wh.table("localizacao").collect()}
    after = [tuple(r) for r in wh.table("terminal").collect()]
    versions, _ = replayed_versions(metadata.collect())
    assert result.keys() == versions.keys()
    named = lambda rows, t: [r for r in rows if (r[4], r[2]) == t]
    for terminal, ((_, _, (volt, lat, long, state, station)),) in ((t, v[-1:]) for t, v in versions.items()):
        old, new = named(before, terminal), named(after, terminal)
        outcome, ids = result[terminal]
        assert ids == len({r[0] for r in new})
        if state not in states:
            assert outcome == "skipped" and sorted(old, key=repr) == sorted(new, key=repr)
            continue
        assert outcome == ("added" if not old else "unchanged" if sorted(old, key=repr) == sorted(new, key=repr) else "changed")
        assert new and all((r[1], points[r[3]], r[5]) == (volt, (states[state], lat, long), station) for r in new)
    others = lambda rows: sorted((r for r in rows if (r[4], r[2]) not in versions), key=repr)
    assert others(before) == others(after) and {r[0] for r in before} <= {r[0] for r in after}
    again = history.update_terminals(spark, wh, metadata, "update-2").collect()
    assert {r["outcome"] for r in again} <= {"unchanged", "skipped"}
