"""Redelivered event logs against a line-by-line replay of their deliveries."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridstage.model import EVENT_FILE_COLUMNS, TABLES
from gridstage.plans import corrections
from gridstage.sources.warehouse import Warehouse

SCHEMA = "src_file string, delivered_at timestamp_ntz, src_line long, " + ", ".join(f"{c} string" for c in EVENT_FILE_COLUMNS)


def made_up_deliveries(spark):
    """Invented deliveries of one line each way: kept, corrected, withdrawn, returned, new."""
    day = lambda n: datetime(2026, 1, n)
    row = lambda when, line, idx, agent, link, file="a.csv": (file, day(when), line, idx, None, agent, None, None, None, None, None, link)
    rows = [row(d, 1, "#", "Agente", None) for d in (1, 2, 3)]
    rows += [row(1, 2, "1", "X", "u"), row(2, 2, "1", "X", ""), row(3, 2, "1", "Y", "w")]
    rows += [row(1, 3, "2", "X", "u"), row(2, 3, None, "X", "u"), row(3, 3, "2", "X", "u")]
    rows += [row(1, 4, "3", "X", None), row(2, 4, "3", "X", "v")]
    rows += [row(3, 5, "", "X", None), row(2, 6, "5", "X", None), row(3, 6, "5", "X", None)]
    rows += [row(2, 1, "7", None, "u", "b.csv"), row(2, 2, "7", "Z", "u", "b.csv")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def by_delivery(rows):
    files = {}
    for r in rows:
        files.setdefault(r["src_file"], {}).setdefault(r["delivered_at"], {})[r["src_line"]] = r
    return {file: sorted(deliveries.items()) for file, deliveries in files.items()}


def replayed_differences(rows):
    found = Counter()
    for file, deliveries in by_delivery(rows).items():
        for (before, old), (at, new) in zip(deliveries, deliveries[1:]):
            for line in old.keys() | new.keys():
                if line in old and line in new:
                    columns = tuple(c for c in EVENT_FILE_COLUMNS if old[line][c] != new[line][c])
                    if columns:
                        found[file, at, line, before, "changed", columns] += 1
                else:
                    found[file, at, line, before, "added" if line in new else "removed", ()] += 1
    return found


def replayed_events(rows, terminals):
    """{(file, line): (created_at, terminal, link)} after all deliveries in order."""
    alive = {}
    for file, deliveries in by_delivery(rows).items():
        for at, lines in deliveries:
            data = {n: r for n, r in lines.items() if r["agente"] and r["idx"] is not None and r["idx"] != "#"}
            for key in [k for k in alive if k[0] == file and k[1] not in data]:
                del alive[key]
            for n, r in data.items():
                created = alive[file, n][0] if (file, n) in alive else at
                alive[file, n] = (created, terminals.get(r["agente"]), r["link_oscilo"] or None)
    return alive


def lowest_terminals(wh):
    rows = wh.table("terminal").where("agente is not null").groupBy("agente").agg(F.min("id_terminal").alias("id")).collect()
    return {r["agente"]: r["id"] for r in rows}


def deliveries_of(spark, folder):
    return Warehouse(spark, folder).raw("eventos_entregas")


def copy_of(spark, folder, root):
    wh = Warehouse(spark, str(root))
    wh.copy_from(Warehouse(spark, folder), TABLES)
    return wh


def check_tables(wh, original, lines):
    """Older rows are untouched; each event left has one row, one marker and its link."""
    old = {n: Counter(map(tuple, original.table(n).collect())) for n in ("evento", "evento_og", "evento_cf")}
    new = {n: Counter(map(tuple, wh.table(n).collect())) for n in old}
    assert all(not old[n] - new[n] for n in old)
    added = {n: sorted((new[n] - old[n]).elements(), key=repr) for n in old}
    assert sorted(added["evento"]) == sorted((r["id_evento"], "TIPO1", None, r["id_terminal"]) for r in lines)
    assert sorted((e, link) for _, link, e in added["evento_og"]) == sorted((r["id_evento"], r["link_og"]) for r in lines if r["link_og"])
    assert sorted(e for _, e in added["evento_cf"]) == sorted(r["id_evento"] for r in lines)
    for name in ("evento_og", "evento_cf"):
        ids = [row[0] for row in added[name]]
        assert len(set(ids)) == len(ids) and not set(ids) & {row[0] for row in old[name]}


@pytest.mark.parametrize("source", ["made up", "sf_small", "odd_dir"])
def test_differences_equal_a_replay(spark, request, source):
    lines = made_up_deliveries(spark) if source == "made up" else deliveries_of(spark, request.getfixturevalue(source))
    found = corrections.reconcile_redelivered_files(lines).collect()
    wanted = replayed_differences(lines.collect())
    assert Counter((r["src_file"], r["delivered_at"], r["src_line"], r["previous_at"], r["change"], tuple(r["changed_columns"])) for r in found) == wanted
    assert wanted


def test_events_equal_a_replay(spark, sf_small, tmp_path):
    wh, lines = copy_of(spark, sf_small, tmp_path / "wh"), deliveries_of(spark, sf_small)
    result = corrections.apply_event_corrections(spark, wh, lines).collect()
    wanted = replayed_events(lines.collect(), lowest_terminals(wh))
    assert {(r["src_file"], r["src_line"]): (r["created_at"], r["id_terminal"], r["link_og"]) for r in result} == wanted
    top = Warehouse(spark, sf_small).table("evento").agg(F.max("id_evento")).first()[0]
    assert sorted(r["id_evento"] for r in result) == list(range(top + 1, top + 1 + len(result)))
    check_tables(wh, Warehouse(spark, sf_small), result)
    assert sorted(corrections.apply_event_corrections(spark, wh, lines).collect()) == sorted(result)
    check_tables(wh, Warehouse(spark, sf_small), result)


class Stop(RuntimeError):
    pass


def test_corrected_lines_keep_their_id_and_stopped_runs_are_finished(spark, sf_small, tmp_path):
    wh, lines = copy_of(spark, sf_small, tmp_path / "wh"), made_up_deliveries(spark)
    upto = lambda n: lines.where(F.col("delivered_at") <= F.lit(datetime(2026, 1, n)))
    rows = lambda result: {(r["src_file"], r["src_line"]): r for r in result.collect()}
    first = rows(corrections.apply_event_corrections(spark, wh, upto(1)))

    def stop(name):
        if name == "evento_og":
            raise Stop(name)

    with pytest.raises(Stop):
        corrections.apply_event_corrections(spark, wh, upto(2), stop)
    last = rows(corrections.apply_event_corrections(spark, wh, lines))
    wanted = replayed_events(lines.collect(), lowest_terminals(wh))
    assert {k: (r["created_at"], r["id_terminal"], r["link_og"]) for k, r in last.items()} == wanted
    corrected, returned = ("a.csv", 2), ("a.csv", 3)
    assert last[corrected]["id_evento"] == first[corrected]["id_evento"]
    assert last[returned]["id_evento"] not in {r["id_evento"] for r in first.values()}
    assert ("a.csv", 4) in first and ("a.csv", 4) not in last
    check_tables(wh, Warehouse(spark, sf_small), last.values())
