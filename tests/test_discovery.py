"""Discovered references, keys, names and points against trying everything."""

import math
from collections import Counter
from itertools import combinations

import pytest

from gridstage.plans import discovery
from gridstage.sources.warehouse import Warehouse


@pytest.mark.parametrize("max_missing", [0.0, 0.3])
def test_references_equal_comparing_all_columns(spark, odd_dir, max_missing):
    wh = Warehouse(spark, odd_dir)
    tables = {n: wh.table(n) for n in ("area", "unidade_federativa", "localizacao", "terminal")}
    columns = {(t, c): (kind, [r[0] for r in rows.select(c).collect() if r[0] is not None]) for t, rows in tables.items() for c, kind in rows.dtypes}
    wanted = set()
    for child, (kind, values) in columns.items():
        for parent, (other, held) in columns.items():
            missing = sum(v not in set(held) for v in values) if child != parent and kind == other else None
            if values and missing is not None and missing <= max_missing * len(values):
                wanted.add((*child, *parent, len(values), missing, len(set(values) & set(held)), len(set(held))))
    assert {tuple(r) for r in discovery.discover_references(tables, max_missing).collect()} == wanted and wanted


def all_smallest_keys(rows, columns):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if not any(set(k) <= set(chosen) for k in keys) and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                keys.append(chosen)
    return {frozenset(columns[i] for i in k) for k in keys} if rows else set()


def test_keys_equal_trying_every_set(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    found = {}
    for r in discovery.discover_unique_keys_of(spark, odd_dir).collect():
        found.setdefault(r["table_name"], {})[frozenset(r["key_columns"].split(","))] = r["has_null"]
    for name in ("area", "unidade_federativa", "localizacao", "terminal", "evento", "evento_og", "metadados_raw"):
        rows = wh.staged_metadata().drop("src_file", "src_line") if name == "metadados_raw" else wh.table(name)
        values = [tuple(r) for r in rows.collect()]
        keys = all_smallest_keys(values, rows.columns)
        assert set(found[name]) == keys, name
        for key in keys:
            places = [rows.columns.index(c) for c in key]
            assert found[name][key] == any(v[i] is None for v in values for i in places)


def test_keys_of_small_tables(spark):
    rows = [(1, "a", None, 1), (1, "b", None, 2), (2, "a", None, 2), (2, "b", "x", 1)]
    table = spark.createDataFrame(rows, "a int, b string, c string, d int")
    assert discovery.smallest_keys(table) == {frozenset("ab"), frozenset("ad"), frozenset("bd")}
    assert discovery.smallest_keys(table.limit(0)) == set()


def test_keys_do_not_depend_on_the_rows_compared_first(spark, monkeypatch):
    # Only the last two rows agree in a and b.
    rows = [(i, i % 7, i // 7) for i in range(60)] + [(100, 1, 50), (100, 1, 51)]
    monkeypatch.setattr(discovery, "FIRST_ROWS", 20)
    monkeypatch.setattr(discovery, "WITNESSES", 1)
    found = discovery.discover_unique_keys(spark, {"t": spark.createDataFrame(rows * 2, "a int, b int, c int")})
    assert {r["key_columns"] for r in found.collect()} == {",".join(sorted(k)) for k in all_smallest_keys(rows, "abc")}


def test_references_gather_no_lists_of_columns(spark, odd_dir):
    found = discovery.discover_references({"terminal": Warehouse(spark, odd_dir).table("terminal")})
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_similar_names_equal_comparing_all(spark, odd_dir, most):
    wh = Warehouse(spark, odd_dir)
    owners = {r["agente"] for r in wh.table("terminal").collect() if r["agente"]}
    counts = Counter(r["agente"] for r in wh.staged_events().collect() if r["agente"] and r["idx"] not in (None, "#"))
    wanted = set()
    for agent in counts.keys() - owners:
        near = {(agent, o, edits(agent.strip().lower(), o.strip().lower()), counts[agent]) for o in owners}
        wanted |= {n for n in near if n[2] <= most} or {(agent, None, None, counts[agent])}
    found = [tuple(r) for r in discovery.similar_agent_names(wh.staged_events(), wh.table("terminal"), most).collect()]
    assert set(found) == wanted and len(found) == len(wanted) and wanted


def kilometres(a, b):
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("limit", [5.0, 400.0, 30_000.0])
def test_near_points_equal_comparing_all(spark, odd_dir, limit):
    rows = [tuple(r)[:3] for r in Warehouse(spark, odd_dir).table("localizacao").limit(150).collect()]
    # Made-up points at the poles, on both sides of the 180th meridian, and without a place.
    rows += [(10**6 + i, *p) for i, p in enumerate([
        (90.0, 0.0), (90.0, 77.0), (89.99, -120.0), (-90.0, 5.0), (10.0, 180.0), (10.0, -180.0), (10.01, -179.99), (0.0, 0.0), (0.0, 0.01),
        (None, 1.0), (float("nan"), 1.0), (91.0, 1.0), (1.0, float("inf")), (1.0, -181.0)])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id_localizacao long, latitude double, longitude double, id_unidade_federativa long")
    valid = sorted(r for r in rows if None not in r and abs(r[1]) <= 90 and abs(r[2]) <= 180)
    wanted = {(a[0], b[0]): kilometres(a[1:], b[1:]) for a, b in combinations(valid, 2)}
    wanted = {pair: km for pair, km in wanted.items() if km < limit}
    found = discovery.nearby_points(table, limit).collect()
    assert {(r["id_a"], r["id_b"]): pytest.approx(r["distance_km"], abs=1e-6) for r in found} == wanted and len(found) == len(wanted)
