"""Enforced constraints against a row-by-row replay."""

from collections import Counter

import pytest

from gridstage.model import DOMAINS, FOREIGN_KEYS, REQUIRED, TABLES, UNIQUE
from gridstage.operators.audits import audit_all_constraints
from gridstage.plans.constraints import enforce_constraints
from gridstage.sources.warehouse import Warehouse


def replayed(tables, columns):
    """{(table, id, reason): rows} for tables given as lists of rows."""
    found, left = Counter(), {}
    for name in TABLES:
        at = {c: i for i, c in enumerate(columns[name])}
        parents = [(at[fk.column], {r[0] for r in left[fk.parent]}) for fk in FOREIGN_KEYS if fk.child == name]
        stays, ids = [], set()
        for row in sorted(tables[name], key=repr):
            reason = None
            if any(row[at[c]] is None for c in REQUIRED.get(name, [])):
                reason = "not_null"
            elif name in DOMAINS and row[at[DOMAINS[name][0]]] not in DOMAINS[name][1]:
                reason = "domain"
            elif any(row[i] is not None and row[i] not in known for i, known in parents):
                reason = "foreign_key"
            elif row[0] is None or row[0] in ids:
                reason = "primary_key"
            else:
                ids.add(row[0])
                stays.append(row)
            if reason:
                found[name, row[0], reason] += 1
        if name in UNIQUE:
            pairs, kept = set(), []
            for row in sorted(stays):
                pair = tuple(row[at[c]] for c in UNIQUE[name])
                if None not in pair and pair in pairs:
                    found[name, row[0], "unique"] += 1
                else:
                    pairs.add(pair)
                    kept.append(row)
            stays = kept
        left[name] = stays
    return found


@pytest.mark.parametrize("source", ["sf_small", "odd_dir"])
def test_enforced_constraints_equal_a_replay(spark, request, tmp_path, source):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.copy_from(Warehouse(spark, request.getfixturevalue(source)), TABLES)
    # A repeated state of a higher id, and one without any id.
    extra = wh.table("unidade_federativa").where("id_unidade_federativa < 4")
    wh.write_segment("unidade_federativa", extra.selectExpr("id_unidade_federativa + 500 as id_unidade_federativa", "nm_unidade_federativa", "acr_unidade_federativa", "id_area")
                     .union(extra.selectExpr("null", "'New'", "'N'", "id_area").limit(1)), "more")
    rows = {name: [tuple(r) for r in wh.table(name).collect()] for name in TABLES}
    wanted = replayed(rows, {name: wh.table(name).columns for name in TABLES})
    found = enforce_constraints(spark, wh, "enforce-1").collect()
    assert {(r["table_name"], r["row_id"], r["reason"]): r["rows"] for r in found} == dict(wanted) and wanted
    assert audit_all_constraints(spark, wh.tables()).where("not passed").collect() == []
    for name in TABLES:
        bad = spark.read.parquet(f"{wh.root}/_loads/enforce-1/quarantine/{name}").drop("reason")
        assert Counter(map(tuple, wh.table(name).union(bad).collect())) == Counter(rows[name]), name
    assert enforce_constraints(spark, wh, "enforce-2").collect() == []
