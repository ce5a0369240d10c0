"""Validation chains against a direct walk of each chain on small invented tables."""

import random

from hypothesis import given, settings, strategies as st

from gridstage.model import WAREHOUSE_SCHEMAS
from gridstage.plans.chains import resolve_validation_chains


def walk(rows):
    ids = {r[0] for r in rows if r[0] is not None}
    nxt = {}
    for x, v in rows:
        if x is None:
            continue
        if v is not None and (x not in nxt or nxt[x] is None or v < nxt[x]):
            nxt[x] = v
        nxt.setdefault(x, None)
    out = {}
    for x0 in ids:
        path, seen, x = [x0], {x0}, x0
        while True:
            v = nxt[x]
            k = len(path) - 1
            if v is None:
                out[x0] = (x, k, "root")
                break
            if v not in ids:
                out[x0] = (x, k, "dangling")
                break
            if v in seen:
                out[x0] = (None, k, "cycle")
                break
            path.append(v)
            seen.add(v)
            x = v
    return out


def run(spark, rows):
    df = spark.createDataFrame(
        [(x, "TIPO1", v, None) for x, v in rows], WAREHOUSE_SCHEMAS["evento"])
    got = resolve_validation_chains(spark, df).collect()
    return {r["id_evento"]: (r["root_id"], r["depth"], r["status"]) for r in got}


def test_hand_written_chains(spark):
    rows = [
        (1, None), (2, 1), (3, 2), (4, 3),        # a chain of depth 3 to root 1
        (5, 99),                                   # dangling
        (6, 6),                                    # self reference
        (7, 8), (8, 9), (9, 7),                    # a three-event cycle
        (10, 7),                                   # a tail into the cycle
        (11, 12), (11, 3), (12, None),             # repeated id: smallest target wins
        (None, 4),                                 # no id: ignored
        (4, 3),                                    # exact copy
    ]
    assert run(spark, rows) == walk(rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 35))),
                min_size=1, max_size=60))
def test_random_graphs(spark, rows):
    assert run(spark, rows) == walk(rows)


def test_long_chain(spark):
    rows = [(i, i - 1 if i > 1 else None) for i in range(1, 300)]
    random.Random(1).shuffle(rows)
    got = run(spark, rows)
    assert got[299] == (1, 298, "root")
    assert got == walk(rows)


def test_tail_longer_than_every_finite_chain(spark):
    """1 -> 2 -> ... -> 7 -> 5: no chain ends, and the walk to the cycle takes four steps."""
    rows = [(i, i + 1) for i in range(1, 7)] + [(7, 5)]
    evento = spark.createDataFrame(rows, "id_evento long, id_evento_validado long")
    depth = {r["id_evento"]: r["depth"] for r in resolve_validation_chains(spark, evento).collect()}
    assert depth == {1: 6, 2: 5, 3: 4, 4: 3, 5: 2, 6: 2, 7: 2}
