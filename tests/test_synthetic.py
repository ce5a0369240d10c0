"""Synthetic generation: values follow the seed rules and repeat exactly."""

import hashlib

import pytest

from gridstage.model import WAREHOUSE_SCHEMAS
from gridstage.plans import synthetic


def u(seed, column, rid):
    return int(hashlib.md5(f"{seed}:{column}:{rid}".encode()).hexdigest()[:8], 16) / 2**32


def half_even(x):
    return round(x)  # Python rounds half to even


def empty(spark, name):
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])


def test_events_alternate_and_validate_two_back(spark):
    terminal = spark.createDataFrame([(7, 230.0, "Terminal SP 1", None, None, None),
                                      (9, 230.0, "Terminal BA 1", None, None, None)], WAREHOUSE_SCHEMAS["terminal"])
    rows = sorted(synthetic.gen_events(spark, terminal, 5).collect())
    assert [tuple(r) for r in rows] == [(1, "TIPO2", None, 9), (2, "TIPO1", None, 7), (3, "TIPO2", 1, 9),
                                        (4, "TIPO1", 2, 7), (5, "TIPO2", 3, 9)]
    none = synthetic.gen_events(spark, empty(spark, "terminal"), 4).collect()
    assert all(r.id_terminal is None for r in none)


def test_repeated_terminal_name_fails(spark):
    terminal = spark.createDataFrame([(1, 1.0, "Terminal SP 1", None, None, None),
                                      (2, 1.0, "Terminal SP 1", None, None, None)], WAREHOUSE_SCHEMAS["terminal"])
    with pytest.raises(synthetic.DuplicateTerminalName):
        synthetic.gen_events(spark, terminal, 3)


def test_captures_are_hashed_draws_rounded_half_even(spark):
    events = synthetic.gen_events(spark, empty(spark, "terminal"), 60)
    rows = synthetic.gen_event_captures(events, 50, seed=7).collect()
    assert sorted(r.id_evento_sp for r in rows) == list(range(1, 51))
    for r in rows:
        k = r.id_evento_sp
        assert r.soc_inicial == half_even(50 * u(7, "soc_inicial", k))
        assert r.soc_final == half_even(100 * u(7, "soc_final", k))
        assert r.taxa == half_even(1 + 2 * u(7, "taxa", k))
        assert r.total_frames_faltantes == half_even(5 * u(7, "total_frames_faltantes", k))
        assert 1 <= r.taxa <= 3 and 0 <= r.total_frames_faltantes <= 5


def test_round_robin_states(spark):
    area = spark.createDataFrame([(10, "a", "a"), (20, "b", "b"), (30, "c", "c")], WAREHOUSE_SCHEMAS["area"])
    rows = sorted(synthetic.gen_states(spark, area, empty(spark, "unidade_federativa"), 5).collect())
    assert [r.id_area for r in rows] == [20, 30, None, None, 10]
    assert rows[0].nm_unidade_federativa == "Estado 1" and rows[0].acr_unidade_federativa == "E1"


def test_second_seed_fails_on_state_key(spark):
    states = spark.createDataFrame([(1, "Estado 3", "E3", None)], WAREHOUSE_SCHEMAS["unidade_federativa"])
    with pytest.raises(synthetic.DuplicateState):
        synthetic.gen_states(spark, empty(spark, "area"), states, 5)


def test_locations_and_terminals_attach_to_lowest_ids(spark):
    states = spark.createDataFrame([(1, "x", "x", None), (2, "y", "y", None)], WAREHOUSE_SCHEMAS["unidade_federativa"])
    states = states.unionByName(synthetic.gen_states(spark, empty(spark, "area"), states, 3))
    locs = synthetic.gen_locations(states, empty(spark, "localizacao"), 3, seed=1).collect()
    assert sorted(r.id_unidade_federativa for r in locs) == [1, 2, 3]
    for r in locs:
        assert -30 <= r.latitude < -10 and -60 <= r.longitude < -40
        assert r.latitude == pytest.approx(-30 + 20 * u(1, "latitude", r.id_localizacao))
    locations = spark.createDataFrame([tuple(r) for r in locs], WAREHOUSE_SCHEMAS["localizacao"])
    terms = synthetic.gen_terminals(locations, empty(spark, "terminal"), 2, seed=1).collect()
    for r in terms:
        assert r.nm_terminal == f"Terminal {r.id_localizacao}"
        assert r.tensao_base == half_even(100 + 300 * u(1, "tensao_base", r.id_terminal))
        assert 100 <= r.tensao_base <= 400 and r.agente is None


def test_same_seed_same_values_under_other_partitioning(spark):
    events = synthetic.gen_events(spark, empty(spark, "terminal"), 200)
    a = sorted(synthetic.gen_event_captures(events, 150, seed=3).collect())
    b = sorted(synthetic.gen_event_captures(events.repartition(7), 150, seed=3).collect())
    assert a == b


def test_links_reuse_event_ids(spark):
    events = synthetic.gen_events(spark, empty(spark, "terminal"), 4)
    rows = sorted(synthetic.gen_event_links(events, 3).collect())
    assert [tuple(r) for r in rows] == [(i, f"http://servidor/og/evento{i}.mp4", i) for i in (1, 2, 3)]
