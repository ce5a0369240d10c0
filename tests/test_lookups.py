"""Small and large lookup tables, and both ways to take the first rows, give the same rows."""

import pytest
from pyspark.sql import functions as F
from gridstage.plans import staging, synthetic


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("limit", [100, 5])
def test_first_rows_by_either_way(spark, monkeypatch, limit):
    monkeypatch.setattr(synthetic, "TOP_K_LIMIT", limit)
    keys = spark.range(0, 90, 3).select(F.when(F.col("id") != 6, F.col("id")).alias("k")).repartition(5)
    top = synthetic.first_k(keys, "k", 20, "place")
    values = [3 * i for i in range(30) if i != 2][:20]
    assert sorted_rows(top.select("place", "k")) == sorted(((i + 1, v) for i, v in enumerate(values)), key=repr)


def test_top_events_are_those_of_lowest_id(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/evento.parquet")
    ids = sorted(r.id_evento for r in events.where("id_evento is not null").select("id_evento").collect())
    top = staging.top_k_by_key(spark, sf_small, 50)
    assert top.columns == events.columns
    assert sorted(r.id_evento for r in top.collect()) == ids[:50]
