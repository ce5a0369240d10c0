"""Dense ordered keys from a range-partitioned sort, checked against ranks computed in Python."""

import pytest
from pyspark.sql import functions as F

from gridstage.operators.keys import assign_dense_ids

@pytest.fixture(scope="module")
def rows(spark):
    # Repeated values, NULLs and identical rows, spread over several partitions.
    base = spark.range(0, 3000).select(
        "id",
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 400).alias("v"))
    copies = base.where(F.col("id") % 9 == 0)
    return base.unionByName(copies).repartition(7)


def expected_ranks(data, start):
    ordered = sorted(data, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    return [(r[0], r[1], start + i + 1) for i, r in enumerate(ordered)]


def test_ids_follow_a_total_order(spark, rows):
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    keyed = assign_dense_ids(rows, order, "k", 100)
    got = sorted((r.id, r.v, r.k) for r in keyed.collect())
    data = [(r.id, r.v) for r in rows.collect()]
    assert got == sorted(expected_ranks(data, 100))


def test_ties_still_get_dense_ids_in_order(spark, rows):
    keyed = assign_dense_ids(rows, [F.col("v").asc_nulls_last()], "k")
    got = sorted(((r.v is None, r.v or 0), r.k) for r in keyed.collect())
    assert sorted(k for _, k in got) == list(range(1, rows.count() + 1))
    # Ids grow with the order: every value's ids come after the ids of smaller values.
    ks = [k for _, k in got]
    by_value = {}
    for v, k in got:
        by_value.setdefault(v, []).append(k)
    bounds = [(min(ks_), max(ks_)) for _, ks_ in sorted(by_value.items())]
    assert all(hi < lo for (_, hi), (lo, _) in zip(bounds, bounds[1:]))
    assert len(ks) == rows.count()



def test_ids_do_not_depend_on_the_input_split(spark, rows):
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    a = {(r.id, r.v, r.k) for r in assign_dense_ids(rows.repartition(3), order, "k").collect()}
    b = {(r.id, r.v, r.k) for r in assign_dense_ids(rows.repartition(11), order, "k").collect()}
    assert a == b
