"""Vector codes against plain distances in unbounded integers."""

import math

import numpy as np
import pytest

from gridstage.llm.vector_codes import nearest_entries, product_codes, sequency_transform, vector_codes_of

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def brute_force(vectors, parts, entries, rounds, scale):
    """``vectors``: {vec_id: components}; returns codes and codebooks."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((distance(v, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            near = [[] for _ in books[p]]
            for v in cut.values():
                near[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(vs) for c in zip(*vs)] if vs else e for vs, e in zip(near, books[p])]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("length, parts, entries", [(12, 4, 5), (16, 2, 8), (6, 6, 3)])
def test_equals_brute_force(spark, length, parts, entries):
    draws = np.random.default_rng(length)
    vectors = {int(i): draws.normal(size=length).astype(np.float32).tolist() for i in draws.permutation(60)}
    vectors[70] = vectors[71] = vectors[3]
    rows = [(i, v, i % 3 or None, "") for i, v in vectors.items()]
    odd = [(80, None, 1, ""), (81, [None] * length, 1, ""), (82, [float("nan")] * length, 1, ""), (83, [float("inf")] * length, None, "")]
    codes, books = product_codes(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), parts, entries, rounds=3, scale=64)
    wanted, wanted_books = brute_force(vectors, parts, entries, 3, 64)
    assert {r["vec_id"]: (r["entries"], r["error"]) for r in codes.collect()} == wanted
    assert books.tolist() == wanted_books


def test_transform_orders_by_sign_changes_and_keeps_distances():
    signs = sequency_transform(np.eye(8, dtype=np.int64)).T
    assert [(np.diff(row) != 0).sum() for row in signs] == list(range(8))
    a, b = np.random.default_rng(5).integers(-999, 999, (2, 1, 13))
    assert np.square(sequency_transform(a) - sequency_transform(b)).sum() == 16 * np.square(a - b).sum()


def test_ties_go_to_the_first_entry():
    index, distance = nearest_entries(np.array([[0, 0], [5, 5]]), np.array([[1, 0], [0, 1], [-1, 0], [5, 5], [5, 5]]))
    assert index.tolist() == [0, 3] and distance.tolist() == [1, 0]


def test_vectors_of_other_lengths_and_empty_table(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1, ""), (2, [1.0], 1, ""), (3, [], None, "")]
    codes, books = product_codes(spark.createDataFrame(rows, SCHEMA), parts=2, entries=9, rounds=1, scale=1)
    assert {r["vec_id"]: (r["entries"], r["error"]) for r in codes.collect()} == {1: ([0, 0], 0), 2: ([1, 1], 0), 3: ([2, 1], 0)}
    assert books.shape == (2, 3, 2)
    codes, books = product_codes(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert codes.collect() == [] and books.size == 0


def test_label_errors(spark, odd_dir):
    rows = vector_codes_of(spark, odd_dir).collect()
    labels = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    totals = {}
    for r in rows:
        totals[labels[r["vec_id"]]] = totals.get(labels[r["vec_id"]], 0) + r["error"]
    assert rows and all(r["label_error"] == totals[labels[r["vec_id"]]] for r in rows)
    assert all(len(r["code"]) == 8 for r in rows) and len({r["codebooks_sha256"] for r in rows}) == 1
