"""Neighbours and whitening of embeddings against numpy, with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, score string, n int"
ODD = [None, [], [None, 1.0, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0], [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    directions = rng.normal(size=(3000, 12))
    near = directions[:300] + rng.normal(size=(300, 12)) / 20
    # Of different lengths, with groups of equal ones.
    return (np.concatenate([directions, near, directions[:30]]) * rng.lognormal(size=(3330, 1))).astype(np.float32)


def frame(spark, vectors, odd=ODD):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], "x", 0) for i, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def exact_neighbours(vectors, query, k):
    products = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
    return sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-products[i], i))[:k]


def test_nearest_neighbours_are_found(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALL_BLOCK", 1000)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    rows = frame(spark, vectors)
    found = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(vectors[r.query_id].astype(float) @ vectors[r.vec_id].astype(float)))
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, len(vectors), 20)) and all(len(f) == 10 for f in found.values())
    hits = sum(len(set(f) & set(exact_neighbours(vectors, q, 10))) for q, f in found.items())
    assert hits >= 0.95 * 10 * len(found)


def test_few_rows_are_all_found_and_ties_go_to_smaller_keys(spark):
    same = [[1.0, 2.0, 2.0]] * 5 + [[0.0, 0.0, 0.0], [-1.0, 0.0, 0.0]]
    rows = frame(spark, same).unionByName(frame(spark, [], odd=[[0.0, 9.0, 0.0]]).withColumn("vec_id", F.lit(None).cast("long")))
    found = neighbours.nearest_neighbours(rows, rows, k=20).orderBy("query_id", "rank").collect()
    # Neither the zero vector nor the odd ones, nor the row without a key.
    assert [(r.query_id, r.vec_id) for r in found] == [(q, v) for q in (0, 1, 2, 3, 4, 6) for v in (0, 1, 2, 3, 4, 6) if q != v]
    assert {r.score for r in found if 6 not in (r.query_id, r.vec_id)} == {9.0}


def test_repeated_keys_stand_for_one_row(spark):
    rows = frame(spark, [[1.0, 0.0], [2.0, 0.0]], odd=[]).union(frame(spark, [[1.0, 0.0], [1.0, 1.0]], odd=[]))
    found = neighbours.nearest_neighbours(rows, rows, k=3).orderBy("query_id").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 1, 1.0), (1, 0, 1.0)]


def test_footrules_against_their_definition(vectors):
    index = neighbours.PermutationIndex(neighbours.unit(vectors[:100].astype(float)), np.empty(0))
    files = neighbours.InvertedFiles(index, vectors[:50])
    orders = index.orders(vectors[:50])
    for q in (0, 7):
        place = [{p: at for at, p in enumerate(order)} for order in orders.tolist()]
        want = [sum(abs(at - p.get(pivot, 64)) for at, pivot in enumerate(orders[q][:32])) for p in place]
        assert files.footrules(orders[q]).tolist() == want


def test_whitening(spark, vectors):
    rows = whitening.whiten(frame(spark, vectors), components=5).orderBy("vec_id").collect()
    x = np.floor(vectors.astype(np.float64) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    assert [int(r.deviation) for r in rows] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total)) for v in x]
    assert {(r.n, r.identity_error < 1e-9) for r in rows} == {(n, True)}
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - total / n) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([r.whitened for r in rows])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert rows[0].explained == pytest.approx(values[::-1][:5] / values.sum())


def test_covariance_from_squares_is_exact_for_large_components(spark):
    rng = random.Random(2)
    large = [[rng.uniform(-1e9, 1e9), rng.uniform(0, 1), 5.0] for _ in range(50)]
    rows = spark.createDataFrame(list(enumerate(large)), "vec_id long, embedding array<double>")
    found = whitening.whiten(rows).collect()
    # The third dimension never varies, and the second one hardly beside the first.
    assert all(len(r.whitened) == 1 for r in found)
    x = [[int(np.floor(c * 1024)) + 100_000 for c in v] for v in large]
    total = [sum(c) for c in zip(*x)]
    want = {i: sum((50 * c - s) ** 2 for c, s in zip(v, total)) for i, v in enumerate(x)}
    assert {r.vec_id: int(r.deviation) for r in found} == want


def test_without_variance_or_rows(spark):
    same = frame(spark, [[1.0, 2.0, 3.0]] * 4)
    assert {(len(r.whitened), int(r.deviation), r.identity_error) for r in whitening.whiten(same).collect()} == {(0, 0, 0.0)}
    empty = frame(spark, [], odd=[])
    assert whitening.whiten(empty).count() == neighbours.nearest_neighbours(empty, empty).count() == 0
