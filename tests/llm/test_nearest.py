"""Nearest neighbours against comparing all vectors. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawnstorm.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows: list[tuple], asked: set[int], k: int) -> dict[int, list[tuple]]:
    good = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in asked & good.keys():
        others = [(float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        out[q] = [(i, s) for s, i in sorted(others)[:k]]
    return {q: found for q, found in out.items() if found}


def searched(spark, rows: list[tuple], every: int, k: int = 10) -> dict[int, list[tuple]]:
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = {}
    for r in nearest.nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def made(n: int, width: int = 40) -> list[tuple]:
    rng = np.random.default_rng(n)
    groups = rng.normal(size=(12, width))
    return [(i, [float(x) for x in (groups[i % 12] + rng.normal(size=width) * 0.6).astype(np.float32)], "no score") for i in range(n)]


def test_neighbours_of_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART", 64)
    monkeypatch.setattr(nearest, "BATCH", 10)
    rows = made(3000)
    rows += [(10_000 + i, rows[50][1], None) for i in range(900)]
    true, found = expected(rows, set(range(0, 20_000, 25)), 10), searched(spark, rows, 25)
    assert found.keys() == true.keys() and all(len(f) == 10 for f in found.values())
    same = sum(len(set(found[q]) & set(true[q])) for q in true)
    assert same / sum(map(len, true.values())) >= 0.95
    # Copies of a query's own vector are ordered by ID.
    assert found[50] == [(10_000 + i, 0.0) for i in range(10)] == true[50]


@pytest.mark.parametrize("n", [0, 1, 2, 9, 30])
def test_few_and_odd_vectors(spark, n):
    rows = made(n, 5) + [(100, None, None), (102, [0.0] * 5, None), (104, [1.0, float("nan"), 0.0, 0.0, 0.0], None), (106, [1.0, None, 0.0, 0.0, 0.0], None)]
    rows += [(108, [float("inf")] * 5, None), (110, [1.0, 2.0], None), (112, [1.0, 2.5], None), (114, [], None)]
    rows += rows[:1] + rows[n // 2 : n // 2 + 1]
    assert searched(spark, rows, 2) == expected(rows, set(range(0, 200, 2)), 10)


def test_abandoning_by_partial_distances_keeps_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20, 96))[rng.integers(20, size=2000)] + rng.normal(size=(2000, 96)) * 0.5
    queries = x[:50] + rng.normal(size=(50, 96)) * 0.3
    query, row = nearest.likely_near(x, queries, 11, nearest._rotation(96))
    assert len(query) < 0.5 * 50 * 2000
    kept = set(zip(query.tolist(), row.tolist()))
    best = np.argsort(((queries[:, None] - x) ** 2).sum(axis=2), axis=1)[:, :11]
    assert np.mean([(q, r) in kept for q in range(50) for r in best[q]]) > 0.97
