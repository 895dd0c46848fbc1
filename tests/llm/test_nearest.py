"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.llm import nearest


@pytest.mark.parametrize("block", [7, 10_000])
def test_neighbours_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 10 * block)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 6)).astype(np.float32)
    vectors[50:90] = vectors[10]  # ties
    vectors[90:95] *= 1e4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [0.0] * 6), (920, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (930, [float("nan")] * 6),
           (940, [float("inf")] * 6), (950, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    out = nearest.nearest_neighbours(table.where("vec_id % 10 = 0"), table, 5).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 10))
    exact = vectors.astype(float)
    for query, near in found.items():
        distance = np.sqrt(((exact - exact[query])**2).sum(axis=1))
        distance[query] = np.inf
        order = np.lexsort((np.arange(300), distance))[:5]
        assert [n for n, _ in near] == order.tolist()
        np.testing.assert_allclose([s for _, s in near], distance[order], rtol=1e-12)


def test_repeated_ids_are_listed_once(spark):
    rows = [(0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [0.0, 2.0]), (1, [0.0, 9.0]), (2, [0.0, 3.0]), (2, [0.0, 3.0]), (3, [0.0, 4.0]),
            (4, [0.0, 5.0]), (10, [0.0, 1.0]), (10, [0.0, 6.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest.nearest_neighbours(table.where("vec_id % 10 = 0"), table, 4).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in out] == [
        (0, 1, 10, 0.0), (0, 2, 1, 1.0), (0, 3, 2, 2.0), (0, 4, 3, 3.0),
        (10, 1, 0, 0.0), (10, 2, 1, 1.0), (10, 3, 4, 1.0), (10, 4, 2, 2.0)]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [4.0])], "vec_id long, embedding array<double>")
    out = nearest.nearest_neighbours(table.where("vec_id = 0"), table, 10)
    assert [(r.rank, r.vec_id, r.score) for r in out.orderBy("rank").collect()] == [(1, 1, 1.0), (2, 2, 3.0)]
    assert nearest.nearest_neighbours(table.limit(0), table, 10).count() == 0
