"""Whitening against a plain eigen-decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.llm import whitening

SCHEMA = "vec_id long, vector array<long>, whitened string"


def direct(x, count):
    """(values, axes) of the covariance of the rows of ``x``, largest first."""
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:count], axes[:, ::-1][:, :count]


@pytest.mark.parametrize("size, rank, count, block", [(12, 12, 12, 1), (12, 12, 5, 4), (30, 7, 20, 8), (64, 64, 32, 8), (5, 5, 9, 8)])
def test_axes_equal_those_of_the_whole_covariance(size, rank, count, block):
    draw = np.random.default_rng(size + block)
    x = draw.standard_normal((300, rank)) * np.logspace(0, -3, rank) @ draw.standard_normal((rank, size))
    x -= x.mean(axis=0)
    axes, found = whitening.principal_axes(lambda w: ((x @ w).T @ (x @ w), x.T @ (x @ w)), size, count, block)
    values, wanted = direct(x, min(rank, count))
    assert np.allclose(found**2 / 300, values, rtol=1e-9)
    assert np.allclose(np.abs((axes * wanted).sum(axis=0)), 1, atol=1e-9)


def test_whitened_vectors_equal_direct_ones(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-500, 500, (400, 6)) + 1_000_000
    x[:, 4] = 7  # never varies
    x[:, 5] = x[:, 0] + x[:, 1]
    x[10:20] = x[0]
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1, 2, None, 4, 5, 6], ""), (902, [1, 2], ""), (903, [], ""), (904, [1 << 40] * 6, "")]
    vectors = whitening.usable(spark.createDataFrame(rows + odd, SCHEMA).repartition(5))
    model = whitening.Whitening.fit(vectors, components=6)
    found = sorted(model.transform(vectors).collect())
    values, axes = direct(x.astype(float), 4)
    wanted = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.array([r["whitened"] for r in found])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
    assert np.allclose(model.explained, values / x.var(axis=0).sum(), rtol=1e-9)
    assert model.identity_error < 1e-9
    assert [r["deviation"] for r in found] == ((400 * x - x.sum(axis=0))**2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, [3, 4], "")], [(1, [3, 4], ""), (1, [3, 4], ""), (None, [3, 4], "")]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    vectors = whitening.usable(spark.createDataFrame(rows, SCHEMA))
    model = whitening.Whitening.fit(vectors)
    found = model.transform(vectors).collect()
    assert [(r["deviation"], r["whitened"]) for r in found] == [(0, [])] * len(rows)
    assert model.identity_error == 0
