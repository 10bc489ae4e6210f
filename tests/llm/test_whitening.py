"""Whitening against numpy's eigenvectors and exact integer sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from foldwise.llm.whitening import principal_components, whitened


def _random(size, rows, rng):
    values = rng.normal(size=(rows, size)) * np.exp(rng.normal(size=size))
    return np.cov(values.T, bias=True).reshape(size, size)


MATRICES = {
    "one": np.array([[3.0]]),
    "an eigenvalue at the first shift": np.diag([1.0, 2, 3]),
    "equal eigenvalues": np.diag([5.0, 5, 5, 1, 1, 0]),
    "identity": np.eye(5),
    "zero": np.zeros((4, 4)),
    "many sizes": np.diag(10.0 ** -np.arange(20)),
    "random": _random(48, 200, np.random.default_rng(1)),
    "few rows": _random(32, 10, np.random.default_rng(2)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_components_equal_numpy(name):
    matrix = MATRICES[name]
    values, vectors = principal_components(matrix)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() <= 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * scale


def _expected(vectors, most):
    steps = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    distinct = sorted(set(map(tuple, steps.values())))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    rows = np.array(distinct, float) - np.array(distinct, float).mean(axis=0)
    covariance = rows.T @ rows / n
    values, components = (x[..., ::-1][..., :most] for x in np.linalg.eigh(covariance))
    centred = {i: np.array([x - s / n for x, s in zip(v, sums, strict=True)]) for i, v in steps.items()}
    deviation = {i: sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for i, v in steps.items()}
    return n, deviation, values / np.trace(covariance), {i: v @ components / np.sqrt(values) for i, v in centred.items()}


def test_odd_vectors(spark):
    """Made-up vectors: repeated, large, null, not finite, empty, of another length."""
    rng = np.random.default_rng(4)
    good = {(1 << 60) + i: rng.normal(size=6).astype(np.float32).tolist() for i in range(40)}
    good[5] = good[1 << 60]
    good[6] = [1e4, -1e4, 0.0, -0.0, 3.5, -3.5]
    bad = [None, [], [1.0] * 5, [*[1.0] * 5, None], [*[1.0] * 5, math.nan], [*[1.0] * 5, -math.inf]]
    rows = [(i, v, 1, "clash") for i, v in good.items()] + [(100 + i, v, 1, None) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, steps string")
    found = {r.vec_id: r for r in whitened(spark, table, most=3).collect()}
    n, deviation, explained, want = _expected(good, 3)
    assert found.keys() == good.keys()
    assert {i: int(r.deviation) for i, r in found.items()} == deviation
    assert all(r.n == n and r.identity_error < 1e-6 for r in found.values())
    got = np.array([found[i].whitened for i in good])
    wanted = np.array([want[i] for i in good])
    signs = np.sign((got * wanted).sum(axis=0))
    np.testing.assert_allclose(got * signs, wanted, atol=1e-6)
    np.testing.assert_allclose(found[5].explained, explained, rtol=1e-6)


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    flat = whitened(spark, spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert [abs(r.whitened[0]) for r in flat] == [1.0] * 3 and all(r.whitened[1] is None for r in flat)
    same = whitened(spark, spark.createDataFrame([(1, [1.0]), (2, [1.0])], schema)).collect()
    assert [(r.whitened, r.explained, r.n) for r in same] == [([None], [None], 1)] * 2
    assert whitened(spark, spark.createDataFrame([], schema)).collect() == []


def test_stored_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    found = {r.vec_id: r for r in whitened(spark, table).collect()}
    n, deviation, explained, want = _expected({r.vec_id: r.embedding for r in table.collect()}, 4)
    assert {i: int(r.deviation) for i, r in found.items()} == deviation and all(r.n == n for r in found.values())
    got, wanted = (np.array([x[i] for i in want]) for x in ({i: r.whitened for i, r in found.items()}, want))
    np.testing.assert_allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    np.testing.assert_allclose(next(iter(found.values())).explained, explained, rtol=1e-9)
