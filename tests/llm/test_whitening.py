"""Whitening against a full eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from voltmap.llm.whitening import main_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def check(found, vectors, count, steps=1024):
    x = np.floor(steps * np.array([v for _, v in vectors], np.float32).astype(float))
    y = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(y.T @ y / len(y))
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    rows = sorted(found.collect(), key=lambda r: (r["vec_id"], r["component"]))
    assert len(rows) == n * count
    for c in range(count):
        mine = [r for r in rows if r["component"] == c + 1]
        expected = y @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        got = np.array([r["whitened"] for r in mine])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-8)
        assert np.isclose(mine[0]["explained"], values[-1 - c] / values.sum(), rtol=1e-10)
    assert {r["n"] for r in rows} == {n} and rows[0]["identity_error"] < 1e-10
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert [int(r["deviation"]) for r in rows[::count]] == exact


@pytest.mark.parametrize("length, scale", [(40, 0.1), (3, 500_000.0)])
def test_equals_eigendecomposition(spark, length, scale):
    rng = np.random.default_rng(1)
    made = rng.standard_normal((700, length)) * scale * np.linspace(1, 2, length) + 3
    vectors = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(made)]
    vectors.append((700, vectors[5][1]))
    odd = [(900, None), (901, []), (902, [None] * length), (903, [float("nan")] * length),
           (904, [1.0] * (length - 1) + [float("inf")]), (905, [1.0] * (length + 2))]
    df = spark.createDataFrame([(*row, "x") for row in vectors + odd], SCHEMA)
    check(whiten(df, components=8), vectors, min(8, length))


def test_constant_and_missing_vectors(spark):
    same = spark.createDataFrame([(None, [1.5, 2.5], "x")] * 3, SCHEMA)
    rows = whiten(same).collect()
    assert [(r["vec_id"], r["n"], int(r["deviation"]), r["whitened"], r["explained"]) for r in rows] == [(None, 3, 0, None, None)] * 6
    assert whiten(same.where("vec_id = 1")).count() == 0


@pytest.mark.parametrize("length", [1, 5, 64, 300])
def test_close_and_repeated_eigenvalues(length):
    values = np.sort(np.append(np.linspace(1, 1.2, length)[1:], 1.2))[::-1]
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((length, length)))[0]
    matrix = turn * values @ turn.T
    found, directions = main_components(lambda v: matrix @ v, length, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12
