"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tavola.llm.whitening import leading_eigenpairs, minres, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_minres_solves_indefinite_systems():
    pick = np.random.default_rng(1)
    matrix = pick.standard_normal((12, 12))
    matrix = matrix + matrix.T
    right = pick.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda v: matrix @ v, right, 12), right, atol=1e-6)


@pytest.mark.parametrize("size", [5, 40, 300])
def test_eigenpairs_match_a_dense_solver(size):
    pick = np.random.default_rng(size)
    turn = np.linalg.qr(pick.standard_normal((size, size)))[0]
    values = np.sort(pick.gamma(1.0, 10.0, size))[::-1]
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenpairs(lambda v: matrix @ v, size, 16)
    assert np.allclose(found, values[:16], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(turn[:, :16] * vectors, axis=0)), 1, atol=1e-12)


def test_whitened_vectors_match_a_dense_solver(spark):
    pick = np.random.default_rng(5)
    vectors = (pick.standard_normal((400, 24)) * np.linspace(0.2, 2, 24)).astype(np.float32).tolist()
    odd = [(900, None, ""), (901, [None] * 24, ""), (902, [math.nan] * 24, ""), (903, [math.inf] * 24, ""), (904, [1.0, 2.0], ""), (905, [], "")]
    rows = [(n, v, "clash") for n, v in enumerate(vectors)]
    got = whitened_embeddings(spark.createDataFrame([*rows, *rows[:50], (500, vectors[0], ""), *odd], SCHEMA)).toPandas()
    x = np.floor(64 * np.array(vectors, np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    mean = (fit - 1_000_000).mean(axis=0) + 1_000_000
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    expected = (x - mean) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert len(got) == 451 * 16 and (got.n == len(fit)).all() and got.identity_error.max() < 1e-9
    found = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[:399].to_numpy()
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-7)
    assert np.allclose(got.explained[:16], values[::-1][:16] / values.sum())
    exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0), strict=True)) for row in x]
    assert got.drop_duplicates("vec_id").sort_values("vec_id").deviation[:400].tolist() == exact


def test_vectors_without_variance_have_no_components(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")], SCHEMA)).count() == 0
    got = whitened_embeddings(spark.createDataFrame([(1, [0.5, 1.0], ""), (2, [0.5, 3.0], "")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in got) == [(1, 1, 1.0), (2, 1, 1.0)]
