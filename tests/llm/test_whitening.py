"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from staylens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def whitened(spark, rows, **options):
    found = whitening.whiten_embeddings(spark.createDataFrame([(k, x, "clash") for k, x in rows], SCHEMA), **options)
    return found.orderBy("vec_id", "component").collect()


def test_components_match_a_dense_solution(spark):
    random = np.random.default_rng(2)
    data = random.standard_normal((300, 12)) @ np.diag(np.linspace(2, 0.5, 12)) + 3
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11), (904, [1.0, 2.0]), (905, [1e300] * 12)]
    found = whitened(spark, [*enumerate(data.tolist()), *odd], k=5)
    x = np.floor(1024 * data).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    variances, vectors = variances[::-1][:5], vectors[:, ::-1][:, :5]
    expected = centred @ vectors / np.sqrt(variances)
    got = np.array([row.whitened for row in found]).reshape(300, 5)
    signs = np.sign((got * expected).sum(axis=0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-9)
    assert [row.deviation for row in found[::5]] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose([row.explained for row in found[:5]], variances / (centred**2).mean(axis=0).sum(), rtol=1e-10)
    assert found[0].identity_error < 1e-9 and found[0].n == 300


@pytest.mark.parametrize(("rows", "components"), [(4, 3), (2, 1)])
def test_equal_variances_are_all_found(spark, rows, components):
    found = whitened(spark, [(k, np.eye(4)[k].tolist()) for k in range(rows)])
    assert [row.component for row in found] == list(range(1, components + 1)) * rows
    assert found[0].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None), (2, [])]) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
