import math

import numpy as np
import pytest

from ledgerlake.llm.whitening import leading_components, whitened

SCHEMA = "vec_id long, embedding array<float>, n long, vector string"


def table(spark, vectors):
    """An embeddings table with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("width, most", [(1, 1), (2, 5), (40, 32), (64, 32), (90, 10)])
def test_components_equal_a_dense_eigensolver(width, most):
    draw = np.random.default_rng(width)
    rows = draw.standard_normal((300, width)) * np.geomspace(1, 50, width)
    matrix = np.cov(rows.T, bias=True).reshape(width, width)
    values, vectors = leading_components(matrix, most)
    want, basis = np.linalg.eigh(matrix)
    most = min(most, width)
    np.testing.assert_allclose(values, want[::-1][:most], rtol=1e-11)
    assert (np.abs((vectors * basis[:, ::-1][:, :most]).sum(axis=0)) > 1 - 1e-9).all()


def test_components_of_equal_and_zero_eigenvalues():
    values, vectors = leading_components(np.diag([3.0, 3, 3, 0, 0, 1]), 2)
    assert np.allclose(values, [3, 3]) and np.allclose(vectors.T @ vectors, np.eye(2))
    values, _ = leading_components(np.diag([3.0, 3, 3, 0, 0, 1]), 6)
    assert np.allclose(values, [3, 3, 3, 1])
    assert leading_components(np.zeros((4, 4)), 3)[1].shape == (4, 0)


def test_whitened_equals_numpy(spark):
    draw = np.random.default_rng(4)
    good = (draw.standard_normal((200, 12)) @ draw.standard_normal((12, 12))).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] * 12, [-math.inf] * 12, [1.0, 2.0]]
    got = {r["vec_id"]: r for r in whitened(table(spark, [*good.tolist(), *odd]), 5).collect()}
    assert sorted(got) == list(range(200))
    x = np.floor(64 * good.astype(float)).astype(int) + 1000000
    n, total = 200, x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - total / n) @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    have = np.array([got[i]["whitened"] for i in range(n)])
    np.testing.assert_allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-8)
    for i, row in got.items():
        assert row["n"] == n and int(row["deviation"]) == sum(int(v) ** 2 for v in n * x[i] - total)
        assert np.allclose(row["explained"], values[::-1][:5] / values.sum()) and row["identity_error"] < 1e-9


def test_no_vectors_and_equal_vectors(spark):
    assert whitened(table(spark, [None, []])).count() == 0
    same = whitened(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"]) for r in same] == [(3, 0, [])] * 3


def test_exact_deviations_of_large_entries(spark):
    rows = whitened(table(spark, [[2.0**36, 0.0], [-(2.0**36), 0.5]])).collect()
    assert [int(r["deviation"]) for r in rows] == [(2 * 2**42) ** 2 + 32**2] * 2
