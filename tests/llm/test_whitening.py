import numpy as np
import pytest

from auditlake.llm.whitening import fit_whitening, refined_eigenvectors, whiten


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, vector array<double>, whitened string, key int").repartition(3)


def rotation(n, seed=1):
    return np.linalg.qr(np.random.RandomState(seed).randn(n, n))[0]


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40),
        np.concatenate([[5.0] * 7, 1 + np.arange(9) * 1e-9, [1e-3] * 4, np.zeros(3)]),
        np.logspace(0, -10, 30),
        np.ones(5),
        np.zeros(4),
    ],
    ids=["spread", "clustered", "graded", "equal", "zero"],
)
def test_eigenvectors_are_right_to_double_precision(values):
    q = rotation(len(values))
    matrix = (q * values) @ q.T * 300
    matrix = (matrix + matrix.T) / 2
    found, x = refined_eigenvectors(matrix)
    rounding = 1e-14 * max(300 * values.max(), 1)
    assert np.allclose(found, np.sort(values * 300)[::-1], rtol=0, atol=rounding)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ x - x * found).max() < rounding


def test_matches_numpy_with_odd_rows(spark):
    draw = np.random.RandomState(2)
    x = np.floor(draw.randn(500, 12) @ rotation(12) * np.arange(1, 13) * 9) + 1_000_000
    odd = [(600, None), (601, []), (602, [None] + [1.0] * 11), (603, [float("nan")] * 12), (604, [float("inf")] * 12), (605, [1.0] * 11)]
    rows = table(spark, [(k % 490, v.tolist()) for k, v in enumerate(x)] + odd)
    fitted = fit_whitening(rows, components=5)
    covariance = np.cov(x.T, bias=True)
    want = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert fitted.rows == 500 and (fitted.sums == x.sum(axis=0)).all()
    assert np.allclose(fitted.variances, want[:5], rtol=1e-12) and np.allclose(fitted.explained, want[:5] / want.sum(), rtol=1e-12)
    assert fitted.identity_error < 1e-12
    got = np.array([r.whitened for r in whiten(rows, fitted).collect()])
    assert got.shape == (500, 5) and np.abs(np.cov(got.T, bias=True) - np.eye(5)).max() < 1e-9


def test_constant_components_are_null(spark):
    fitted = fit_whitening(table(spark, [(1, [1.0, 5.0]), (2, [3.0, 5.0]), (None, [3.0, 5.0])]))
    got = sorted((r.whitened for r in whiten(table(spark, [(None, [1.0, 5.0])]), fitted).collect()), key=str)
    assert got[0][0] == pytest.approx(-(2**0.5)) and got[0][1] is None
    same = fit_whitening(table(spark, [(1, [7.0, 5.0])] * 3))
    assert [r.whitened for r in whiten(table(spark, [(1, [7.0, 5.0])]), same).collect()] == [[None, None]]


def test_empty_table(spark):
    assert fit_whitening(table(spark, [(1, None)])) is None
