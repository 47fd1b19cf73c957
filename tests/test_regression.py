"""Moment-based linear models against numpy solutions on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from homelens.operators import regression as R


def _data(n=300, seed=11):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3)) * [1.0, 10.0, 0.1] + [0.0, 1e5, 3.0]   # large offset on one column
    y = 1.5 + X @ np.array([2.0, -0.05, 4.0]) + rng.normal(scale=0.5, size=n)
    return X, y


def _frame(spark, X, y, groups=None):
    rows = [tuple(float(v) for v in x) + (float(t),) for x, t in zip(X, y)]
    cols = [f"x{i} double" for i in range(X.shape[1])] + ["y double"]
    if groups is not None:
        rows = [r + (g,) for r, g in zip(rows, groups)]
        cols.append("g int")
    return spark.createDataFrame(rows, ", ".join(cols))


def test_least_squares_matches_lstsq(spark):
    X, y = _data()
    df = _frame(spark, X, y)
    df = df.unionByName(spark.createDataFrame([(None, 1.0, 1.0, 1.0)], df.schema))   # skipped row
    m = R.moments(df, ["x0", "x1", "x2"], "y")[()]
    fit = R.least_squares(m)
    A = np.column_stack([np.ones(len(y)), X])
    coef = np.linalg.lstsq(A, y, rcond=None)[0]
    assert fit.intercept == pytest.approx(coef[0], rel=1e-6)
    assert fit.coefficients == pytest.approx(coef[1:], rel=1e-6)
    sse = float(((y - A @ coef) ** 2).sum())
    assert R.in_sample_sse(m, fit) == pytest.approx(sse, rel=1e-6)


def test_rank_deficient_design_gives_minimum_norm(spark):
    X, y = _data()
    X = np.column_stack([X[:, 0], X[:, 0], X[:, 2]])      # a repeated column
    m = R.moments(_frame(spark, X, y), ["x0", "x1", "x2"], "y")[()]
    fit = R.least_squares(m)
    Xc = X - X.mean(axis=0)
    coef = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]
    assert fit.coefficients == pytest.approx(coef, rel=1e-6)
    assert fit.coefficients[0] == pytest.approx(fit.coefficients[1])


def test_ridge_closed_form(spark):
    X, y = _data()
    m = R.moments(_frame(spark, X, y), ["x0", "x1", "x2"], "y")[()]
    alpha = 0.1
    fit = R.ridge(m, alpha)
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + len(y) * alpha * np.eye(3), Xc.T @ yc)
    assert fit.coefficients == pytest.approx(w, rel=1e-6)


def test_lasso_meets_optimality_conditions(spark):
    X, y = _data()
    m = R.moments(_frame(spark, X, y), ["x0", "x1", "x2"], "y")[()]
    alpha = 0.01
    fit = R.lasso_unit_norm(m, alpha)
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    norms = np.linalg.norm(Xc, axis=0)
    Z = Xc / norms
    w = fit.coefficients * norms
    grad = Z.T @ (yc - Z @ w)
    n = len(y)
    for j in range(3):
        if abs(w[j]) > 1e-9:
            assert grad[j] == pytest.approx(n * alpha * np.sign(w[j]), rel=1e-5)
        else:
            assert abs(grad[j]) <= n * alpha + 1e-6
    big = R.lasso_unit_norm(m, 1.0)
    assert np.allclose(big.coefficients, 0.0) and big.intercept == pytest.approx(y.mean())


def test_grouped_moments_fit_each_group(spark):
    X, y = _data()
    df = _frame(spark, X, y, [i % 2 for i in range(len(y))])
    fits = {k: R.least_squares(m) for k, m in R.moments(df, ["x0", "x2"], "y", by=["g"]).items()}
    for g in (0, 1):
        sel = np.arange(len(y)) % 2 == g
        A = np.column_stack([np.ones(sel.sum()), X[sel][:, [0, 2]]])
        coef = np.linalg.lstsq(A, y[sel], rcond=None)[0]
        assert fits[(g,)].coefficients == pytest.approx(coef[1:], rel=1e-6)


def test_recursive_elimination_drops_weakest_first(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(400, 4))
    y = X @ np.array([5.0, 0.01, 3.0, 1.0]) + rng.normal(scale=0.01, size=400)
    m = R.moments(_frame(spark, X, y), ["x0", "x1", "x2", "x3"], "y")[()]
    ranks, kept = R.recursive_elimination(m, 2)
    assert kept == ["x0", "x2"]
    assert ranks == {"x0": 1, "x2": 1, "x3": 2, "x1": 3}


def test_univariate_f_scores(spark):
    X, y = _data()
    m = R.moments(_frame(spark, X, y), ["x0", "x1", "x2"], "y")[()]
    scores = R.univariate_f_scores(m)
    for i, name in enumerate(["x0", "x1", "x2"]):
        r = np.corrcoef(X[:, i], y)[0, 1]
        assert scores[name][0] == pytest.approx(r * r / (1 - r * r) * (len(y) - 2), rel=1e-6)
