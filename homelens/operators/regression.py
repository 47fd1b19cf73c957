"""Linear models fitted from distributed moment aggregates.

A fit needs the features' cross products, never the rows: one aggregate (per group, if any)
gives the means, a second the centred cross products (or one gives raw cross products for a
design without intercept). The solves then work on a features-by-features matrix:

* least squares, the minimum-norm solution when the design is rank deficient;
* ridge (squared penalty, unpenalised intercept);
* lasso on unit-norm centred columns (coordinate descent on the Gram matrix);
* recursive feature elimination and univariate F scores reuse the same moments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.functions.distributions import f_survival

RANK_TOLERANCE = 1e-10


@dataclass
class Moments:
    """Sufficient statistics of a least-squares fit of ``target`` on ``names``."""
    names: list[str]
    n: int
    x_mean: np.ndarray
    y_mean: float
    sxx: np.ndarray      # centred (or raw, if not centred) cross products X'X
    sxy: np.ndarray      # X'y
    syy: float           # y'y
    centred: bool = True

    def subset(self, names: Sequence[str]) -> "Moments":
        idx = [self.names.index(n) for n in names]
        return Moments(list(names), self.n, self.x_mean[idx], self.y_mean,
                       self.sxx[np.ix_(idx, idx)], self.sxy[idx], self.syy, self.centred)


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def moments(df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = (),
            centred: bool = True) -> dict[tuple, Moments]:
    """Moments per ``by`` key (``()`` when ungrouped); rows with a missing value are skipped."""
    by = list(by)
    feats = list(features)
    rows = df.select(*by, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(feats)],
                     F.col(target).cast("double").alias("y")).dropna()
    p = len(feats)
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    first = grouped.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"),
                        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]).collect()
    out: dict[tuple, Moments] = {}
    if not centred:
        aggs = ([F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in _pairs(p)]
                + [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"sy{i}") for i in range(p)]
                + [F.sum(F.col("y") * F.col("y")).alias("syy")])
        second = {tuple(r[b] for b in by): r for r in grouped.agg(*aggs).collect()}
    else:
        spark = df.sparkSession
        if by:
            types = dict(rows.dtypes)
            schema = ", ".join([f"`{b}` {types[b]}" for b in by] + ["__my double"]
                               + [f"__m{i} double" for i in range(p)])
            # One row per group: bounded by the number of groups.
            means = spark.createDataFrame([(*[r[b] for b in by], r["my"], *[r[f"m{i}"] for i in range(p)])
                                           for r in first], schema)
            centred_rows = rows.join(F.broadcast(means), on=by, how="inner")
            mx = [F.col(f"__m{i}") for i in range(p)]
            my = F.col("__my")
        else:
            r0 = first[0]
            centred_rows = rows
            mx = [F.lit(r0[f"m{i}"] if r0[f"m{i}"] is not None else 0.0) for i in range(p)]
            my = F.lit(r0["my"] if r0["my"] is not None else 0.0)
        dx = [F.col(f"x{i}") - mx[i] for i in range(p)]
        dy = F.col("y") - my
        aggs = ([F.sum(dx[i] * dx[j]).alias(f"s{i}_{j}") for i, j in _pairs(p)]
                + [F.sum(dx[i] * dy).alias(f"sy{i}") for i in range(p)]
                + [F.sum(dy * dy).alias("syy")])
        g2 = centred_rows.groupBy(*by) if by else centred_rows.groupBy()
        second = {tuple(r[b] for b in by): r for r in g2.agg(*aggs).collect()}
    for r in first:
        key = tuple(r[b] for b in by)
        if r["n"] == 0:
            continue
        s = second[key]
        sxx = np.zeros((p, p))
        for i, j in _pairs(p):
            sxx[i, j] = sxx[j, i] = s[f"s{i}_{j}"] or 0.0
        sxy = np.array([s[f"sy{i}"] or 0.0 for i in range(p)])
        out[key] = Moments(feats, int(r["n"]), np.array([r[f"m{i}"] for i in range(p)], dtype=float),
                           float(r["my"]), sxx, sxy, float(s["syy"] or 0.0), centred)
    return out


def cross_products(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> dict[tuple, np.ndarray]:
    """X'X per ``by`` key (``()`` when ungrouped), where X is a column of ones and then ``columns``.

    One pass: every task multiplies its own rows, and Spark adds up the products. The groups must be
    few, as each one's matrix reaches the driver. Rows with a missing value are skipped. Columns
    should lie in a range near zero, since the products are taken about zero.
    """
    by, names = list(by), [f"x{i}" for i in range(len(columns))]
    rows = df.select(*by, *(F.col(c).cast("double").alias(n) for c, n in zip(columns, names))).dropna()
    size = len(names) + 1

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby(by) if by else [((), batch)]:
                x = np.column_stack([np.ones(len(part)), part[names].to_numpy(dtype=float)])
                totals[key] = totals.get(key, 0.0) + x.T @ x
        for key, total in totals.items():
            yield pd.DataFrame({**dict(zip(by, ([k] * size * size for k in key))), "place": np.arange(size * size), "total": total.ravel()})

    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in by), "place int, total double"])
    out: dict[tuple, np.ndarray] = {}
    for r in rows.mapInPandas(multiply, schema).groupBy(*by, "place").agg(F.sum("total").alias("total")).collect():
        out.setdefault(tuple(r[c] for c in by), np.zeros(size * size))[r["place"]] = r["total"]
    return {key: total.reshape(size, size) for key, total in out.items()}


def moments_of(products: np.ndarray, names: Sequence[str]) -> Moments:
    """Centred moments from the cross products of ones, the features ``names`` and the target."""
    n, mean = products[0, 0], products[0, 1:] / products[0, 0]
    centred = products[1:, 1:] - n * np.outer(mean, mean)
    return Moments(list(names), int(n), mean[:-1], float(mean[-1]), centred[:-1, :-1], centred[:-1, -1], float(centred[-1, -1]))


def rmse_of(products: np.ndarray, names: Sequence[str], fit: LinearFit) -> float:
    """Root mean squared error of ``fit`` on the rows whose cross products are given.

    ``names`` are the features in the products, of which the fit may use some.
    """
    weights = dict(zip(fit.names, fit.coefficients))
    residual = np.array([-fit.intercept, *(-weights.get(n, 0.0) for n in names), 1.0])
    return float(np.sqrt(max(residual @ products @ residual, 0.0) / products[0, 0]))


def determined(m: Moments) -> bool:
    """Whether the rows determine every coefficient of a fit with intercept."""
    spread = np.sqrt(np.clip(np.diag(m.sxx), 0.0, None))
    if m.n <= len(m.names) or (spread <= 0).any():
        return False
    return bool(np.linalg.eigvalsh(m.sxx / np.outer(spread, spread)).min() > RANK_TOLERANCE)


def min_norm_solve(gram: np.ndarray, rhs: np.ndarray, tol: float = RANK_TOLERANCE) -> np.ndarray:
    """Minimum-norm ``w`` minimising ``||y - Xw||`` given ``X'X`` and ``X'y``.

    The rank is judged on the unit-diagonal (correlation-scaled) matrix, so a column's units
    never make it look redundant; the solution is then projected off the true null space, which
    makes it the minimum-norm one in the original units.
    """
    p = len(rhs)
    if p == 0:
        return np.zeros(0)
    d = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    live = d > 0
    w = np.zeros(p)
    if not live.any():
        return w
    g = gram[np.ix_(live, live)] / np.outer(d[live], d[live])
    b = rhs[live] / d[live]
    vals, vecs = np.linalg.eigh(g)
    keep = vals > tol * max(vals.max(), 0.0)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    w_std = vecs @ (inv * (vecs.T @ b))
    w_live = w_std / d[live]
    null = vecs[:, ~keep]
    if null.shape[1]:
        basis = null / d[live][:, None]
        q, _ = np.linalg.qr(basis)
        w_live = w_live - q @ (q.T @ w_live)
    w[live] = w_live
    return w


@dataclass
class LinearFit:
    names: list[str]
    coefficients: np.ndarray
    intercept: float

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.names, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(name).cast("double")
        return expr

    def terms(self, intercept_name: str | None = "intercept") -> list[tuple[str, float]]:
        rows = [(intercept_name, float(self.intercept))] if intercept_name else []
        return rows + [(n, float(w)) for n, w in zip(self.names, self.coefficients)]


def least_squares(m: Moments) -> LinearFit:
    """Ordinary least squares (with intercept when the moments are centred)."""
    w = min_norm_solve(m.sxx, m.sxy)
    intercept = m.y_mean - float(m.x_mean @ w) if m.centred else 0.0
    return LinearFit(list(m.names), w, intercept)


def in_sample_sse(m: Moments, fit: LinearFit) -> float:
    """Residual sum of squares of ``fit`` on the rows the moments describe."""
    w = fit.coefficients
    if m.centred:
        return max(0.0, m.syy - 2 * float(w @ m.sxy) + float(w @ m.sxx @ w))
    return max(0.0, m.syy - 2 * float(w @ m.sxy) + float(w @ m.sxx @ w))


def ridge(m: Moments, alpha: float) -> LinearFit:
    """Minimise ``SSE / 2N + (alpha / 2) * ||w||^2`` with an unpenalised intercept."""
    p = len(m.names)
    w = np.linalg.solve(m.sxx + m.n * alpha * np.eye(p), m.sxy) if p else np.zeros(0)
    return LinearFit(list(m.names), w, m.y_mean - float(m.x_mean @ w))


def lasso_unit_norm(m: Moments, alpha: float, max_iter: int = 10_000, tol: float = 1e-12) -> LinearFit:
    """Minimise ``SSE / 2N + alpha * ||w||_1`` on centred unit-norm columns (unpenalised intercept).

    Coordinate descent on the correlation-scaled Gram matrix; coefficients are returned in the
    input columns' units (divided back by the norms). A constant column gets 0.
    """
    p = len(m.names)
    d = np.sqrt(np.clip(np.diag(m.sxx), 0.0, None))
    live = d > 0
    beta = np.zeros(p)
    if live.any():
        g = m.sxx[np.ix_(live, live)] / np.outer(d[live], d[live])
        b = m.sxy[live] / d[live]
        w = np.zeros(int(live.sum()))
        threshold = m.n * alpha
        for _ in range(max_iter):
            biggest = 0.0
            for j in range(len(w)):
                rho = b[j] - g[j] @ w + g[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - threshold, 0.0) / g[j, j]
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
            if biggest < tol:
                break
        beta[live] = w / d[live]
    return LinearFit(list(m.names), beta, m.y_mean - float(m.x_mean @ beta))


def recursive_elimination(m: Moments, keep: int) -> tuple[dict[str, int], list[str]]:
    """Drop the smallest-|coefficient| feature until ``keep`` remain (ties: the later name goes first).

    Returns each feature's rank (survivors 1, last removed 2, ...) and the survivors in input order.
    """
    remaining = list(m.names)
    removed: list[str] = []
    while len(remaining) > keep:
        fit = least_squares(m.subset(remaining))
        by_name_desc = sorted(zip(remaining, np.abs(fit.coefficients)), key=lambda t: t[0], reverse=True)
        weakest = sorted(by_name_desc, key=lambda t: float(t[1]))[0][0]
        remaining.remove(weakest)
        removed.append(weakest)
    ranks = {name: 1 for name in remaining}
    for place, name in enumerate(reversed(removed), start=2):
        ranks[name] = place
    return ranks, remaining


def univariate_f_scores(m: Moments) -> dict[str, tuple[float | None, float | None]]:
    """Per feature: ``F = r^2 / (1 - r^2) * (N - 2)`` against the target and its p-value."""
    out = {}
    dof = m.n - 2
    for i, name in enumerate(m.names):
        sxx, syy = m.sxx[i, i], m.syy
        if sxx <= 0 or syy <= 0 or dof <= 0:
            out[name] = (None, None)
            continue
        r = m.sxy[i] / np.sqrt(sxx * syy)
        r2 = min(float(r * r), 1.0)
        f = float("inf") if r2 >= 1.0 else r2 / (1.0 - r2) * dof
        out[name] = (f, f_survival(f, 1, dof))
    return out


def rmse_expr(actual: str, predicted: Column | str) -> Column:
    """Aggregate expression: root mean squared error."""
    pred = F.col(predicted) if isinstance(predicted, str) else predicted
    err = F.col(actual) - pred
    return F.sqrt(F.avg(err * err))
