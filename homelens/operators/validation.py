"""Cross-validation of linear models from one pass over the rows.

The cross products of each fold are taken once. Those of the rows that a model is fitted on are sums over
the other folds, also after these rows' own minimum and maximum have rescaled the features: a change of
scale is a linear map of the products.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import product
from math import prod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.operators import features, regression
from homelens.operators.regression import LinearFit

# Fits a model to cross products of ones, named terms and the target.
Fit = Callable[[np.ndarray, Sequence[str]], LinearFit]


def mean_only(products: np.ndarray, names: Sequence[str]) -> LinearFit:
    """Predict the mean of the target."""
    return LinearFit([], np.zeros(0), regression.moments_of(products, names).y_mean)


def with_bias_term(products: np.ndarray, names: Sequence[str]) -> LinearFit:
    """Least squares in which the constant is a term like the others (it matters if terms are redundant)."""
    weights = regression.min_norm_solve(products[:-1, :-1], products[:-1, -1])
    return LinearFit(list(names), weights[1:], float(weights[0]))


def rescaled_products(products: np.ndarray, terms: Sequence[Sequence[str]], slope: dict[str, float], shift: dict[str, float]) -> np.ndarray:
    """Cross products after each input ``x`` has become ``slope * x + shift``.

    ``terms`` holds the factors of each term, starting with the constant's empty list; the target follows.
    Whatever is left of a term without some of its factors has to be a term, too.
    """
    place = {tuple(factors): i for i, factors in enumerate(terms)}
    change = np.zeros(products.shape)
    change[-1, -1] = 1.0
    for row, factors in enumerate(terms):
        for kept in product((True, False), repeat=len(factors)):
            rest = tuple(f for f, keep in zip(factors, kept) if keep)
            change[row, place[rest]] += prod(slope[f] if keep else shift[f] for f, keep in zip(factors, kept))
    return change @ products @ change.T


def fold_errors(df: DataFrame, inputs: Sequence[str], target: str, fold: str, models: dict[str, Fit],
                by: str | None = None, polynomial: bool = False) -> dict[tuple, dict[str, float | None]]:
    """Errors of ``models`` on each fold, fitted on the other folds: ``{(by, fold): {"n": rows, model: rmse}}``.

    The inputs (with ``polynomial`` all their terms of degree 2) are scaled by the fitted rows' minimum and
    maximum, without clipping; an input without a range becomes 0. Errors are None if no other fold has
    rows. ``by`` names a column whose values are treated as separate tables. Folds and values of ``by``
    must be few.
    """
    groups = [by, fold] if by else [fold]
    terms = [factors for _, factors in features.polynomial_terms(inputs)] if polynomial else [[], *([c] for c in inputs)]
    names = ["*".join(factors) for factors in terms[1:]]
    scaled = features.min_max_scale(df, inputs, suffix="")
    columns = [prod((F.col(f).cast("double") for f in factors), start=F.lit(1.0)).alias(f"t{i}") for i, factors in enumerate(terms[1:])]
    held = regression.cross_products(scaled.select(*groups, *columns, target), [*(f"t{i}" for i in range(len(names))), target], by=groups)
    ends = scaled.dropna(subset=[*inputs, target]).groupBy(*groups).agg(
        F.array(*(F.min(c).cast("double") for c in inputs)).alias("low"), F.array(*(F.max(c).cast("double") for c in inputs)).alias("high"))
    reach = {tuple(r[g] for g in groups): (r["low"], r["high"]) for r in ends.collect()}

    tables = defaultdict(list)
    for key in held:
        tables[key[:-1]].append(key)
    out: dict[tuple, dict[str, float | None]] = {}
    for keys in tables.values():
        for key in keys:
            others = [k for k in keys if k != key]
            out[key] = {"n": round(held[key][0, 0]), **dict.fromkeys(models)}
            if not others:
                continue
            low, high = np.min([reach[k][0] for k in others], axis=0), np.max([reach[k][1] for k in others], axis=0)
            slope = {c: 1.0 / (b - a) if b > a else 0.0 for c, a, b in zip(inputs, low, high)}
            shift = {c: -a * slope[c] for c, a in zip(inputs, low)}
            fitted, judged = (rescaled_products(p, terms, slope, shift) for p in (sum(held[k] for k in others), held[key]))
            for name, fit in models.items():
                out[key][name] = regression.rmse_of(judged, names, fit(fitted, names))
    return out
