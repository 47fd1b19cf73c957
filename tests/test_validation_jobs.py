"""Cross-validation, outlier impact, home segments and lost sales against numpy and pandas."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from homelens.functions.columns import nan_to_null
from homelens.operators import features, regression, validation
from homelens.plans import housing, models, reports
from homelens.plans import presets as P
from homelens.sources.tables import read_table


@pytest.fixture(scope="module")
def homes(spark, small_dir) -> pd.DataFrame:
    return housing.clean_homes(spark, small_dir).toPandas()


def scaled(fitted: pd.DataFrame, judged: pd.DataFrame, names: list[str]) -> list[np.ndarray]:
    low, span = fitted[names].min(), fitted[names].max() - fitted[names].min()
    return [((part[names] - low) / span.where(span > 0)).fillna(0.0).to_numpy(dtype=float) for part in (fitted, judged)]


def rmse(y, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(y) - predicted) ** 2)))


def linear_error(fitted: pd.DataFrame, judged: pd.DataFrame, names: list[str]) -> float:
    x, z = scaled(fitted, judged, names)
    middle, mean = x.mean(axis=0), fitted["logerror"].mean()
    w = np.linalg.lstsq(x - middle, fitted["logerror"] - mean, rcond=None)[0]
    return rmse(judged["logerror"], mean + (z - middle) @ w)


def test_models_are_judged_on_unseen_parcels(spark, small_dir, homes):
    got = {(r["model"], r["fold"]): r for r in models.model_cross_validation(spark, small_dir).collect()}
    fold = homes["parcelid"] % 10
    assert set(got) == {(m, f) for m in ("baseline", "linear", "polynomial", "lasso", "ridge", "rfe") for f in set(fold)}
    for f in set(fold):
        fitted, judged = homes[fold != f], homes[fold == f]
        y, mean = fitted["logerror"], fitted["logerror"].mean()
        assert all(got[m, f]["n"] == len(judged) for m, g in got if g == f)
        assert got["baseline", f]["rmse"] == pytest.approx(rmse(judged["logerror"], mean))
        assert got["linear", f]["rmse"] == pytest.approx(linear_error(fitted, judged, P.MODEL_FEATURES), rel=1e-6)
        x, z = scaled(fitted, judged, P.MODEL_FEATURES)
        middle = x.mean(axis=0)
        w = np.linalg.solve((x - middle).T @ (x - middle) + len(x) * P.RIDGE_ALPHA * np.eye(x.shape[1]), (x - middle).T @ (y - mean))
        assert got["ridge", f]["rmse"] == pytest.approx(rmse(judged["logerror"], mean + (z - middle) @ w), rel=1e-6)
        full = np.column_stack([np.ones(len(x)), x, y])
        _, kept = regression.recursive_elimination(regression.moments_of(full.T @ full, P.MODEL_FEATURES), P.RFE_REFIT_KEEP)
        assert got["rfe", f]["rmse"] == pytest.approx(linear_error(fitted, judged, kept), rel=1e-6)
        x, z = scaled(fitted, judged, P.POLYNOMIAL_INPUTS)
        terms = [[P.POLYNOMIAL_INPUTS.index(c) for c in factors] for _, factors in features.polynomial_terms(P.POLYNOMIAL_INPUTS)]
        x, z = (np.column_stack([part[:, t].prod(axis=1) for t in terms]) for part in (x, z))
        w = np.linalg.lstsq(x, y, rcond=1e-6)[0]
        assert got["polynomial", f]["rmse"] == pytest.approx(rmse(judged["logerror"], z @ w), rel=1e-4)


def test_one_fold_and_constant_inputs(spark):
    rows = [(0, 1.0, 5.0, 1.0), (0, 2.0, 5.0, 2.0), (0, None, 5.0, 9.0)]
    schema = "fold int, a double, b double, y double"
    fits = {"mean": validation.mean_only, "all": validation.with_bias_term}
    assert validation.fold_errors(spark.createDataFrame(rows, schema), ["a", "b"], "y", "fold", fits) == {(0,): {"n": 2, "mean": None, "all": None}}
    two = validation.fold_errors(spark.createDataFrame([*rows, (1, 4.0, 6.0, 4.0)], schema), ["a", "b"], "y", "fold", fits)
    assert two[1,]["all"] == pytest.approx(0, abs=1e-7) and two[1,]["mean"] == pytest.approx(2.5)
    assert validation.fold_errors(spark.createDataFrame([], schema), ["a", "b"], "y", "fold", fits) == {}


def test_errors_without_outliers(spark, small_dir, homes):
    got = {r["removed"]: r for r in models.outlier_impact(spark, small_dir).collect()}
    q1, q3 = homes[P.MODEL_FEATURES].quantile(0.25), homes[P.MODEL_FEATURES].quantile(0.75)
    extreme = homes[P.MODEL_FEATURES] > q3 + 1.5 * (q3 - q1)
    removals = {"none": extreme.any(axis=1) & False, **{c: extreme[c] for c in P.MODEL_FEATURES}, "any": extreme.any(axis=1)}
    assert set(got) == set(removals)
    for name, out in removals.items():
        left = homes[~out]
        fold, errors = left["parcelid"] % 10, []
        for f in set(fold):
            fitted, judged = left[fold != f], left[fold == f]
            errors.append((len(judged), rmse(judged["logerror"], fitted["logerror"].mean()), linear_error(fitted, judged, P.MODEL_FEATURES)))
        assert (got[name]["n_removed"], got[name]["n"]) == (out.sum(), len(left))
        for i, column in enumerate(("baseline_rmse", "linear_rmse"), start=1):
            assert got[name][column] == pytest.approx(np.sqrt(sum(e[0] * e[i] ** 2 for e in errors) / len(left)), rel=1e-6)


def test_segments_and_all_their_subtotals(spark, small_dir, homes):
    got = {(r["fips"], r["age_band"], r["value_band"], r["size_band"]): r for r in reports.home_segments(spark, small_dir).collect()}
    rows, names = homes.copy(), ["fips", *(band for band, _ in P.SEGMENT_BANDS)]
    for band, c in P.SEGMENT_BANDS:
        rows[band] = 1 + sum((rows[c] > rows[c].quantile(p)).astype(int) for p in (0.25, 0.5, 0.75))
    expected = 0
    for kept in (k for size in range(5) for k in combinations(names, size)):
        for key, part in rows.groupby(list(kept)) if kept else [((), rows)]:
            row, expected = got[tuple(dict(zip(kept, key)).get(n) for n in names)], expected + 1
            figures = (len(part), part["logerror"].mean(), part["logerror"].abs().mean(), part["taxrate"].mean(),
                       part["taxamount"].sum() / part["calculatedfinishedsquarefeet"].sum())
            assert tuple(row)[4:] == pytest.approx(figures)
    assert len(got) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_sale_is_in_the_extract_or_lost_for_a_reason(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lost = {r["id"]: r for r in housing.lost_sales(spark, root).collect()}
    kept = {r[0] for r in housing.property_extract(spark, root).select("prediction_id").collect()}
    sales = {r["id"]: r for r in nan_to_null(read_table(spark, root, "predictions_2017")).collect()}
    assert set(lost) | kept == set(sales) and not set(lost) & kept
    places: dict = {}
    for r in read_table(spark, root, "properties_2017").select("parcelid", "latitude", "longitude").collect():
        places[r["parcelid"]] = places.get(r["parcelid"], False) or None not in (r["latitude"], r["longitude"])
    latest: dict = {}
    for r in sales.values():
        if r["transactiondate"] is not None:
            latest[r["parcelid"]] = max(r["transactiondate"], latest.get(r["parcelid"], r["transactiondate"]))
    for key, row in lost.items():
        parcel, date = sales[key]["parcelid"], sales[key]["transactiondate"]
        assert (row["parcelid"], row["transactiondate"], row["logerror"]) == (parcel, date, sales[key]["logerror"])
        broken = {"no_parcel": parcel is None, "no_date": date is None,
                  "superseded": None not in (parcel, date) and date < latest[parcel],
                  "unknown_parcel": parcel is not None and parcel not in places, "no_location": parcel is not None and places.get(parcel) is False}
        assert row["reasons"] == [name for name, holds in broken.items() if holds] != []
