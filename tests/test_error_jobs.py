"""Jobs on where and how well the estimate error can be told, against numpy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from homelens.functions.distributions import f_survival, log_beta, t_two_sided
from homelens.operators import regression, stat_tests
from homelens.plans import clusters, housing, models
from homelens.plans import presets as P
from homelens.plans.stat_tests import error_hotspots


@pytest.fixture(scope="module")
def homes(spark, odd_dir) -> pd.DataFrame:
    return housing.clean_homes(spark, odd_dir).toPandas()


def design(rows: pd.DataFrame, names: list[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[names].to_numpy(dtype=float)])


def error(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    return float(np.sqrt(np.mean((y - x @ w) ** 2)))


@pytest.mark.parametrize("n", [50, 5_000, 10**6, 10**12])
def test_tails_at_any_number_of_rows(n):
    for f in (1e-3, 0.7, 3.0, 40.0, 300.0):
        x = -math.log1p(2 * f / n) * n / 2  # two degrees of freedom: a power
        assert f_survival(f, 2, n) == pytest.approx(math.exp(x), rel=1e-9)
        y = 4 * f / (n + 4 * f)  # four: a power times a line
        assert f_survival(f, 4, n) == pytest.approx(math.exp(n / 2 * math.log1p(-y)) * (1 + n / 2 * y), rel=1e-9)


def test_known_tails():
    assert t_two_sided(12.706204736, 1) == pytest.approx(0.05, rel=1e-8)
    assert t_two_sided(-2.228138852, 10) == pytest.approx(0.05, rel=1e-8)
    for t in (0.2, 1.0, 1.96, 5.0, 9.0):
        assert t_two_sided(t, 1e13) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-9)
    assert t_two_sided(None, 5) is None and log_beta(2, 3) == pytest.approx(math.log(1 / 12))


def test_monthly_backtest_equals_a_refit_for_each_month(spark, odd_dir, homes):
    got = {r["month"]: r for r in models.monthly_backtest(spark, odd_dir).collect()}
    month = pd.to_datetime(homes["transactiondate"]).dt.to_period("M").dt.to_timestamp().dt.date
    assert set(got) == set(month) and len(got) > 3
    scaled = homes.copy()
    for c in P.MODEL_FEATURES:
        scaled[c] = (homes[c] - homes[c].min()) / (homes[c].max() - homes[c].min())
    for m, row in got.items():
        earlier, now = scaled[month < m], scaled[month == m]
        assert (row["n_train"], row["n"]) == (len(earlier), len(now))
        if earlier.empty:
            assert row["baseline_rmse"] is None and row["linear_rmse"] is None
            continue
        assert row["baseline_rmse"] == pytest.approx(np.sqrt(np.mean((now["logerror"] - earlier["logerror"].mean()) ** 2)))
        x = design(earlier, P.MODEL_FEATURES)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            assert row["linear_rmse"] is None
        else:
            w = np.linalg.lstsq(x, earlier["logerror"], rcond=None)[0]
            assert row["linear_rmse"] == pytest.approx(error(design(now, P.MODEL_FEATURES), now["logerror"], w), rel=1e-6)


def test_hotspots_equal_pandas(spark, odd_dir, homes):
    got = {(r["dimension"], r["value"]): r for r in error_hotspots(spark, odd_dir).collect()}
    expected = 0
    for dimension in P.HOTSPOT_DIMENSIONS:
        total = 0.0
        for value, y in homes.groupby(dimension)["logerror"]:
            row, expected = got[dimension, float(value)], expected + 1
            assert row["n"] == len(y) and row["difference"] == pytest.approx(y.mean() - homes["logerror"].mean(), abs=1e-12)
            total += row["n"] * row["difference"]
            if len(y) < 2 or y.nunique() == 1:
                assert row["t_statistic"] is None and row["p_value"] is None
            else:
                t = (y.mean() - homes["logerror"].mean()) / (y.std() / len(y) ** 0.5)
                assert row["t_statistic"] == pytest.approx(t) and row["p_value"] == pytest.approx(t_two_sided(t, len(y) - 1))
        assert total == pytest.approx(0, abs=1e-9)
    assert len(got) == expected


def test_groups_without_spread_have_no_test(spark):
    rows = [(1, None, 0.1), (1, 2, 0.1), (2, 2, 0.3), (3, 3, None)]
    got = {(r["dimension"], r["value"]): r for r in stat_tests.group_mean_tests(
        spark.createDataFrame(rows, "a int, b int, y double"), ["a", "b"], "y").collect()}
    assert set(got) == {("a", 1.0), ("a", 2.0), ("b", 2.0)}
    assert got["a", 1.0]["t_statistic"] is None and got["a", 2.0]["p_value"] is None and got["b", 2.0]["p_value"] is not None


def test_lift_of_cluster_features(spark, odd_dir):
    got = {(r["model"], r["split"]): r for r in clusters.cluster_feature_lift(spark, odd_dir).collect()}
    assert len(got) == 18
    for (model, split), row in got.items():
        assert row["n"] == got["base", split]["n"] and row["gain"] == pytest.approx(got["base", split]["rmse"] - row["rmse"])
    assert all(-1e-9 <= got[m, "train"]["gain"] <= got["all", "train"]["gain"] + 1e-9 for m, _ in got)


def test_feature_lift_equals_least_squares_on_the_rows(spark):
    pick = np.random.default_rng(2)
    rows = pd.DataFrame({"a": pick.random(90), "kind": pick.integers(0, 3, 90), "split": ["train", "train", "test"] * 30})
    rows["y"] = rows["a"] + 0.3 * (rows["kind"] == 1) + pick.normal(scale=0.1, size=90)
    for k in range(3):
        rows[f"k{k}"] = (rows["kind"] == k).astype(float)
    got = {(r["model"], r["split"]): r["rmse"] for r in
           clusters.feature_lift(spark.createDataFrame(rows), ["a"], {"kinds": ["k0", "k1", "k2"]}, "y").collect()}
    train = rows[rows["split"] == "train"]
    for model, names in {"base": ["a"], "kinds": ["a", "k0", "k1", "k2"]}.items():
        w = np.linalg.lstsq(design(train, names), train["y"], rcond=None)[0]
        for split, part in rows.groupby("split"):
            assert got[model, split] == pytest.approx(error(design(part, names), part["y"], w))
    assert clusters.feature_lift(spark.createDataFrame(rows).limit(0), ["a"], {}, "y").count() == 0


def test_equal_rows_determine_no_slope():
    rows = np.array([[1.0, 2.0, 3.0]] * 5)
    assert not regression.determined(regression.moments_of(rows.T @ rows, ["a"]))
    rows[:3, 1] = 0.5
    assert regression.determined(regression.moments_of(rows.T @ rows, ["a"]))
