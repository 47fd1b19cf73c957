"""Figures of groups and clusters against pandas on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from homelens.functions.distributions import t_two_sided
from homelens.operators.chart_data import group_summaries
from homelens.plans import clusters, housing
from homelens.plans import presets as P


def check(row, values: pd.Series) -> None:
    values = values.dropna()
    q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
    inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
    expected = [values.mean(), q1, median, q3, inside.min(), inside.max()]
    assert [row[c] for c in ("mean", "q1", "median", "q3", "whisker_low", "whisker_high")] == pytest.approx(expected)
    assert (row["n"], row["n_outliers"]) == (len(values), len(values) - len(inside))
    if len(values) < 2:
        assert row["lower"] is None and row["upper"] is None
    else:
        half = 1.96 * values.std() / len(values) ** 0.5
        assert (row["lower"], row["upper"]) == pytest.approx((values.mean() - half, values.mean() + half))


def test_summaries_with_gaps_single_rows_and_a_missing_group(spark):
    rows = [("a", float(i), None if i % 3 else 1.0) for i in range(9)] + [("a", 90.0, 1.0), ("b", 2.0, None), (None, 3.0, 4.0), (None, 5.0, 4.0)]
    table = pd.DataFrame(rows, columns=["g", "x", "y"])
    got = {(r["g"], r["column"]): r for r in group_summaries(
        spark.createDataFrame(rows, "g string, x double, y double"), ["g"], ["x", "y"]).collect()}
    assert set(got) == {("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), (None, "y")}
    for (g, column), row in got.items():
        check(row, table[table["g"].isna() if g is None else table["g"] == g][column])
    assert got["a", "x"]["varies"] and not got["a", "y"]["varies"]


def test_cluster_report_describes_the_homes_nearest_to_its_means(spark, odd_dir):
    report = {(r["preset"], r["cluster"], r["column"]): r for r in clusters.cluster_report(spark, odd_dir).collect()}
    homes = housing.clean_homes(spark, odd_dir).toPandas()
    presets = P.CLUSTER_PRESETS | P.DRAFT_PRESETS
    assert len(report) == 12 * sum(k for _, k in presets.values())
    for preset, (columns, k) in presets.items():
        low, span = homes[columns].min(), homes[columns].max() - homes[columns].min()
        means = np.array([[report[preset, i, c]["mean"] for c in columns] for i in range(k)])
        apart = ((homes[columns] - low) / span).to_numpy()[:, None, :] - ((means - low.to_numpy()) / span.to_numpy())[None]
        nearest = (apart ** 2).sum(axis=2).argmin(axis=1)
        for i in range(k):
            rows = homes[nearest == i]
            for c in ["logerror", *P.MODEL_FEATURES]:
                check(report[preset, i, c], rows[c])
            error, p = rows["logerror"], report[preset, i, "logerror"]["p_value"]
            if error.nunique() < 2:
                assert p is None
            else:
                t = (error.mean() - homes["logerror"].mean()) / (error.std() / len(error) ** 0.5)
                assert p == pytest.approx(t_two_sided(t, len(error) - 1))
            assert all(report[preset, i, c]["p_value"] is None for c in P.MODEL_FEATURES)
