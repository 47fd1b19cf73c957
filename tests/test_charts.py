"""Chart tables against figures computed with numpy and pandas from the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from homelens.operators import chart_data


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    random = np.random.default_rng(4)
    frame = pd.DataFrame({"id": np.arange(600), "area": random.integers(1, 4, 600), "error": random.normal(0, 1, 600).round(2),
                          "x": random.uniform(-5, 5, 600), "y": random.uniform(0, 2, 600)})
    frame.loc[:5, "error"] = [30.0, -25.0, 0.5, 0.5, 0.5, 0.5]  # far outliers and ties
    return frame


@pytest.fixture(scope="module")
def table(spark, rows):
    missing = spark.createDataFrame([(1000, 1, None, 0.0, 1.0)], "id long, area long, error double, x double, y double")
    return spark.createDataFrame(rows).unionByName(missing)


def test_histogram(table, rows):
    values = rows["error"].to_numpy()
    q1, q3 = np.percentile(values, [25, 75])
    bins = min(50, int(np.ceil(np.ptp(values) / (2 * (q3 - q1) * len(values) ** (-1 / 3)))))
    counts, edges = np.histogram(values, bins)
    got = chart_data.histogram(table, "error").orderBy("bin").toPandas()
    assert got["count"].tolist() == counts.tolist()
    assert got["lower"].tolist() == pytest.approx(edges[:-1].tolist())
    assert got["upper"].tolist() == pytest.approx(edges[1:].tolist())
    assert (got["density"] * (got["upper"] - got["lower"])).sum() == pytest.approx(1)


def test_kernel_density(table, rows):
    values = rows["error"].to_numpy()
    width = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * width, values.max() + 3 * width, 100)
    curve = np.exp(-0.5 * ((grid[:, None] - values) / width) ** 2).mean(axis=1) / (width * np.sqrt(2 * np.pi))
    got = chart_data.kernel_density(table, "error").orderBy("point").toPandas()
    assert got["x"].tolist() == pytest.approx(grid.tolist())
    assert got["density"].tolist() == pytest.approx(curve.tolist())


def test_boxplot_stats(table, rows):
    got = chart_data.boxplot_stats(table, "area", "error").toPandas().set_index("area")
    assert set(got.index) == set(rows["area"])
    for area, values in rows.groupby("area")["error"]:
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        expected = [len(values), q1, median, q3, inside.min(), inside.max(), len(values) - len(inside)]
        assert got.loc[area].tolist() == pytest.approx(expected)


def test_mean_interval(table, rows):
    got = chart_data.mean_interval(table, "area", "error").toPandas().set_index("area")
    for area, values in rows.groupby("area")["error"]:
        half = 1.96 * values.std() / np.sqrt(len(values))
        assert got.loc[area].tolist() == pytest.approx([len(values), values.mean(), values.mean() - half, values.mean() + half])


def test_scatter_bins(table, rows):
    seen = table.where("error is not null")
    got = chart_data.scatter_bins(seen, "x", "y", "error", "area", bins=10).toPandas()
    for area, part in rows.groupby("area"):
        spans = [[rows["x"].min(), rows["x"].max()], [rows["y"].min(), rows["y"].max()]]
        counts, _, _ = np.histogram2d(part["x"], part["y"], 10, spans)
        sums, _, _ = np.histogram2d(part["x"], part["y"], 10, spans, weights=part["error"])
        of_area = got[got["area"] == area]
        assert len(of_area) == (counts > 0).sum()
        for r in of_area.itertuples(index=False):
            assert (r.rows, r[4]) == pytest.approx((counts[r[1], r[2]], sums[r[1], r[2]] / counts[r[1], r[2]]))
    assert chart_data.scatter_bins(seen.limit(0), "x", "y", "error", "area").columns == list(got.columns)


def test_strip_sample_is_bounded_and_repeatable(table, rows):
    first, again = (chart_data.strip_sample(t, "area", ["id"], 50).toPandas().sort_values("id") for t in (table, table.repartition(7)))
    assert first["id"].tolist() == again["id"].tolist()
    assert first.groupby("area").size().tolist() == [50, 50, 50]
    assert set(first["id"]) <= set(rows["id"]) | {1000}
