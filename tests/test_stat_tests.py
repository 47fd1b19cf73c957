"""Group tests and their distributions against direct numpy computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from homelens.functions.distributions import chi2_survival, f_survival
from homelens.operators import stat_tests


def test_distribution_tails_at_known_points():
    assert f_survival(4.1028, 2, 10) == pytest.approx(0.05, abs=1e-4)
    assert f_survival(1.0, 5, 5) == pytest.approx(0.5, abs=1e-9)
    assert chi2_survival(5.9915, 2) == pytest.approx(0.05, abs=1e-4)
    assert chi2_survival(3.8415, 1) == pytest.approx(0.05, abs=1e-4)
    assert f_survival(None, 2, 3) is None


def _groups(seed=3):
    rng = np.random.default_rng(seed)
    data = []
    for g, (mu, sd, n) in enumerate([(0.0, 1.0, 40), (0.5, 2.0, 25), (0.1, 1.0, 60)]):
        vals = np.round(rng.normal(mu, sd, n), 1)     # rounding makes ties
        data += [(g, float(v)) for v in vals]
    data += [(1, None), (None, 2.0)]                  # ignored rows
    return data


def _numpy_anova(groups):
    allv = np.concatenate(groups)
    grand = allv.mean()
    ssb = sum(len(x) * (x.mean() - grand) ** 2 for x in groups)
    ssw = sum(((x - x.mean()) ** 2).sum() for x in groups)
    k, n = len(groups), len(allv)
    return (ssb / (k - 1)) / (ssw / (n - k))


def _split(data):
    out = {}
    for g, v in data:
        if g is not None and v is not None:
            out.setdefault(g, []).append(v)
    return [np.array(out[g]) for g in sorted(out)]


def test_anova_matches_numpy(spark):
    data = _groups()
    df = spark.createDataFrame(data, "g int, v double")
    got = stat_tests.anova_oneway(df, "g", "v")[()]
    assert got["statistic"] == pytest.approx(_numpy_anova(_split(data)))
    assert got["df1"] == 2 and got["df2"] == 125 - 3
    assert got["p_value"] == pytest.approx(f_survival(got["statistic"], 2, 122))


def test_levene_is_anova_on_median_deviations(spark):
    data = _groups()
    df = spark.createDataFrame(data, "g int, v double")
    got = stat_tests.levene_median(df, "g", "v")[()]
    groups = _split(data)
    expected = _numpy_anova([np.abs(x - np.median(x)) for x in groups])
    assert got["statistic"] == pytest.approx(expected)


@pytest.mark.parametrize("buckets", [None, 3])
def test_kruskal_matches_pandas_ranks(spark, buckets):
    data = _groups()
    df = spark.createDataFrame(data, "g int, v double")
    got = stat_tests.kruskal_wallis(df, "g", "v", buckets=buckets)[()]
    groups = _split(data)
    allv = np.concatenate(groups)
    ranks = pd.Series(allv).rank(method="average").to_numpy()
    n = len(allv)
    h, start = 0.0, 0
    for x in groups:
        r = ranks[start:start + len(x)]
        h += r.sum() ** 2 / len(x)
        start += len(x)
    h = 12 / (n * (n + 1)) * h - 3 * (n + 1)
    _, counts = np.unique(allv, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    assert got["statistic"] == pytest.approx(h)
    assert got["p_value"] == pytest.approx(chi2_survival(h, 2))


def test_tests_per_by_key(spark):
    data = [(k, g, float(v)) for k in ("a", "b") for g in range(3) for v in range(10 * g, 10 * g + 5)]
    df = spark.createDataFrame(data, "k string, g int, v double")
    got = stat_tests.anova_oneway(df, "g", "v", by=["k"])
    assert set(got) == {("a",), ("b",)}
    rows = stat_tests.decision_rows(got, "anova")
    assert [r[0] for r in rows] == ["a", "b"] and all(r[-1] for r in rows)
