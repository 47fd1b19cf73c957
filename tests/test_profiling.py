"""Null reports, describe, quantiles and correlations against pandas / numpy on built rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from homelens.functions.columns import nan_to_null
from homelens.operators import profiling, quantiles
from homelens.operators.quantiles import approx_quantiles, exact_quantiles, quantile_lookup

ROWS = [
    (1, 1.0, 10.0, "a"),
    (2, None, 20.0, "b"),
    (3, 3.0, None, None),
    (4, 4.0, 40.0, "a"),
    (5, float("nan"), 50.0, "a"),   # NaN counts as missing
    (6, 6.0, 60.0, "b"),
    (6, 6.0, 60.0, "b"),            # repeated row
]
SCHEMA = "id long, x double, y double, s string"


@pytest.fixture()
def frame(spark):
    return nan_to_null(spark.createDataFrame(ROWS, SCHEMA))


def test_missing_by_column(frame):
    got = {r["column_name"]: (r["num_rows_missing"], r["pct_rows_missing"])
           for r in profiling.missing_by_column(frame).collect()}
    assert got["id"] == (0, 0.0)
    assert got["x"] == (2, pytest.approx(2 / 7))
    assert got["y"] == (1, pytest.approx(1 / 7))
    assert got["s"] == (1, pytest.approx(1 / 7))


def test_completeness_report(frame):
    got = {r["column_name"]: r for r in profiling.completeness_report(frame).collect()}
    assert got["id"]["present_count"] == 0 and got["id"]["present_pct"] == 0.0
    assert got["x"]["null_count"] == 2
    assert got["x"]["present_count"] == 5
    assert got["x"]["present_pct"] == pytest.approx(round(5 / 7 * 100, 3))


def test_missing_by_row(frame):
    got = {r["num_cols_missing"]: (r["num_rows"], r["pct_cols_missing"])
           for r in profiling.missing_by_row(frame).collect()}
    assert got == {0: (4, 0.0), 1: (2, 25.0), 2: (1, 50.0)}


def test_table_info(frame):
    got = {r["column_name"]: r for r in profiling.table_info(frame).collect()}
    assert got["x"]["non_null_count"] == 5 and got["x"]["row_count"] == 7 and got["x"]["column_count"] == 4
    assert got["s"]["data_type"] == "string" and got["s"]["position"] == 4


def test_null_count_ranking(frame):
    got = [(r["position"], r["column_name"]) for r in profiling.null_count_ranking(frame).collect()]
    assert sorted(got)[:1] == [(1, "x")]
    assert [c for _, c in sorted(got)] == ["x", "s", "y", "id"]


def test_value_counts(frame):
    got = [(r["s"], r["rows"], r["position"]) for r in profiling.value_counts(frame, "s").orderBy("position").collect()]
    assert got == [("a", 3, 1), ("b", 3, 2)]


def _pandas_frame():
    return pd.DataFrame(ROWS, columns=["id", "x", "y", "s"])


def test_describe_matches_pandas(frame):
    pdf = _pandas_frame()
    got = {r["column_name"]: r for r in profiling.describe(frame, ["x", "y"]).collect()}
    for c in ["x", "y"]:
        d = pdf[c].describe()
        assert got[c]["count"] == d["count"]
        for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                             ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
            assert got[c][ours] == pytest.approx(d[theirs])


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.standard_t(2, size=n), 2)   # heavy tails and repeated values
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "v double, g int")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    q = quantile_lookup(exact_quantiles(df, ["v"], probs))[((), "v")]
    for p in probs:
        assert q[p] == pytest.approx(np.quantile(values, p))
    grouped = quantile_lookup(exact_quantiles(df, ["v"], [0.5], by=["g"]), by=["g"])
    for g in {i % 3 for i in range(n)}:
        assert grouped[((g,), "v")][0.5] == pytest.approx(np.median(values[np.arange(n) % 3 == g]))


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    q = quantile_lookup(exact_quantiles(df, ["v"], [0.5]))
    assert q.get(((), "v"), {}).get(0.5) is None


def test_approx_quantiles_rank_error(spark):
    n = 20_000
    df = spark.range(n).select(F.col("id").cast("double").alias("v"))
    rows = approx_quantiles(df, ["v"], [0.01, 0.5, 0.99], accuracy=10_000)
    for r in rows:
        assert abs(r["value"] - r["p"] * (n - 1)) <= n / 10_000 + 1


def test_correlation_pairs_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=200)
    b = 2 * a + rng.normal(size=200)
    c = rng.normal(size=200) * 1e6 + 5e8          # large offset: no cancellation
    rows = [(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)]
    rows.append((1.0, None, 2.0))                  # pairwise-complete rows only
    df = spark.createDataFrame(rows + [(5.0, 5.0, 5e8)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert set(got) == {("b", "a"), ("c", "a"), ("c", "b")}
    full = np.array([(x, y, z) for x, y, z in rows + [(5.0, 5.0, 5e8)]], dtype=object)
    for (ca, cb), r in got.items():
        i, j = "abc".index(ca), "abc".index(cb)
        mask = [row[i] is not None and row[j] is not None for row in full]
        xs = np.array([row[i] for row, m in zip(full, mask) if m], dtype=float)
        ys = np.array([row[j] for row, m in zip(full, mask) if m], dtype=float)
        assert r == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-9)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, b double")
    got = profiling.correlation_pairs(df, ["a", "b"]).collect()
    assert len(got) == 1 and got[0]["r"] is None


def test_group_means_and_profile(frame):
    means = {(r["s"], r["column_name"]): r["mean"]
             for r in profiling.group_means(frame.filter(F.col("s").isNotNull()), "s", ["x", "y"]).collect()}
    assert means[("a", "x")] == pytest.approx(2.5)
    assert means[("b", "y")] == pytest.approx(140 / 3)
    prof = {r["s"]: r for r in profiling.group_profile(frame.filter(F.col("s").isNotNull()), "s", ["y"]).collect()}
    assert prof["a"]["y_median"] == pytest.approx(40.0)
    assert prof["b"]["y_std"] == pytest.approx(float(np.std([20, 60, 60], ddof=1)))
    assert not math.isnan(prof["a"]["y_mean"])


@pytest.mark.parametrize("values", ["spread", "repeated"])
def test_exact_quantiles_close_in_over_many_passes(spark, monkeypatch, values):
    """With few ranges for each pass, the order statistics are still exact."""
    from homelens.operators import quantiles
    monkeypatch.setattr(quantiles, "RANGES", 16)
    rng = np.random.default_rng(4)
    v = rng.normal(size=5000) if values == "spread" else np.round(rng.normal(size=5000), 1)
    df = spark.createDataFrame([(float(x),) for x in v], "v double")
    probs = [0.001, 0.25, 0.5, 0.9, 0.999]
    q = quantile_lookup(exact_quantiles(df, ["v"], probs))[((), "v")]
    for p in probs:
        assert q[p] == pytest.approx(np.quantile(v, p))


def test_exact_quantiles_of_difficult_values(spark):
    """Values over the whole range of doubles, many repeats, both zeros, missing groups, one value, none."""
    pick = np.random.default_rng(5)
    wide = np.concatenate([10.0 ** pick.uniform(-300, 300, 3_000) * pick.choice([-1, 1], 3_000), [0.0, -0.0, 5e-324, -1.7e308]])
    close = 1.0 + np.arange(3_004) * 2.0 ** -52
    repeated = np.where(pick.random(3_004) < 0.9, 7.0, pick.normal(size=3_004))
    group = [None if k % 3 == 0 else k % 3 for k in range(3_004)]
    frame = pd.DataFrame({"wide": wide, "close": close, "repeated": repeated, "empty": np.nan})
    rows = [(g, *(None if np.isnan(v) else float(v) for v in r)) for g, r in zip(group, frame.to_numpy())] + [(9, 4.0, None, None, None)]
    df = spark.createDataFrame(rows, "g int, wide double, close double, repeated double, empty double")
    probs, columns = [0.0, 0.25, 0.5, 0.999, 1.0], list(frame)
    got = quantile_lookup(exact_quantiles(df, columns, probs, by=["g"]), by=["g"])
    for g in (None, 1, 2):
        own = frame[[x == g for x in group]]
        for c in ("wide", "close", "repeated"):
            assert [got[(g,), c][p] for p in probs] == pytest.approx(np.quantile(own[c], probs).tolist(), rel=1e-15)
    assert set(got[(9,), "wide"].values()) == {4.0} and set(got[(9,), "close"].values()) == {None}
    assert {v for (_, c), q in got.items() if c == "empty" for v in q.values()} == {None}
    assert {r["value"] for r in exact_quantiles(df.limit(0), ["wide"], probs)} == {None}


def test_values_are_counted_in_large_blocks():
    batches = [pd.DataFrame({"v0": np.arange(k, k + 10_000)}) for k in range(0, 450_000, 10_000)]
    blocks = list(quantiles._blocks(iter(batches)))
    assert [len(b) for b in blocks] == [200_000, 200_000, 50_000]
    assert (pd.concat(blocks)["v0"].to_numpy() == np.arange(450_000)).all()


def test_counts_of_many_groups_leave_a_task_together(spark, monkeypatch):
    """40 groups and 3 columns: each counting task hands over one frame, not one for each group and column."""
    frames = spark.sparkContext.accumulator(0)

    def watched(df, count, schema):
        def run(batches):
            for frame in count(batches):
                frames.add(1)
                yield frame
        return map_in_pandas(df, run, schema)

    df = spark.range(4000, numPartitions=1).selectExpr("id % 40 g", "id * 0.5D a", "id * id * 1.0D b", "sqrt(id) c")
    map_in_pandas = type(df).mapInPandas
    monkeypatch.setattr(type(df), "mapInPandas", watched)
    medians = quantile_lookup(exact_quantiles(df, ["a", "b", "c"], [0.5], by=["g"]), by=["g"])
    assert 0 < frames.value < 40
    assert medians[(7,), "a"][0.5] == pytest.approx(np.median(np.arange(7, 4000, 40) * 0.5))
