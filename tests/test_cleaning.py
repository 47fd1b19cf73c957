"""Filters, sparsity rules, imputation and outlier distances on built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from homelens.operators import cleaning as C


def test_bounds_fail_on_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 50.0), (4, 0.0)], "id int, x double")
    kept = C.filter_bounds(df, [("x", "<", 10.0)])
    assert sorted(r["id"] for r in kept.collect()) == [1, 4]
    assert sorted(r["id"] for r in C.filter_positive(df, ["x"]).collect()) == [1, 3]


def test_drop_sparse_columns_and_rows(spark):
    rows = [(1, 1.0, None, 1.0), (2, 2.0, None, None), (3, 3.0, 3.0, None), (4, None, None, None)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    dense = C.drop_sparse_columns(df, 0.5, keep=["id"])
    assert dense.columns == ["id", "a"]
    rows_kept = C.drop_sparse_rows(df, 0.6, exclude=["id"])   # round(0.6 * 3) = 2 present of a, b, c
    assert sorted(r["id"] for r in rows_kept.collect()) == [1, 3]


def test_impute_by_strategy(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, None, 2.0), (None, 4.0, None), (10.0, 2.0, 2.0)],
                               "m double, a double, r double")
    out = C.impute_by_strategy(df, median=["m"], mean=["a"], rounded_mean=["r"])
    got = [(x["m"], x["a"], x["r"]) for x in out.collect()]
    assert got[2] == (2.0, 4.0, 2.0)                  # median of 1, 2, 10; mean r 5/3 -> 2
    assert got[1][1] == pytest.approx(7 / 3)


def test_impute_from_train(spark):
    rows = [(1.0, 5, 1.0, "train"), (3.0, 5, None, "train"), (None, None, 4.0, "train"),
            (100.0, 7, None, "test"), (None, None, 10.0, "test"), (None, 7, 20.0, "test")]
    df = spark.createDataFrame(rows, "m double, mo int, s double, split string")
    out = C.impute_from_train(df, "split", "train", median=["m"], mode=["mo"], per_split_mean=["s"])
    got = [(r["m"], r["mo"], r["s"]) for r in out.collect()]
    assert got[4] == (2.0, 5, 10.0)                   # train median 2, train mode 5
    assert got[3][2] == pytest.approx(15.0)           # the test split's own mean
    assert got[1][2] == pytest.approx(2.5)


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (1,), (None,), (None,), (None,)], "v int")
    assert C.mode_values(df, ["v"]) == {"v": 1}


def test_upper_outlier_distance_matches_numpy(spark):
    rng = np.random.default_rng(0)
    vals = np.round(rng.lognormal(size=501), 3)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    fence = C.upper_fences(df, ["x"], 1.5)["x"]
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert fence == pytest.approx(q3 + 1.5 * (q3 - q1))
    out = C.add_upper_outlier_columns(df, ["x"], 1.5)
    got = [r["x_outliers"] for r in out.collect()]
    assert got[-1] is None
    assert got[:-1] == pytest.approx(list(np.maximum(vals - fence, 0.0)))


def test_segment_subset(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "id int, LA int, Orange int")
    out = C.segment_subset(df, "LA", 1, drop=["Orange"])
    assert out.columns == ["id", "LA"] and out.count() == 1
    assert out.filter(F.col("id") == 1).count() == 1


def test_complete_rows_have_neither_null_nor_nan(spark):
    rows = spark.createDataFrame([(1, 1.0, "a"), (2, float("nan"), "b"), (3, None, "c"), (4, 4.0, None), (None, 5.0, "e")], "k int, x double, t string")
    assert [r["k"] for r in C.complete_rows(rows).collect()] == [1]
