"""Derived columns, indicators, seeded splits, scaling and polynomial terms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from homelens.operators import features as FE


def test_derive_ratio_gives_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1990), (1.0, 0.0, None), (None, 4.0, 2000)], "a double, b double, y int")
    out = FE.derive(df, [("r", ("ratio", "a", "b")), ("s", ("scale", "b", 2.0)), ("age", ("minus_from", 2017, "y"))])
    got = [(r["r"], r["s"], r["age"]) for r in out.collect()]
    assert got == [(0.5, 1.0, 27), (None, 0.0, None), (None, 2.0, 17)]
    assert dict(out.dtypes)["age"] == "int"


def test_indicators_and_labels(spark):
    df = spark.createDataFrame([(6037,), (6059,), (None,), (1,)], "fips int")
    out = FE.indicators(df, "fips", [(6037, "LA"), (6059, "Orange")])
    out = out.withColumn("name", FE.label_codes("fips", [(6037, "LA"), (6059, "Orange")], "0"))
    got = [(r["LA"], r["Orange"], r["name"]) for r in out.collect()]
    assert got == [(1, 0, "LA"), (0, 1, "Orange"), (0, 0, "0"), (0, 0, "0")]


def test_one_hot_levels_are_fitted_sorted(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "s string")
    out = FE.one_hot_append(df, "s")
    assert out.columns == ["s", "a", "b"]
    assert [(r["a"], r["b"]) for r in out.collect()] == [(0, 1), (1, 0), (0, 0), (0, 1)]
    with pytest.raises(ValueError):
        FE.fit_levels(spark.range(20).withColumnRenamed("id", "v"), "v", max_levels=5)


def test_split_is_seeded_and_partition_independent(spark):
    spec = FE.SplitSpec(test=0.2, validate=0.3, seed=123)
    df = spark.range(20_000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in FE.three_way_split(df, spec, ["k"]).collect()}
    b = {r["k"]: r["split"] for r in FE.three_way_split(df.repartition(7), spec, ["k"]).collect()}
    assert a == b
    shares = {s: sum(1 for v in a.values() if v == s) / len(a) for s in ("train", "validate", "test")}
    for s, expected in spec.shares.items():
        assert shares[s] == pytest.approx(expected, abs=0.015)
    other = FE.three_way_split(df, FE.SplitSpec(0.2, 0.3, seed=124), ["k"])
    other_test = {r["k"] for r in other.filter(F.col("split") == "test").collect()}
    assert other_test != {k for k, v in a.items() if v == "test"}


def test_min_max_fitted_on_train_only(spark):
    df = spark.createDataFrame([(0.0, "train"), (10.0, "train"), (20.0, "test"), (None, "test"), (5.0, "train")],
                               "x double, split string")
    out = FE.min_max_scale(df, ["x"], fit_on=df.filter(F.col("split") == "train"))
    assert [r["x_scaled"] for r in out.collect()] == [0.0, 1.0, 2.0, None, 0.5]
    const = FE.min_max_scale(spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double"), ["x"])
    assert [r["x_scaled"] for r in const.collect()] == [0.0, 0.0, None]


def test_polynomial_terms_order_and_values(spark):
    terms = [name for name, _ in FE.polynomial_terms(["a", "b"])]
    assert terms == ["bias", "a", "b", "a_x_a", "a_x_b", "b_x_b"]
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, a double, b double")
    row = FE.polynomial_features(df, ["a", "b"], keep=["id"]).first()
    assert [row[t] for t in terms] == [1.0, 2.0, 3.0, 4.0, 6.0, 9.0] and row["id"] == 1
