"""Latest rows per key, hot keys, lookup decoding and previews."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from homelens.operators import relational
from homelens.plans import housing
from homelens.plans import presets as P
from homelens.plans.housing import extract_from

D = dt.date


def test_latest_per_key_keeps_ties_and_skips_nulls(spark):
    rows = [
        (1, 10, D(2017, 1, 1)),
        (2, 10, D(2017, 5, 1)),
        (3, 10, D(2017, 5, 1)),      # tie on the latest date: both kept
        (4, 20, D(2016, 12, 1)),
        (5, 20, None),               # no date: never latest
        (6, None, D(2017, 9, 1)),    # no key: never kept
        (7, 30, None),               # only undated rows: the key disappears
    ]
    df = spark.createDataFrame(rows, "id long, parcelid long, transactiondate date")
    got = sorted(r["id"] for r in relational.latest_per_key(df, "parcelid", "transactiondate").collect())
    assert got == [2, 3, 4]


def test_latest_per_key_with_a_hot_key(spark):
    """One key holding most rows still gives every tied latest row once."""
    hot = spark.range(0, 20_000).select(F.col("id"), F.lit(1).cast("long").alias("k"),
                                        (F.col("id") % 7).alias("d"))
    cold = spark.range(20_000, 20_100).select(F.col("id"), (F.col("id") % 10 + 2).alias("k"),
                                              F.col("id").alias("d"))
    got = relational.latest_per_key(hot.unionByName(cold), "k", "d")
    counts = {r["k"]: r["n"] for r in got.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert counts[1] == len([i for i in range(20_000) if i % 7 == 6])
    assert all(counts[k] == 1 for k in range(2, 12))


def test_decode_lookups_keeps_every_row(spark):
    facts = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 99)], "id int, code int")
    lookup = spark.createDataFrame([(1, "one"), (2, "two")], "code int, desc string")
    got = {r["id"]: r["desc"] for r in relational.decode_lookups(facts, [(lookup, "code")]).collect()}
    assert got == {1: "one", 2: "two", 3: None, 4: None}


def test_hot_parcel_is_split_in_both_joins_of_the_extract(spark):
    """With low thresholds, a parcel holding most rows is spread over several tasks of each join."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {key: spark.conf.get(key, None) for key in low}
    parcel = F.when(F.col("id") < 30_000, 1).otherwise(F.col("id")).cast("long").alias("parcelid")
    records = spark.range(0, 40_000, 1, 8).select("id", parcel, F.rand(1).alias("logerror"))
    sales = records.withColumnRenamed("id", "prediction_id").withColumn(
        "transactiondate", F.make_date((F.col("parcelid") % 9 + 2001).cast("int"), F.lit(1), F.lit(1)))
    others = [F.lit(None).cast("double").alias(c) for c in P.PROPERTY_COLUMNS if c not in ("id", "parcelid", "lotsizesquarefeet")]
    properties = records.select("id", "parcelid", F.col("logerror").alias("lotsizesquarefeet"), *others)
    lookups = [(spark.createDataFrame([], f"{code} double, {name} string"), code) for _, code, name in P.LOOKUPS]
    few = sales.where((F.col("prediction_id") % 50_000 == 0) | (F.col("prediction_id") >= 30_000))
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        latest = relational.latest_per_key(sales, "parcelid", "transactiondate")
        for joined, rows in ((latest, 40_000), (extract_from(properties, few, lookups), 40_000)):
            assert len(joined.collect()) == rows
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_first_rows_orders_by_key(spark):
    df = spark.createDataFrame([(3, 1), (1, 2), (1, 1), (2, 9)], "a int, b int")
    got = [(r["a"], r["b"]) for r in relational.first_rows(df, ["a", "b"], 3).collect()]
    assert got == [(1, 1), (1, 2), (2, 9)]


def test_cleaning_rules_reach_the_scan(spark, odd_dir):
    """Homes that fail a rule are dropped before anything is shuffled."""
    plan = housing.clean_homes(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter [^\n]*propertylandusetypeid#\d+ IN", plan[plan.index("Join Inner"):])
