"""Hypothesis tests across groups, composed from Spark aggregates.

Each test compares ``value`` across the groups in ``group``, optionally separately for every
combination of the ``by`` columns (e.g. one test per clustering). Spark computes every sum;
only per-group (or per-bucket) summaries reach the driver, which evaluates the statistic and
its p-value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.distributions import chi2_survival, f_survival, t_two_sided
from homelens.operators.quantiles import approx_quantiles, exact_quantiles, quantile_lookup

TEST_SCHEMA = "statistic double, df1 bigint, df2 bigint, p_value double, reject_null boolean"


def _key(row, by: Sequence[str]) -> tuple:
    return tuple(row[b] for b in by)


def anova_oneway(df: DataFrame, group: str, value: str, by: Sequence[str] = ()) -> dict[tuple, dict]:
    """One-way ANOVA F test per ``by`` key: ``{key: {statistic, df1, df2, p_value}}``."""
    by = list(by)
    rows = (df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
            .groupBy(*by, group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"),
                 (F.var_pop(value) * F.count(F.lit(1))).alias("ss"))
            .collect())
    per_key: dict = defaultdict(list)
    for r in rows:
        per_key[_key(r, by)].append((r["n"], r["m"], r["ss"]))
    out = {}
    for key, groups in per_key.items():
        n_total = sum(n for n, _, _ in groups)
        g = len(groups)
        grand = sum(n * m for n, m, _ in groups) / n_total
        ss_between = sum(n * (m - grand) ** 2 for n, m, _ in groups)
        ss_within = sum(ss for _, _, ss in groups)
        df1, df2 = g - 1, n_total - g
        stat = None
        if df1 > 0 and df2 > 0:
            if ss_within > 0:
                stat = (ss_between / df1) / (ss_within / df2)
            elif ss_between > 0:
                stat = float("inf")
        p = f_survival(stat, df1, df2) if stat is not None else None
        out[key] = {"statistic": stat, "df1": df1, "df2": df2, "p_value": p}
    return out


def levene_median(df: DataFrame, group: str, value: str, by: Sequence[str] = ()) -> dict[tuple, dict]:
    """Median-centred Levene test: ANOVA on ``|value - group median|`` (exact medians)."""
    by = list(by)
    present = df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
    med = quantile_lookup(exact_quantiles(present, [value], [0.5], by=[*by, group]), by=[*by, group])
    spark = df.sparkSession
    types = dict(df.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in [*by, group]] + ["__median double"])
    table = [(*k[0], v[0.5]) for k, v in med.items()]
    # One row per (key, group): bounded by the number of groups.
    medians = spark.createDataFrame(table, schema)
    centred = (present.join(F.broadcast(medians), on=[*by, group], how="inner")
               .withColumn("__dev", F.abs(F.col(value) - F.col("__median"))))
    return anova_oneway(centred, group, "__dev", by)


# Distinct values per rank range: ranges are sized so that one window task stays small.
VALUES_PER_RANGE = 1_000_000


def kruskal_wallis(df: DataFrame, group: str, value: str, by: Sequence[str] = (),
                   buckets: int | None = None) -> dict[tuple, dict]:
    """Kruskal-Wallis H test with average ranks for ties and the tie correction.

    Ranks are global within each ``by`` key, yet no task sees all values: values are counted
    per (value, group), the distinct values are cut into ``buckets`` ranges at approximate
    quantiles, each range's total gives a prefix offset, and a running sum within each range
    (a window partitioned by range) finishes the count of smaller values. Without ``buckets``
    the number of ranges grows with the number of distinct values.
    """
    by = list(by)
    present = df.filter(F.col(value).isNotNull() & F.col(group).isNotNull()).select(*by, group, F.col(value).cast("double").alias("__v"))
    per_value_group = present.groupBy(*by, "__v", group).agg(F.count(F.lit(1)).alias("__c"))
    per_value = per_value_group.groupBy(*by, "__v").agg(F.sum("__c").alias("__t")).persist()
    try:
        if buckets is None:
            buckets = max(64, per_value.count() // VALUES_PER_RANGE + 1)
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted({r["value"] for r in approx_quantiles(per_value, ["__v"], probs) if r["value"] is not None})
        splits = [float("-inf")] + cuts + [float("inf")]
        if len(splits) < 3:
            splits = [float("-inf"), float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="__v", outputCol="__b").transform(per_value)
        totals = bucketed.groupBy(*by, "__b").agg(F.sum("__t").alias("__bt")).collect()
        offsets_rows = []
        running: dict = defaultdict(int)
        for r in sorted(totals, key=lambda r: (_key(r, by), r["__b"])):
            k = _key(r, by)
            offsets_rows.append((*k, float(r["__b"]), float(running[k])))
            running[k] += r["__bt"]
        spark = df.sparkSession
        types = dict(present.dtypes)
        schema = ", ".join([f"`{c}` {types[c]}" for c in by] + ["__b double", "__off double"])
        # One row per (key, range): bounded by ``buckets`` times the number of keys.
        offsets = spark.createDataFrame(offsets_rows, schema)
        w = (Window.partitionBy(*by, "__b").orderBy("__v")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = (bucketed.join(F.broadcast(offsets), on=[*by, "__b"], how="inner")
                  .withColumn("__below", F.col("__off") + F.sum("__t").over(w) - F.col("__t"))
                  .withColumn("__rank", F.col("__below") + (F.col("__t").cast("double") + 1.0) / 2.0)
                  .select(*by, "__v", "__rank"))
        sums = (per_value_group.join(ranked, on=[*by, "__v"], how="inner")
                .groupBy(*by, group)
                .agg(F.sum(F.col("__c") * F.col("__rank")).alias("R"), F.sum("__c").alias("n"))
                .collect())
        ties = (per_value.groupBy(*by)
                .agg(F.sum(F.pow(F.col("__t").cast("double"), 3) - F.col("__t")).alias("tie"),
                     F.sum("__t").alias("N"))
                .collect())
    finally:
        per_value.unpersist()
    tie_of = {_key(r, by): (r["tie"], r["N"]) for r in ties}
    per_key: dict = defaultdict(list)
    for r in sums:
        per_key[_key(r, by)].append((r["R"], r["n"]))
    out = {}
    for key, groups in per_key.items():
        tie, n_total = tie_of[key]
        n_total = float(n_total)
        g = len(groups)
        h = 12.0 / (n_total * (n_total + 1.0)) * sum(R * R / n for R, n in groups) - 3.0 * (n_total + 1.0)
        correction = 1.0 - tie / (n_total ** 3 - n_total) if n_total > 1 else 0.0
        stat = h / correction if correction > 0 else None
        df1 = g - 1
        p = chi2_survival(stat, df1) if stat is not None and df1 > 0 else None
        out[key] = {"statistic": stat, "df1": df1, "df2": None, "p_value": p}
    return out


def t_p_value(statistic: Column, degrees: Column) -> Column:
    """Two-sided p-value of Student's t; missing where the statistic is."""

    @F.pandas_udf("double")
    def p_value(statistics: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(t) else t_two_sided(t, df) for t, df in zip(statistics, freedom)], dtype="float64")

    return p_value(statistic, degrees.cast("double"))


def group_mean_tests(df: DataFrame, dimensions: Sequence[str], value: str) -> DataFrame:
    """For every value of each dimension, whether the group's mean differs from that of all rows.

    One pass groups the rows by each dimension on its own, and as a whole. Columns: ``dimension``,
    ``value`` (as a double), ``n``, ``mean_<value>``, ``difference`` from the mean of all rows,
    ``t_statistic`` and its two-sided ``p_value``. Both are null for a single row and where all
    values are equal. Rows without ``value`` are skipped; a missing dimension value is no group.
    """
    rows = df.where(F.col(value).isNotNull())
    kinds = F.array(F.struct(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("double").alias("value")),
                    *(F.struct(F.lit(d).alias("dimension"), F.col(d).cast("double").alias("value")) for d in dimensions))
    each = rows.select(F.col(value).cast("double").alias("y"), F.explode(kinds).alias("of")).select("y", "of.dimension", "of.value")
    each = each.where(F.col("dimension").isNull() | F.col("value").isNotNull())
    groups = each.groupBy("dimension", "value").agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("deviation"),
                                                    (F.min("y") < F.max("y")).alias("varies"))
    whole = groups.where(F.col("dimension").isNull()).select(F.col("mean").alias("mean_of_all"))  # one row
    difference = F.col("mean") - F.col("mean_of_all")
    tested = groups.where(F.col("dimension").isNotNull()).join(F.broadcast(whole)).select(
        "dimension", "value", "n", F.col("mean").alias(f"mean_{value}"), difference.alias("difference"),
        F.when(F.col("varies"), difference / (F.col("deviation") / F.sqrt("n"))).alias("t_statistic"))
    return tested.withColumn("p_value", t_p_value(F.col("t_statistic"), F.col("n") - 1))


def decision_rows(results: dict[tuple, dict], test: str, alpha: float = 0.05) -> list[tuple]:
    """Flatten test results into ``(*key, test, statistic, df1, df2, p_value, reject_null)`` rows."""
    rows = []
    for key in sorted(results, key=lambda k: tuple((x is None, x) for x in k)):
        r = results[key]
        p = r["p_value"]
        rows.append((*key, test, r["statistic"], r["df1"], r["df2"], p, None if p is None else p < alpha))
    return rows
