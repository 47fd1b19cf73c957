"""The bounded tables behind charts. Output size depends on bins, grid points or groups,
never on the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelens.functions.columns import equal_width_bin
from homelens.operators.quantiles import exact_quantiles, quantile_lookup


def histogram(df: DataFrame, value: str, max_bins: int = 50) -> DataFrame:
    """Density histogram with Freedman-Diaconis bin width ``2 * IQR * n^(-1/3)``.

    bins = ceil((max - min) / h), or floor(sqrt(n)) when h is 0, then clipped to [1, max_bins].
    One row per bin (empty bins included): bin, lower, upper, count, density.
    """
    spark = df.sparkSession
    present = df.filter(F.col(value).isNotNull())
    stats = present.agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    q = quantile_lookup(exact_quantiles(present, [value], [0.25, 0.75]))[((), value)]
    h = 2.0 * (q[0.75] - q[0.25]) * n ** (-1.0 / 3.0)
    bins = math.ceil((hi - lo) / h) if h > 0 else math.floor(math.sqrt(n))
    bins = int(max(1, min(max_bins, bins)))
    width = (hi - lo) / bins if hi > lo else 1.0
    counts = (present.select(equal_width_bin(F.col(value), lo, hi, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(F.broadcast(counts), on="bin", how="left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi))
                    .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .withColumn("density", F.col("count") / F.lit(float(n) * width)))


def kernel_density(df: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points from min - 3b to max + 3b, with Scott's
    bandwidth ``b = s * n^(-1/5)``.

    All grid points are evaluated in one aggregate with one accumulator per point, so no row is
    replicated and no cross join is needed.
    """
    spark = df.sparkSession
    present = df.filter(F.col(value).isNotNull())
    st = present.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("s"),
                     F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    schema = "point int, x double, density double"
    if not st["n"] or st["s"] is None or st["s"] == 0:
        return spark.createDataFrame([], schema)
    b = st["s"] * st["n"] ** (-0.2)
    start, stop = st["lo"] - 3 * b, st["hi"] + 3 * b
    grid = [start + (stop - start) * i / (points - 1) for i in range(points)]
    norm = 1.0 / (b * math.sqrt(2 * math.pi))
    v = F.col(value)
    aggs = [F.avg(F.exp(-0.5 * ((F.lit(x) - v) / F.lit(b)) ** 2)).alias(f"d{i}") for i, x in enumerate(grid)]
    row = present.agg(*aggs).first()
    return spark.createDataFrame([(i, x, row[f"d{i}"] * norm) for i, x in enumerate(grid)], schema)


def boxplot_stats(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers at the furthest values within ``k * IQR``, outliers."""
    spark = df.sparkSession
    present = df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
    q = quantile_lookup(exact_quantiles(present, [value], [0.25, 0.5, 0.75], by=[group]), by=[group])
    gtype = dict(df.dtypes)[group]
    rows = []
    for (g,), c in [(key[0], key[1]) for key in q]:
        qs = q[((g,), c)]
        q1, q3 = qs[0.25], qs[0.75]
        rows.append((g, q1, qs[0.5], q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)))
    # One row per group.
    fences = spark.createDataFrame(rows, f"`{group}` {gtype}, q1 double, median double, q3 double, "
                                         "__lo double, __hi double")
    v = F.col(value)
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    return (present.join(F.broadcast(fences), on=group, how="inner")
            .groupBy(group, "q1", "median", "q3")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.when(inside, v)).alias("whisker_low"),
                 F.max(F.when(inside, v)).alias("whisker_high"),
                 F.count_if(~inside).alias("n_outliers"))
            .select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"))


def mean_interval(df: DataFrame, group: str, value: str, z: float = 1.96) -> DataFrame:
    """Per group: n, mean and the normal interval ``mean -/+ z * s / sqrt(n)`` (NULL for n < 2)."""
    half = F.lit(z) * F.stddev_samp(value) / F.sqrt(F.count(value))
    return (df.filter(F.col(value).isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), half.alias("__half"))
            .select(group, "n", F.col("mean").alias(f"mean_{value}"),
                    F.when(F.col("n") >= 2, F.col("mean") - F.col("__half")).alias("lower"),
                    F.when(F.col("n") >= 2, F.col("mean") + F.col("__half")).alias("upper")))


def group_summaries(df: DataFrame, by: Sequence[str], columns: Sequence[str], k: float = 1.5, z: float = 1.96) -> DataFrame:
    """For each group and column: the mean with its normal interval, and the box-plot figures.

    Columns: ``by``, ``column``, ``n``, ``mean``, ``lower`` and ``upper`` (NULL for n < 2), ``q1``,
    ``median``, ``q3``, the whiskers at the furthest values within ``k * IQR``, ``n_outliers``, the sample
    ``deviation`` and whether the values vary. Missing values are skipped, and a column without any
    has no row. There should be few groups, as for :func:`exact_quantiles`.
    """
    by = list(by)
    quartiles = quantile_lookup(exact_quantiles(df, columns, [0.25, 0.5, 0.75], by=by), by=by)
    rows = [(*group, column, q[0.25], q[0.5], q[0.75], q[0.25] - k * (q[0.75] - q[0.25]), q[0.75] + k * (q[0.75] - q[0.25]))
            for (group, column), q in quartiles.items() if q[0.5] is not None]
    types = dict(df.dtypes)
    fences = df.sparkSession.createDataFrame(rows, ", ".join(
        [*(f"`{b}` {types[b]}" for b in by), "column string", *(f"{c} double" for c in ("q1", "median", "q3", "lowest", "highest"))]))
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns))
    values = df.select(*by, F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"f.{c}")) for c in (*by, "column")]
    value, inside = F.col("value"), F.col("value").between(F.col("lowest"), F.col("highest"))
    summary = (values.alias("v").join(F.broadcast(fences).alias("f"), same)
               .groupBy(*(f"v.{c}" for c in (*by, "column")), "q1", "median", "q3")
               .agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("deviation"),
                    (F.min(value) < F.max(value)).alias("varies"), F.min(F.when(inside, value)).alias("whisker_low"),
                    F.max(F.when(inside, value)).alias("whisker_high"), F.count_if(~inside).alias("n_outliers")))
    half = F.when(F.col("n") >= 2, z * F.col("deviation") / F.sqrt("n"))
    return summary.select(*by, "column", "n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"),
                          "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "deviation", "varies")


def scatter_bins(df: DataFrame, x: str, y: str, value: str, facet: str, bins: int = 100) -> DataFrame:
    """Counts and mean ``value`` per (facet, x bin, y bin) over equal-width bins of the full ranges."""
    r = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if r["x0"] is None or r["y0"] is None:
        return df.sparkSession.createDataFrame(
            [], f"`{facet}` {dict(df.dtypes)[facet]}, __xb int, __yb int, rows bigint, __mean double")
    return (df.select(facet, equal_width_bin(F.col(x), r["x0"], r["x1"], bins).alias("__xb"),
                      equal_width_bin(F.col(y), r["y0"], r["y1"], bins).alias("__yb"), value)
            .filter(F.col("__xb").isNotNull() & F.col("__yb").isNotNull())
            .groupBy(facet, "__xb", "__yb")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("__mean")))


def strip_sample(df: DataFrame, group: str, keys: Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """Up to ``n`` rows per group, picked by a hash of the key: repeatable and blind to values.

    The rank filter is planned as a per-partition group limit before the shuffle, so a hot
    group sends at most ``n`` rows per map task, never all of its rows.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    w = Window.partitionBy(group).orderBy(order, *[F.col(k) for k in keys])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")
