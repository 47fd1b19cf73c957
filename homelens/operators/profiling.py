"""Profiling reports. Each report is one (or two) aggregate passes; results are sized by columns,
levels or groups, never by rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelens.operators.quantiles import approx_quantiles, exact_quantiles, quantile_lookup


def _null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    return row["__rows"], {c: row[f"n{i}"] for i, c in enumerate(df.columns)}


def _null_count_frame(df: DataFrame) -> DataFrame:
    """Rows ``(position, column_name, null_count, rows)`` from one aggregate, unpivoted on Spark."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               F.col(f"n{i}").cast("long").alias("null_count")) for i, c in enumerate(cols)])
    return agg.select(F.col("__rows").alias("rows"), F.explode(pairs).alias("p")).select(
        "p.position", "p.column_name", "p.null_count", "rows")


def missing_by_column(df: DataFrame) -> DataFrame:
    """Per column: ``num_rows_missing`` and ``pct_rows_missing`` (a fraction from 0 to 1)."""
    counts = _null_count_frame(df)
    return counts.select("column_name", F.col("null_count").alias("num_rows_missing"),
                         F.try_divide(F.col("null_count").cast("double"), F.col("rows")).alias("pct_rows_missing"))


def completeness_report(df: DataFrame) -> DataFrame:
    """Per column: null count; present count and percent (3 places, half to even) when any is missing."""
    counts = _null_count_frame(df)
    has_nulls = F.col("null_count") > 0
    present = F.col("rows") - F.col("null_count")
    return counts.select(
        "column_name", "null_count",
        F.when(has_nulls, present).otherwise(F.lit(0)).cast("long").alias("present_count"),
        F.when(has_nulls, F.bround(F.try_divide(present.cast("double"), F.col("rows")) * 100, 3))
        .otherwise(F.lit(0.0)).alias("present_pct"))


def missing_by_row(df: DataFrame) -> DataFrame:
    """Histogram of missing columns per row: ``num_cols_missing``, ``pct_cols_missing`` (0-100), ``num_rows``."""
    n_cols = len(df.columns)
    missing = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (df.select(missing.alias("num_cols_missing"))
            .groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows"))
            .select(F.col("num_cols_missing").cast("int"),
                    (F.col("num_cols_missing") / F.lit(float(n_cols)) * 100).alias("pct_cols_missing"),
                    "num_rows"))


def table_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name, non-null count, row and column counts."""
    counts = _null_count_frame(df)
    types = dict(df.dtypes)
    spark = df.sparkSession
    type_rows = spark.createDataFrame([(c, types[c]) for c in df.columns], "column_name string, data_type string")
    return (counts.join(F.broadcast(type_rows), on="column_name", how="inner")
            .select(F.col("position").cast("int"), "column_name", "data_type",
                    (F.col("rows") - F.col("null_count")).alias("non_null_count"),
                    F.col("rows").alias("row_count"),
                    F.lit(len(df.columns)).cast("int").alias("column_count")))


def null_count_ranking(df: DataFrame) -> DataFrame:
    """Columns ordered by null count, most first (name breaks ties), with their 1-based place."""
    counts = _null_count_frame(df)
    # One row per column: a global ordering over a handful of rows.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "column_name", "null_count")


def value_counts(df: DataFrame, column: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null value, with ``position`` by count descending, then value ascending."""
    from pyspark.sql import Window
    counted = (df.filter(F.col(column).isNotNull())
               .groupBy(column, *extra).agg(F.count(F.lit(1)).alias("rows")))
    w = Window.orderBy(F.desc("rows"), F.asc(column))
    return counted.withColumn("position", F.row_number().over(w).cast("int"))


def _moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> list:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count_{i}"), F.avg(x).alias(f"mean_{i}"),
                 F.stddev_samp(x).alias(f"std_{i}"), F.min(x).alias(f"min_{i}"), F.max(x).alias(f"max_{i}")]
    return (df.groupBy(*by) if by else df.groupBy()).agg(*aggs).collect()


def describe(df: DataFrame, columns: Sequence[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per column.

    Moments come from one aggregate. Quartiles are exact interpolated ones (two distributed
    passes) or, with ``approximate``, sketch estimates from the same kind of pass.
    """
    spark = df.sparkSession
    row = _moments(df, columns)[0]
    probs = [0.25, 0.5, 0.75]
    qrows = (approx_quantiles(df, columns, probs, accuracy=accuracy) if approximate
             else exact_quantiles(df, columns, probs))
    q = quantile_lookup(qrows)
    out = []
    for i, c in enumerate(columns):
        qs = q[((), c)]
        std = row[f"std_{i}"] if row[f"count_{i}"] >= 2 else None
        out.append((c, row[f"count_{i}"], row[f"mean_{i}"], std, row[f"min_{i}"],
                    qs.get(0.25), qs.get(0.5), qs.get(0.75), row[f"max_{i}"]))
    schema = ("column_name string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    return spark.createDataFrame(out, schema=schema)


def column_quantiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """q1, q3 (exact, interpolated) and iqr per column; all NULL for a column without values."""
    spark = df.sparkSession
    q = quantile_lookup(exact_quantiles(df, columns, [0.25, 0.75]))
    out = []
    for c in columns:
        q1, q3 = q[((), c)].get(0.25), q[((), c)].get(0.75)
        out.append((c, q1, q3, None if q1 is None or q3 is None else q3 - q1))
    return spark.createDataFrame(out, "column_name string, q1 double, q3 double, iqr double")


def group_means(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Mean of every listed column per group, as long rows ``(group, column_name, mean)``."""
    wide = df.groupBy(group).agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"))
                      for i, c in enumerate(columns)])
    return wide.select(group, F.explode(pairs).alias("p")).select(group, "p.column_name", "p.mean")


def group_profile(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per group: ``<col>_mean``, ``_median`` (exact), ``_std`` (sample), ``_min``, ``_max``."""
    spark = df.sparkSession
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_std"),
                 F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
    stats = df.groupBy(group).agg(*aggs)
    med = quantile_lookup(exact_quantiles(df, columns, [0.5], by=[group]), by=[group])
    gtype = dict(df.dtypes)[group]
    rows = []
    groups = {k[0][0] for k in med}
    for g in groups:
        rows.append((g, *[med[((g,), c)].get(0.5) for c in columns]))
    medians = spark.createDataFrame(rows, ", ".join([f"`{group}` {gtype}"] + [f"`{c}_median` double" for c in columns]))
    joined = stats.join(F.broadcast(medians), on=group, how="left")
    order = [group] + [f"{c}_{s}" for c in columns for s in ("mean", "median", "std", "min", "max")]
    return joined.select(*order)


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every pair (col_a after col_b in ``columns`` order) over pairwise-complete rows.

    Two aggregates. The first gives each column's count and mean. In the second, a pair of
    complete columns needs one sum of products centred on those exact means (plus one sum of
    squares per column); only a pair touching a column with gaps uses the heavier ``regr_*``
    sums over its own complete rows. r is NULL for a constant column or fewer than two rows.
    """
    spark = df.sparkSession
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[:i]]
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, r double")
    x = {c: F.col(c).cast("double") for c in columns}
    first = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count(x[c]).alias(f"n{i}") for i, c in enumerate(columns)],
                   *[F.avg(x[c]).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[(F.min(x[c]) == F.max(x[c])).alias(f"same{i}") for i, c in enumerate(columns)]).first()
    rows = first["__rows"]
    constant = {c for i, c in enumerate(columns) if first[f"same{i}"]}  # rounding would leave them a tiny spread
    complete = {c for i, c in enumerate(columns) if first[f"n{i}"] == rows}
    mean = {c: first[f"m{i}"] for i, c in enumerate(columns)}
    centred = {c: x[c] - F.lit(mean[c]) for c in complete if mean[c] is not None}
    aggs = [F.sum(centred[c] * centred[c]).alias(f"ss{columns.index(c)}") for c in centred]
    for k, (a, b) in enumerate(pairs):
        if a in centred and b in centred:
            aggs.append(F.sum(centred[a] * centred[b]).alias(f"sxy{k}"))
        else:
            aggs += [F.regr_count(x[a], x[b]).alias(f"n{k}"), F.regr_sxy(x[a], x[b]).alias(f"sxy{k}"),
                     F.regr_sxx(x[a], x[b]).alias(f"sxx{k}"), F.regr_syy(x[a], x[b]).alias(f"syy{k}")]
    # One row of sums, bounded by the number of column pairs; r is finished from it.
    wide = df.agg(*aggs).first()
    out = []
    for k, (a, b) in enumerate(pairs):
        if a in centred and b in centred:
            n, sxx, syy = rows, wide[f"ss{columns.index(b)}"], wide[f"ss{columns.index(a)}"]
        else:
            n, sxx, syy = wide[f"n{k}"], wide[f"sxx{k}"], wide[f"syy{k}"]
        sxy = wide[f"sxy{k}"]
        r = None
        if n is not None and n >= 2 and not {a, b} & constant and sxx is not None and syy is not None and sxx * syy > 0:
            r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        out.append((a, b, r))
    return spark.createDataFrame(out, "col_a string, col_b string, r double")
