"""Row filters, sparsity handling, imputation and outlier distances."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.operators.quantiles import exact_quantiles, quantile_lookup

_OPERATORS = {
    "<": lambda c, b: c < b, "<=": lambda c, b: c <= b,
    ">": lambda c, b: c > b, ">=": lambda c, b: c >= b,
    "==": lambda c, b: c == b, "!=": lambda c, b: c != b,
}


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without a missing value (NULL or NaN) in any column.

    Each column has a condition of its own. Spark can test it where the column is read, and needn't
    carry the column any further if nothing else uses it.
    """
    floating = {name for name, kind in df.dtypes if kind in ("double", "float")}
    checked = filter_not_null(df, df.columns)
    for c in df.columns:
        if c in floating:
            checked = checked.filter(~F.isnan(c))
    return checked


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is greater than zero (a missing value fails)."""
    return filter_bounds(df, [(c, ">", 0) for c in columns])


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def bounds_condition(rules: Iterable[tuple[str, str, float]]) -> Column:
    """Conjunction of ``(column, operator, bound)`` rules; a NULL fails every rule."""
    cond = None
    for column, op, bound in rules:
        rule = F.coalesce(_OPERATORS[op](F.col(column), F.lit(bound)), F.lit(False))
        cond = rule if cond is None else cond & rule
    return cond if cond is not None else F.lit(True)


def filter_bounds(df: DataFrame, rules: Iterable[tuple[str, str, float]]) -> DataFrame:
    """One filter built from ``(column, operator, bound)`` rules."""
    return df.filter(bounds_condition(rules))


def segment_subset(df: DataFrame, column: str, value, drop: Sequence[str] = ()) -> DataFrame:
    """Rows of one segment (``column == value``), optionally without some columns."""
    return df.filter(F.col(column) == F.lit(value)).drop(*drop)


def _round_half_even(x: float) -> int:
    return int(round(x))


def drop_sparse_columns(df: DataFrame, limit: float, keep: Sequence[str] = ()) -> DataFrame:
    """Keep columns with at least ``round(limit * rows)`` present values (``keep`` always stays).

    Fit: one aggregate of per-column counts (a single small row reaches the driver).
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    threshold = _round_half_even(limit * counts["__rows"])
    kept = [c for c in df.columns if c in keep or counts[c] >= threshold]
    return df.select(*kept)


def drop_sparse_rows(df: DataFrame, limit: float, exclude: Sequence[str] = (),
                     row_limit: float | None = None) -> DataFrame:
    """Keep rows with at least ``round(limit * columns)`` present values among non-excluded columns.

    ``row_limit`` overrides ``limit`` for this step; by default one limit serves both steps.
    """
    share = limit if row_limit is None else row_limit
    subset = [c for c in df.columns if c not in set(exclude)]
    threshold = _round_half_even(share * len(subset))
    if threshold <= 0:
        return df
    return df.dropna(thresh=threshold, subset=subset)


def fill_values(df: DataFrame, values: dict[str, object], cast: dict[str, str] | None = None) -> DataFrame:
    """``coalesce`` each column with its fill value; present values never change."""
    cast = cast or {}
    exprs = {}
    for c, v in values.items():
        target = cast.get(c)
        base = F.col(c).cast(target) if target else F.col(c)
        exprs[c] = base if v is None else F.coalesce(base, F.lit(v).cast(target) if target else F.lit(v))
    return df.withColumns(exprs)


def median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) of ``columns``."""
    rows = exact_quantiles(df, columns, [0.5])
    return {r["column"]: r["value"] for r in rows}


def mode_values(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent present value of each column; the smallest value wins a tie.

    Counts are a distributed aggregate per (column, value); only the winners reach the driver.
    """
    out = {}
    for c in columns:
        best = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
                .orderBy(F.desc("__n"), F.asc(c)).limit(1).collect())
        out[c] = best[0][c] if best else None
    return out


def mean_values(df: DataFrame, columns: Sequence[str], round_to_whole: Sequence[str] = ()) -> dict[str, float | None]:
    """Means of ``columns`` in one aggregate; those in ``round_to_whole`` rounded half to even."""
    whole = set(round_to_whole)
    row = df.agg(*[(F.bround(F.avg(c), 0) if c in whole else F.avg(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_by_strategy(df: DataFrame, median: Sequence[str], mean: Sequence[str],
                       rounded_mean: Sequence[str]) -> DataFrame:
    """Fill gaps with whole-table statistics, one strategy per column; filled columns become double."""
    fills = {}
    fills.update(median_values(df, median))
    fills.update(mean_values(df, list(mean) + list(rounded_mean), round_to_whole=rounded_mean))
    return fill_values(df, fills, cast={c: "double" for c in fills})


def impute_from_train(df: DataFrame, split_col: str, train_value: str, median: Sequence[str] = (),
                      mode: Sequence[str] = (), per_split_mean: Sequence[str] = ()) -> DataFrame:
    """Fill gaps after a split: train medians and modes for every split, each split's own means.

    Medians and modes are fitted on the train rows only. Means are fitted per split (one grouped
    aggregate) and joined back on the split label, which has a handful of values.
    """
    train = df.filter(F.col(split_col) == F.lit(train_value))
    out = df
    if median:
        medians = median_values(train, median)
        out = fill_values(out, medians, cast={c: "double" for c in median})
    if mode:
        out = fill_values(out, mode_values(train, mode))
    if per_split_mean:
        means = (df.groupBy(split_col)
                 .agg(*[F.avg(c).alias(f"__mean_{c}") for c in per_split_mean]))
        out = (out.join(F.broadcast(means), on=split_col, how="left")
               .withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in per_split_mean})
               .drop(*[f"__mean_{c}" for c in per_split_mean]))
    return out


def upper_fences(df: DataFrame, columns: Sequence[str], k: float) -> dict[str, float | None]:
    """Upper fence ``Q3 + k * (Q3 - Q1)`` of each column (exact interpolated quartiles)."""
    rows = exact_quantiles(df, columns, [0.25, 0.75])
    q = quantile_lookup(rows)
    out = {}
    for c in columns:
        q1, q3 = q[((), c)].get(0.25), q[((), c)].get(0.75)
        out[c] = None if q1 is None or q3 is None else q3 + k * (q3 - q1)
    return out


def outlier_distance(column: str, fence: float | None) -> Column:
    """``max(x - fence, 0)``; a missing value (or a column without values) stays missing."""
    if fence is None:
        return F.lit(None).cast("double")
    x = F.col(column).cast("double")
    return F.when(x.isNotNull(), F.greatest(x - F.lit(fence), F.lit(0.0)))


def add_upper_outlier_columns(df: DataFrame, columns: Sequence[str], k: float,
                              suffix: str = "_outliers") -> DataFrame:
    """Add ``<col>_outliers`` for every listed column; all fences come from one quantile job."""
    fences = upper_fences(df, columns, k)
    return df.withColumns({f"{c}{suffix}": outlier_distance(c, fences[c]) for c in columns})
