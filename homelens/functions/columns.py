"""Column-level helpers shared by the operators. All are native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, so that NaN and NULL mean one thing: missing."""
    exprs = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs[field.name] = F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
    return df.withColumns(exprs) if exprs else df


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division where a zero divisor gives NULL instead of an error or an infinity."""
    return F.try_divide(F.col(numerator) if isinstance(numerator, str) else numerator,
                        F.col(denominator) if isinstance(denominator, str) else denominator)


def first_match_label(column: str, mapping: Sequence[tuple[object, str]], default: str) -> Column:
    """``CASE`` over ``(value, label)`` pairs; the first match wins, anything else gets ``default``."""
    expr = None
    for value, label in mapping:
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def indicator(column: str, value: object) -> Column:
    """1 where ``column`` equals ``value`` exactly, else 0 (also when the column is NULL)."""
    return F.col(column).eqNullSafe(F.lit(value)).cast("int")


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Squared Euclidean distance from the row's ``columns`` to a fixed ``point``."""
    total = None
    for name, coord in zip(columns, point):
        term = (F.col(name) - F.lit(float(coord))) * (F.col(name) - F.lit(float(coord)))
        total = term if total is None else total + term
    return total


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """0-based bin of ``value`` among ``bins`` equal-width bins over [low, high].

    A value on an inner edge goes to the upper bin and ``high`` itself goes to the last bin.
    A zero-width range puts everything in bin 0.
    """
    if high <= low:
        return F.when(value.isNotNull(), F.lit(0))
    width = (high - low) / bins
    raw = F.floor((value - F.lit(low)) / F.lit(width)).cast("int")
    # The quotient can round across an edge, so the edges themselves decide.
    raw = (raw - (value < F.lit(low) + raw * F.lit(width)).cast("int")
           + (value >= F.lit(low) + (raw + 1) * F.lit(width)).cast("int"))
    return F.when(value.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
