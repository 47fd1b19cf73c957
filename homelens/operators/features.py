"""Feature work: derived columns, indicators, labels, seeded splits, min-max scaling, polynomials."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.functions.columns import first_match_label, indicator, safe_divide


def rescale(df: DataFrame, divisors: dict[str, float]) -> DataFrame:
    """Divide columns by constants (e.g. millionths of a degree to degrees); result is double."""
    return df.withColumns({c: F.col(c).cast("double") / F.lit(float(d)) for c, d in divisors.items()})


def derive(df: DataFrame, definitions: Sequence[tuple[str, tuple]]) -> DataFrame:
    """Add derived columns. Kinds:

    * ``("ratio", a, b)``        -> a / b, NULL when b is zero or missing;
    * ``("scale", a, d)``        -> a / d for a constant d;
    * ``("minus_from", k, a)``   -> k - a (keeps an integer column integer).
    """
    exprs = {}
    for name, spec in definitions:
        kind = spec[0]
        if kind == "ratio":
            exprs[name] = safe_divide(F.col(spec[1]).cast("double"), F.col(spec[2]).cast("double"))
        elif kind == "scale":
            exprs[name] = F.col(spec[1]).cast("double") / F.lit(float(spec[2]))
        elif kind == "minus_from":
            exprs[name] = F.lit(spec[1]) - F.col(spec[2])
        else:
            raise ValueError(f"unknown derivation {kind!r}")
    return df.withColumns(exprs)


def indicators(df: DataFrame, column: str, levels: Sequence[tuple[object, str]]) -> DataFrame:
    """One 0/1 column per ``(value, name)`` level; a missing or other value gives 0 everywhere."""
    return df.withColumns({name: indicator(column, value) for value, name in levels})


def label_codes(column: str, mapping: Sequence[tuple[object, str]], default: str) -> Column:
    """Map codes to labels; the first matching code wins, anything else gets ``default``."""
    return first_match_label(column, mapping, default)


def fit_levels(df: DataFrame, column: str, max_levels: int = 10_000) -> list:
    """Sorted distinct non-null values of a category column, fitted once.

    The number of levels becomes the number of output columns, so it is bounded: a column with
    more than ``max_levels`` values is refused rather than collected.
    """
    levels = [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct()
              .limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(levels)


def one_hot_append(df: DataFrame, column: str, levels: Sequence | None = None, prefix: str = "") -> DataFrame:
    """Append one 0/1 column per level, named after the level; the source column stays.

    Levels are sorted and fitted once (or given); a missing value gives all zeros and a value
    not among the levels also gives zeros.
    """
    levels = fit_levels(df, column) if levels is None else list(levels)
    return df.withColumns({f"{prefix}{lv}": indicator(column, lv) for lv in levels})


def one_hot_replace(df: DataFrame, columns: Sequence[str], levels: dict[str, Sequence] | None = None) -> DataFrame:
    """Replace each column by ``<col>_<level>`` indicators (levels fitted once unless given)."""
    out = df
    for c in columns:
        lv = (levels or {}).get(c) or fit_levels(df, c)
        out = out.withColumns({f"{c}_{v}": indicator(c, v) for v in lv}).drop(c)
    return out


@dataclass(frozen=True)
class SplitSpec:
    """A seeded, unstratified three-way split: ``test`` share first, then ``validate`` of the rest."""
    test: float
    validate: float
    seed: int

    @property
    def shares(self) -> dict[str, float]:
        rest = 1.0 - self.test
        return {"train": rest * (1 - self.validate), "validate": rest * self.validate, "test": self.test}


def split_uniform(keys: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the row's key: the first 32 bits of
    ``md5('<seed>:<key1>:<key2>...')``. It depends on nothing but the row, so a split built on it
    is the same however the data is partitioned or ordered."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def split_label(keys: Sequence[str], spec: SplitSpec) -> Column:
    """'test' for the first ``test`` share, 'validate' for ``validate`` of the rest, else 'train'."""
    u = split_uniform(keys, spec.seed)
    cut = spec.test + (1.0 - spec.test) * spec.validate
    return (F.when(u < F.lit(spec.test), F.lit("test"))
            .when(u < F.lit(cut), F.lit("validate"))
            .otherwise(F.lit("train")))


def three_way_split(df: DataFrame, spec: SplitSpec, keys: Sequence[str], column: str = "split") -> DataFrame:
    """Add a ``split`` column (train / validate / test) from the seeded key hash; no shuffle."""
    return df.withColumn(column, split_label(keys, spec))


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column in one aggregate."""
    if not columns:
        return {}
    row = df.agg(*[F.min(c).cast("double").alias(f"min_{i}") for i, c in enumerate(columns)],
                 *[F.max(c).cast("double").alias(f"max_{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"min_{i}"], row[f"max_{i}"]) for i, c in enumerate(columns)}


def min_max_expr(column: str, low: float | None, high: float | None) -> Column:
    """``(x - low) / (high - low)`` without clipping; a zero range gives 0, a missing x stays missing."""
    x = F.col(column).cast("double")
    if low is None or high is None:
        return F.lit(None).cast("double")
    span = high - low
    if span == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(low)) / F.lit(span)


def apply_min_max(df: DataFrame, bounds: dict[str, tuple], suffix: str = "_scaled") -> DataFrame:
    """Add ``<col><suffix>`` for each fitted column (an empty suffix replaces the column)."""
    return df.withColumns({f"{c}{suffix}": min_max_expr(c, lo, hi) for c, (lo, hi) in bounds.items()})


def min_max_scale(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None,
                  suffix: str = "_scaled") -> DataFrame:
    """Min-max scale ``columns`` with bounds fitted on ``fit_on`` (default: ``df`` itself)."""
    bounds = fit_min_max(fit_on if fit_on is not None else df, columns)
    return apply_min_max(df, bounds, suffix)


def polynomial_terms(columns: Sequence[str]) -> list[tuple[str, list[str]]]:
    """Degree-2 terms in the usual order: bias, linear terms, then x*y with x at or before y."""
    terms: list[tuple[str, list[str]]] = [("bias", [])]
    terms += [(c, [c]) for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            terms.append((f"{a}_x_{b}", [a, b]))
    return terms


def polynomial_features(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Named degree-2 expansion columns in one projection (plus the ``keep`` columns)."""
    exprs = []
    for name, factors in polynomial_terms(columns):
        if not factors:
            e = F.lit(1.0)
        else:
            e = F.col(factors[0]).cast("double")
            for f in factors[1:]:
                e = e * F.col(f).cast("double")
        exprs.append(e.alias(name))
    return df.select(*[F.col(k) for k in keep], *exprs)
