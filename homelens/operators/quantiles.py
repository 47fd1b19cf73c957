"""Exact and approximate quantiles that stay distributed at any size.

Exact quantiles interpolate linearly between order statistics (position ``p * (n - 1)`` of the
``n`` sorted values), the convention of the common data-frame libraries.

Spark's exact ``percentile`` aggregate merges every distinct value of a group in one task. Here
the wanted ranks are closed in on by counting: all values of a column are sorted into a fixed number
of ranges, and the range that holds a rank is divided anew, until it holds one value or so few that
they can be listed. Doubles are counted by their bits, which sort like the numbers, so a few
passes reach the last digit whatever the values are. The driver gets a fixed number of counts for
each column, group and rank.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_ACCURACY = 10_000
# Ranges into which one pass divides the surroundings of a rank; no more values are ever listed.
RANGES = 512
# Rows that a task counts at a time.
BLOCK_ROWS = 200_000
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def _long_form(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to rows ``(by..., __col, __val)``, dropping NULLs (no shuffle)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns])
    return (df.select(*[F.col(b) for b in by], F.explode(pairs).alias("__p"))
            .select(*[F.col(b) for b in by], F.col("__p.c").alias("__col"), F.col("__p.v").alias("__val"))
            .filter(F.col("__val").isNotNull()))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = _MIN_ACCURACY) -> list[dict]:
    """Approximate quantiles: each result is an input value whose rank is within ``n / accuracy``.

    Returns rows ``{**group, "column", "p", "value"}``; ``value`` is None for an empty column.
    """
    by = list(by)
    long = _long_form(df, columns, by)
    rows = (long.groupBy(*by, "__col")
            .agg(F.percentile_approx("__val", list(probs), accuracy).alias("q"))
            .collect())
    found = {(tuple(r[b] for b in by), r["__col"]): r["q"] for r in rows}
    groups = sorted({g for g, _ in found}, key=lambda t: tuple((x is None, x) for x in t)) if by else [()]
    out = []
    for g in groups:
        for c in columns:
            q = found.get((g, c))
            for i, p in enumerate(probs):
                out.append({**dict(zip(by, g)), "column": c, "p": p, "value": None if q is None else q[i]})
    return out


def _codes(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the doubles ``values``; of both zeros only the positive one occurs."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(_MOST))


def _value(code: int) -> float:
    return float(np.array([code ^ (_MOST if code < 0 else 0)], dtype=np.int64).view(np.float64)[0])


@dataclass
class _Span:
    """Codes from ``low`` to ``high`` with ``before`` smaller ones below; ``ranks`` are looked for inside."""
    low: int = _LEAST
    high: int = _MOST
    before: int = 0
    listed: bool = False
    ranks: list[int] = field(default_factory=list)

    def edges(self) -> np.ndarray:
        """Where each range after the first one begins."""
        width = (self.high - self.low) // RANGES + 1
        return np.array(range(self.low + width, self.high + 1, width), dtype=np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in blocks of about ``BLOCK_ROWS``: what a block costs hardly depends on its rows."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _counted(df: DataFrame, columns: Sequence[str], spans: dict[tuple[int, int], list[_Span]]) -> dict[tuple, list[tuple]]:
    """For each (group, column, span), its ranges as sorted (lowest code, highest code, count)."""
    edges = {key: [None if s.listed else s.edges() for s in own] for key, own in spans.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _blocks(batches):
            parts = []
            for group, part in batch.groupby("group"):
                for c in range(len(columns)):
                    if (group, c) not in spans:
                        continue
                    values = part[f"v{c}"].to_numpy(dtype=float)
                    codes = _codes(values[~np.isnan(values)])
                    for k, (span, inner) in enumerate(zip(spans[group, c], edges[group, c])):
                        inside = np.sort(codes[(codes >= span.low) & (codes <= span.high)])
                        if not len(inside):
                            continue
                        if span.listed:
                            start = np.flatnonzero(np.concatenate([[True], inside[1:] != inside[:-1]]))
                            place = inside[start]
                        else:
                            cuts = np.concatenate([[0], np.searchsorted(inside, inner)])
                            place = np.flatnonzero(np.diff(np.append(cuts, len(inside))))
                            start = cuts[place]
                        end = np.append(start[1:], len(inside))
                        parts.append(np.stack([*np.broadcast_arrays(group, c, k, place), end - start, inside[start], inside[end - 1]]))
            if parts:  # one frame for all, since each frame costs more than its rows
                yield pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["group", "c", "k", "place", "n", "low", "high"])

    counts = (df.mapInPandas(count, "group long, c int, k int, place long, n long, low long, high long")
              .groupBy("group", "c", "k", "place").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    out: dict[tuple, list[tuple]] = defaultdict(list)
    for r in counts.collect():
        out[r["group"], r["c"], r["k"]].append((r["low"], r["high"], r["n"]))
    return {key: sorted(ranges) for key, ranges in out.items()}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> list[dict]:
    """Exact interpolated quantiles per (group, column).

    Returns rows ``{**group, "column", "p", "value"}``; ``value`` is None for a column without
    values in that group. Missing values and NaN are ignored. There should be few groups, since
    the driver keeps the ranks of each.
    """
    by = list(by)
    number = F.xxhash64(*(c for b in by for c in (F.col(b).isNull(), F.col(b)))) if by else F.lit(0).cast("long")
    numbered = df.select(*by, number.alias("group"), *(F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns))).persist()
    try:
        groups = {r["group"]: tuple(r[b] for b in by) for r in numbered.select("group", *by).distinct().collect()} if by else {0: ()}
        rows = numbered.select("group", *(f"v{i}" for i in range(len(columns))))
        spans = {(g, c): [_Span()] for g in groups for c in range(len(columns))}
        found: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
        sizes: dict[tuple[int, int], int] = {}
        while spans:
            counts, closer = _counted(rows, columns, spans), defaultdict(list)
            for (g, c), own in spans.items():
                for k, span in enumerate(own):
                    ranges = counts.get((g, c, k), [])
                    if (g, c) not in sizes:  # the first pass tells how many values there are
                        n = sizes[g, c] = sum(r[2] for r in ranges)
                        span.ranks = sorted({f(p * (n - 1)) for p in probs for f in (math.floor, math.ceil)}) if n else []
                    before = span.before
                    for low, high, n in ranges:
                        ranks = [r for r in span.ranks if before <= r < before + n]
                        if low == high:
                            found[g, c].update((r, _value(low)) for r in ranks)
                        elif ranks:
                            closer[g, c].append(_Span(low, high, before, n <= RANGES, ranks))
                        before += n
            spans = dict(closer)
    finally:
        numbered.unpersist()

    out = []
    for g, key in sorted(groups.items(), key=lambda item: tuple((x is None, x) for x in item[1])):
        for c, column in enumerate(columns):
            for p in probs:
                at, values = p * (sizes[g, c] - 1), found[g, c]
                low = values.get(math.floor(at))
                value = None if low is None else low + (at - math.floor(at)) * (values[math.ceil(at)] - low)
                out.append({**dict(zip(by, key)), "column": column, "p": p, "value": value})
    return out


def quantile_lookup(rows: list[dict], by: Sequence[str] = ()) -> dict:
    """Index quantile rows as ``{(group tuple, column): {p: value}}``."""
    out: dict = defaultdict(dict)
    for r in rows:
        out[(tuple(r[b] for b in by), r["column"])][r["p"]] = r["value"]
    return out
