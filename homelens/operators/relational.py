"""Relational operators: latest rows per key, fact joins, lookup decoding, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(facts: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows of ``facts`` whose ``order_col`` equals the maximum of their ``key`` group.

    Tied rows all survive. Rows with a NULL key or a NULL ``order_col`` never match. Written as a
    per-key maximum matched with the rows by (key, value): the maximum is partially aggregated
    before its shuffle, a hot key's rows spread out by their values, and adaptive execution can
    split those that still crowd one partition. A ranking window (one task per key) could not.
    """
    present = facts.filter(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    latest = present.groupBy(key).agg(F.max(order_col).alias(order_col))
    return present.join(latest, on=[key, order_col], how="left_semi")


def decode_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each ``(lookup, code_column)`` on its code, adding the lookup's other columns.

    A NULL code or a code without a lookup row gives NULL descriptions; no row is added or
    removed as long as codes are unique in each lookup. Spark broadcasts a lookup if its size is
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    out = df
    for lookup, code in lookups:
        out = out.join(lookup, on=code, how="left")
    return out


def first_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (ascending); planned as a top-k, not a full sort."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def align_columns(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full") -> DataFrame:
    """Place two frames side by side by their key columns (an outer join by default)."""
    return left.join(right, on=list(keys), how=how)
