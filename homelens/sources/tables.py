"""Reading the source tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. On entry NaN doubles become NULL
and, for fact tables whose repeated rows are copies of one record, copies are removed by key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homelens.functions.columns import nan_to_null


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with NaN turned into NULL. Filters and projections still reach the scan."""
    return nan_to_null(spark.read.parquet(table_path(root, name)))


def read_deduplicated(spark: SparkSession, root: str, name: str, key: str | list[str]) -> DataFrame:
    """Read a table whose rows that share ``key`` are identical copies, keeping one copy.

    Only the key is compared: cheaper to shuffle than whole rows, and equivalent for copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return read_table(spark, root, name).dropDuplicates(keys)
