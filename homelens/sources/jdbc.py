"""Relational-database sources: a SQL query or a whole keyed table, read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.columns import nan_to_null


def _bounds(spark: SparkSession, url: str, source: str, column: str, properties: dict) -> tuple[int, int]:
    """Minimum and maximum of the partition column, asked of the database itself."""
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, partition_column: str | None = None,
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """The result of ``sql`` run by the database, read as ``num_partitions`` parallel key ranges.

    With a numeric ``partition_column`` each task reads one range of it; without one, a single
    connection reads everything (suitable only for small results).
    """
    props = dict(properties or {})
    source = f"({sql}) q"
    if partition_column is None:
        return nan_to_null(spark.read.jdbc(url, source, properties=props))
    lo, hi = _bounds(spark, url, source, partition_column, props)
    return nan_to_null(spark.read.jdbc(url, source, column=partition_column, lowerBound=lo,
                                       upperBound=hi + 1, numPartitions=num_partitions, properties=props))


def keyed_table_scan(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 8,
                     properties: dict | None = None) -> DataFrame:
    """A whole table read in key ranges; the key stays an ordinary column."""
    props = dict(properties or {})
    lo, hi = _bounds(spark, url, table, key, props)
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=props)
    return nan_to_null(df).withColumn(key, F.col(key))
