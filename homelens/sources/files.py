"""File sinks and scans: atomic table writes, the cached extract, and CSV with a declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_SUCCESS"
INNER_COPY = "copy-"

# CSV options that make a write and a read-back lossless: a header line, empty fields for
# NULLs, blanks around text kept, doubled quotes inside quoted text, multi-line values allowed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
# A quoted empty field is an empty string, an unquoted one a NULL. The reader would turn both
# into NULL, so a quoted empty field is first read as this marker and then mapped back to "".
EMPTY_TEXT_MARKER = "\u0001"
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": EMPTY_TEXT_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed output (its commit marker exists)."""
    fs, hpath = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, COMMIT_MARKER)
    return bool(fs.exists(marker))


def commit_write(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write through ``write(staging_path)`` into a fresh staging folder, then rename it to ``path``.

    A run that stops before the rename leaves only its own staging folder, which no reader
    looks at, so ``path`` appears only complete (the rename is atomic on HDFS and local disks;
    on object stores readers also check the commit marker).
    """
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    write(staging)
    fs, final = _fs(spark, path)
    _, staged = _fs(spark, staging)
    if fs.exists(final):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(staged, final):
        raise OSError(f"could not move {staging} to {path}")


def write_parquet_atomic(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` so that readers see all of it or nothing."""
    commit_write(df.sparkSession, path, lambda p: df.write.mode("errorifexists").parquet(p))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` atomically to ``path`` and return the stored table (lineage cut)."""
    write_parquet_atomic(df, path)
    return df.sparkSession.read.parquet(path)


def cached_table(spark: SparkSession, path: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Return the stored table at ``path`` if a complete copy exists; else compute, store, read back.

    A complete copy is reused as is and never refreshed. What an interrupted write left at
    ``path`` is neither read nor removed: the new copy then goes into a folder inside it.
    """
    fs, hpath = _fs(spark, path)
    if is_complete(spark, path):
        return spark.read.parquet(path)
    target = path
    if fs.exists(hpath):
        inner = sorted(str(s.getPath()) for s in fs.listStatus(hpath) if s.getPath().getName().startswith(INNER_COPY))
        complete = [p for p in inner if is_complete(spark, p)]
        if complete:
            return spark.read.parquet(complete[0])
        target = f"{path.rstrip('/')}/{INNER_COPY}{uuid.uuid4().hex}"
    write_parquet_atomic(compute(), target)
    return spark.read.parquet(target)


def write_csv(df: DataFrame, path: str) -> None:
    """Header-first CSV files without an index column; NULLs are empty fields."""
    commit_write(df.sparkSession, path,
                 lambda p: df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(p))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line and a declared schema (no inference pass)."""
    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return raw.withColumns({c: F.when(F.col(c) == F.lit(EMPTY_TEXT_MARKER), F.lit("")).otherwise(F.col(c))
                            for c in text})
