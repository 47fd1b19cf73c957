"""A keyed table kept as committed snapshots, one per streaming micro-batch.

Each micro-batch writes the table's next state into ``<root>/v_<batch id>`` through a staging
folder and an atomic rename. Readers take the highest committed version. Re-running a batch
whose version is already committed changes nothing, and a batch that stopped before its
rename left no version behind, so restarting the stream simply recomputes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homelens.sources.files import COMMIT_MARKER, _fs, write_parquet_atomic

_PREFIX = "v_"


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a committed snapshot, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and "." not in name:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_current(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The latest committed snapshot (older than ``before`` if given), or an empty table."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def require_same_stream(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Refuse a stored table together with a checkpoint that has not begun.

    A new checkpoint numbers its batches from 0 again. The table would take them for batches that
    it already holds, and their records would be lost.
    """
    fs, offsets = _fs(spark, f"{checkpoint.rstrip('/')}/offsets")
    if committed_versions(spark, root) and not fs.exists(offsets):
        raise ValueError(f"{root} was written under another checkpoint than {checkpoint}; use that one or a new table")


def commit_version(df: DataFrame, root: str, batch_id: int) -> bool:
    """Store ``df`` as the snapshot of ``batch_id``; False (and no work) if it is already committed."""
    if batch_id in committed_versions(df.sparkSession, root):
        return False
    write_parquet_atomic(df, version_path(root, batch_id))
    return True
