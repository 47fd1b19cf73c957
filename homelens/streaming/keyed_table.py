"""A stored table in buckets by its key, of which a micro-batch rewrites only those it touches.

Each micro-batch stores its buckets together under ``<root>/v_<batch id>``, complete or not at all.
Readers take each bucket from the newest version that has it. A batch that stopped left no version, so
a restarted stream repeats it; one that is stored already changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelens.sources.files import _fs, commit_write
from homelens.streaming.snapshots import committed_versions, version_path

BUCKETS = 128


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``root`` whose rows are spread over ``buckets`` by a hash of ``key``.

    The number of buckets can't change once the table holds rows. More of them make each batch
    rewrite less, at the cost of smaller files.
    """
    spark: SparkSession
    root: str
    schema: T.StructType | str
    key: str
    buckets: int = BUCKETS

    @property
    def folder(self) -> str:
        """Name of the folders that hold a bucket each; it tells how many there are."""
        return f"bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets)).cast("int")

    def touched_by(self, batch: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``batch``."""
        return sorted(r[0] for r in batch.select(self._bucket()).distinct().collect())

    def holds(self, batch_id: int) -> bool:
        return batch_id in committed_versions(self.spark, self.root)

    def stored_by(self, batch_id: int) -> list[int]:
        """The buckets that the batch ``batch_id`` has stored."""
        fs, folder = _fs(self.spark, version_path(self.root, batch_id))
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{self.folder}="))

    def _newest(self, before: int | None) -> dict[int, str]:
        """Where the newest content of each bucket lies."""
        found: dict[int, str] = {}
        for version in reversed(committed_versions(self.spark, self.root)):
            if before is not None and version >= before:
                continue
            fs, folder = _fs(self.spark, version_path(self.root, version))
            for status in fs.listStatus(folder):
                name, _, number = status.getPath().getName().partition("=")
                if number and name != self.folder:
                    raise ValueError(f"{self.root} is stored as {name}, not {self.folder}")
                if number:
                    found.setdefault(int(number), str(status.getPath()))
            if len(found) == self.buckets:
                break
        return found

    def read(self, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of ``buckets`` (or all), as they were before the batch ``before`` (or are now)."""
        newest = self._newest(before)
        paths = [newest[b] for b in (sorted(newest) if buckets is None else buckets) if b in newest]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, buckets: Iterable[int], rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as the whole content of ``buckets``; a large bucket is written by several tasks."""
        def write(path: str) -> None:
            rows.withColumn(self.folder, self._bucket()).hint("rebalance", self.folder).write.partitionBy(self.folder).parquet(path)
            for bucket in buckets:  # one that has lost all its rows gets an empty folder
                fs, folder = _fs(self.spark, f"{path}/{self.folder}={bucket}")
                fs.mkdirs(folder)

        commit_write(self.spark, version_path(self.root, batch_id), write)
