"""Atomic writes, the cached table, the CSV round trip and the streamed keyed table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from homelens.operators.relational import latest_per_key
from homelens.sources import files
from homelens.streaming import snapshots
from homelens.streaming.latest import LATEST_SCHEMA, merge_latest, run_latest_stream

D = dt.date


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up text with the awkward cases: blanks, quotes, commas, line breaks, non-ASCII, empty.
    rows = [(1, "  padded  ", 1.5, D(2017, 1, 2)), (2, 'say "hi", then\nleave', None, None),
            (3, "Zoné ÄÖ", float("inf"), D(2016, 12, 31)), (4, "", -0.25, D(2017, 9, 1)), (5, None, 0.0, None)]
    df = spark.createDataFrame(rows, "id bigint, txt string, x double, d date")
    target = os.path.join(tmp_path, "csv")
    files.write_csv(df, target)
    back = files.read_csv(spark, target, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = next(p for p in os.listdir(target) if p.endswith(".csv"))
    with open(os.path.join(target, header), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,txt,x,d"


def test_cached_table_computes_once(spark, tmp_path):
    target = os.path.join(tmp_path, "cache")
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5)

    assert files.cached_table(spark, target, compute).count() == 5
    assert files.cached_table(spark, target, compute).count() == 5
    assert len(calls) == 1


def test_snapshot_versions_are_idempotent(spark, tmp_path):
    root = os.path.join(tmp_path, "table")
    assert snapshots.commit_version(spark.range(3), root, 0)
    assert not snapshots.commit_version(spark.range(10), root, 0)
    assert snapshots.commit_version(spark.range(4), root, 1)
    assert snapshots.committed_versions(spark, root) == [0, 1]
    assert snapshots.read_current(spark, root, "id bigint").count() == 4
    assert snapshots.read_current(spark, root, "id bigint", before=1).count() == 3


RECORDS = [
    (1, 10, 0.1, D(2017, 1, 1)),
    (2, 10, 0.2, D(2017, 6, 1)),
    (3, 20, 0.3, D(2017, 3, 1)),
    (4, 10, 0.4, D(2017, 2, 1)),     # arrives late with an earlier date: ignored
    (5, 20, 0.5, D(2017, 3, 1)),     # tie with id 3: both kept
    (5, 20, 0.5, D(2017, 3, 1)),     # repeated record: once
    (6, None, 0.6, D(2017, 4, 1)),   # no parcel
    (7, 30, 0.7, None),              # no date
    (8, 30, 0.8, D(2017, 1, 5)),
]


def _expected(spark):
    df = spark.createDataFrame(RECORDS, LATEST_SCHEMA)
    latest = latest_per_key(df, "parcelid", "transactiondate").dropDuplicates(["parcelid", "id"])
    return sorted(latest.select("id", "parcelid", "logerror", "transactiondate").collect())


def test_merge_latest_is_independent_of_batching(spark):
    empty = spark.createDataFrame([], LATEST_SCHEMA)
    current = empty
    for i in range(0, len(RECORDS), 2):
        batch = spark.createDataFrame(RECORDS[i:i + 2], LATEST_SCHEMA)
        current = spark.createDataFrame(merge_latest(current, batch).collect(), LATEST_SCHEMA)
    assert sorted(current.collect()) == _expected(spark)


def test_latest_stream_end_to_end(spark, tmp_path):
    source = os.path.join(tmp_path, "source")
    df = spark.createDataFrame(RECORDS, LATEST_SCHEMA)
    df.repartitionByRange(3, "id").sortWithinPartitions("id").write.parquet(source)
    table = os.path.join(tmp_path, "latest")
    ckpt = os.path.join(tmp_path, "ckpt")
    got = run_latest_stream(spark, source, table, ckpt)
    assert sorted(got.collect()) == _expected(spark)
    # A restart over the same files finds nothing new and leaves the table as it is.
    again = run_latest_stream(spark, source, table, ckpt)
    assert sorted(again.collect()) == _expected(spark)
    assert got.filter(F.col("parcelid") == 10).select("id").first()["id"] == 2
    # A new checkpoint would number its batches from 0 again, so it can't go with this table.
    with pytest.raises(ValueError, match="another checkpoint"):
        run_latest_stream(spark, source, table, os.path.join(tmp_path, "new"))
