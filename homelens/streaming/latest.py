"""Streamed estimate-error records kept as each parcel's latest-date records in a keyed table.

Each micro-batch is merged into the table: parcels the batch touches are recomputed from their
stored rows plus the new records (latest date wins, ties kept, copies once). Only the buckets that
hold these parcels are read and written. A record arriving late with an earlier date never replaces a later
one, and the result does not depend on how the records were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.columns import nan_to_null
from homelens.operators.relational import latest_per_key
from homelens.session import cached
from homelens.streaming import snapshots
from homelens.streaming.keyed_table import BUCKETS, KeyedTable

LATEST_SCHEMA = "id bigint, parcelid bigint, logerror double, transactiondate date"


def dated_records(batch: DataFrame) -> DataFrame:
    """The records of ``batch`` that have a parcel and a date."""
    return (nan_to_null(batch).select("id", "parcelid", "logerror", "transactiondate")
            .filter(F.col("parcelid").isNotNull() & F.col("transactiondate").isNotNull()))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The keyed table after ``batch``: touched parcels recomputed, the others unchanged."""
    rows = current.select("id", "parcelid", "logerror", "transactiondate").unionByName(dated_records(batch))
    return latest_per_key(rows, "parcelid", "transactiondate").dropDuplicates(["parcelid", "id"]).select(*current.columns)


def upsert_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch into the buckets that it touches; repeating a batch changes nothing."""
    if table.holds(batch_id):
        return
    with cached(dated_records(batch)) as records:
        touched = table.touched_by(records)
        table.replace(touched, merge_latest(table.read(touched, before=batch_id), records), batch_id)


def run_latest_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      files_per_batch: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Stream the Parquet record files under ``source`` into the keyed latest-records table.

    Progress is checkpointed at ``checkpoint``; a stopped run resumes where it left off. Runs
    until the available files are consumed and returns the table's current state.
    """
    snapshots.require_same_stream(spark, table_root, checkpoint)
    table = KeyedTable(spark, table_root, LATEST_SCHEMA, "parcelid", buckets)
    stream = (spark.readStream.schema("id bigint, parcelid bigint, logerror double, transactiondate date")
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: upsert_batch(table, batch, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
