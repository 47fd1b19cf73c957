"""Keep the stored extract current as estimate-error records arrive, by merging per batch.

Two tables are kept: each parcel's latest-date records, in buckets by parcel, and the extract rows
of every record that has ever been among them. A batch builds rows only for the records that it makes
the latest of their parcel, and adds them. Rows of records that it supersedes are no longer part of
the extract: readers match its rows with the latest records. Re-running a batch changes nothing, and
the final extract equals the one built from all records at once, whatever the batch sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from homelens.plans import housing
from homelens.streaming import snapshots
from homelens.streaming.keyed_table import BUCKETS, KeyedTable
from homelens.streaming.latest import LATEST_SCHEMA, upsert_batch

# A record that comes again with another date is a new one.
RECORD = ["parcelid", "id", "transactiondate"]


def _extract_schema(spark: SparkSession, root: str):
    empty = housing.extract_from(housing.located_properties(spark, root).limit(0),
                                 housing.read_predictions(spark, root).limit(0),
                                 housing.lookup_tables(spark, root))
    return empty.schema


@contextmanager
def properties_by_parcel(spark: SparkSession, root: str, folder: str, buckets: int) -> Iterator[DataFrame]:
    """The located property records, stored in ``folder`` in buckets by parcel.

    They are shuffled once here; the joins of all batches then read them where they are.
    """
    name = f"properties_by_parcel_{uuid.uuid4().hex}"
    located = housing.located_properties(spark, root).where("parcelid IS NOT NULL")
    (located.repartition(buckets, "parcelid").write.bucketBy(buckets, "parcelid")
     .option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # its files stay


def current_extract(spark: SparkSession, latest: KeyedTable, extract_root: str, schema) -> DataFrame:
    """The stored extract rows of all records that are the latest of their parcel."""
    versions = snapshots.committed_versions(spark, extract_root)
    if not versions:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*(snapshots.version_path(extract_root, v) for v in versions))
    valid = latest.read(before=versions[-1] + 1).select(*RECORD).withColumnRenamed("id", "prediction_id")
    return rows.join(valid, on=valid.columns, how="left_semi").select(*schema.names)


def refresh_batch(spark: SparkSession, root: str, latest: KeyedTable, extract_root: str, properties: DataFrame,
                  batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of records into the latest-records table and the stored extract.

    A run that stopped between the two tables finds the first one done and goes on with the second.
    """
    if batch_id in snapshots.committed_versions(spark, extract_root):
        return
    upsert_batch(latest, batch, batch_id)
    buckets = latest.stored_by(batch_id)
    before = latest.read(buckets, before=batch_id).select(*RECORD)
    added = latest.read(buckets, before=batch_id + 1).join(before, on=RECORD, how="left_anti")
    rows = housing.extract_from(properties, added.withColumnRenamed("id", "prediction_id"), housing.lookup_tables(spark, root))
    snapshots.commit_version(rows, extract_root, batch_id)


def run_extract_refresh(spark: SparkSession, root: str, source: str, state_root: str, checkpoint: str,
                        files_per_batch: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Stream record files under ``source`` and keep the extract under ``state_root`` current."""
    state = state_root.rstrip("/")
    latest = KeyedTable(spark, f"{state}/latest", LATEST_SCHEMA, "parcelid", buckets)
    snapshots.require_same_stream(spark, latest.root, checkpoint)
    stream = (spark.readStream.schema("id bigint, parcelid bigint, logerror double, transactiondate date")
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    with properties_by_parcel(spark, root, state, buckets) as properties:
        def run(batch: DataFrame, batch_id: int) -> None:
            refresh_batch(spark, root, latest, f"{state}/extract", properties, batch, batch_id)

        query = (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return current_extract(spark, latest, f"{state}/extract", _extract_schema(spark, root))
