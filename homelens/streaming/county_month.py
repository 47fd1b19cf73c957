"""Running count and mean estimate error per county and sale month from streamed records.

Each streamed record is joined to its parcel's county (a static table: per parcel, the property
record with the highest id decides) and counted toward its own sale month, however late it
arrives. The parcels' counties are stored once, beside the results. Totals and the ids that were
counted live in a state store on disk, so memory doesn't grow with them; each micro-batch's complete result (one row per county and month) is stored as a committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.columns import nan_to_null
from homelens.sources.files import cached_table
from homelens.streaming import snapshots

# State on disk. A micro-batch stores only what it changes there, and looks no key up just to count them.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Parts of the state at most. Each costs every micro-batch a fixed time, however few its records are.
STATE_PARTS = 32
RESULT_SCHEMA = "fips int, month date, rows bigint, mean_logerror double"


def parcel_counties(properties: DataFrame) -> DataFrame:
    """One row per parcel: the county code of its highest-id property record (copies count once)."""
    return (properties.filter(F.col("parcelid").isNotNull())
            .groupBy("parcelid").agg(F.max_by("fips", "id").alias("fips")))


def county_month_totals(records: DataFrame, counties: DataFrame) -> DataFrame:
    """Streaming aggregate: rows and mean error per (fips, month). Record copies count once."""
    clean = (nan_to_null(records)
             .filter(F.col("parcelid").isNotNull() & F.col("transactiondate").isNotNull())
             .dropDuplicates(["id"]))
    joined = clean.join(counties, on="parcelid", how="inner")
    return (joined.groupBy("fips", F.trunc("transactiondate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("logerror").alias("mean_logerror")))


def run_county_month_stream(spark: SparkSession, source: str, properties: DataFrame, table_root: str,
                            checkpoint: str, files_per_batch: int = 1, state_parts: int = STATE_PARTS) -> DataFrame:
    """Stream record files under ``source`` into per-(county, month) totals; resumable.

    The state is divided into ``state_parts``, or into the session's shuffle partitions if these are
    fewer. A resumed stream keeps the number that it began with.
    """
    snapshots.require_same_stream(spark, table_root, checkpoint)
    stream = (spark.readStream.schema("id bigint, parcelid bigint, logerror double, transactiondate date")
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    counties = cached_table(spark, f"{table_root.rstrip('/')}/parcel_counties", lambda: parcel_counties(properties))
    totals = county_month_totals(stream, counties)

    def store(batch: DataFrame, batch_id: int) -> None:
        snapshots.commit_version(batch.select("fips", "month", "rows", "mean_logerror"), table_root, batch_id)

    parts = min(state_parts, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    settings = DISK_STATE | {SHUFFLE_PARTITIONS: str(parts)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():  # a stream keeps the settings that it was started with
            spark.conf.set(name, value)
        query = (totals.writeStream.outputMode("complete").foreachBatch(store)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()
    return snapshots.read_current(spark, table_root, RESULT_SCHEMA)
