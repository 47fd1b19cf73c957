"""Sharding by fixed virtual slots.

Every record hashes to one of a fixed number of slots. A small table maps slots to shards. To
balance the shards, or to add some, only that table is edited: the records of a slot always move
together, and most slots stay where they are. Every edit is a new version of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homelens.session import scratch_path
from homelens.sources.tables import table_path

SLOTS = 8192
RECORD_BYTES = 8  # what a record takes besides its text


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def virtual_slot(doc_id: Column, text: Column) -> Column:
    """The record's slot. The text counts too, so that records without an id spread out."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """``virtual_slot`` and ``bytes`` for all slots, empty ones included."""
    held = docs.groupBy(virtual_slot(docs["doc_id"], docs["text"]).alias("held")).agg(F.sum(record_size(docs["text"])).alias("bytes"))
    slots = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return slots.join(held, slots["virtual_slot"] == held["held"], "left").select(
        "virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """Version 0: slots dealt out in turn, whatever they hold."""
    return spark.range(SLOTS).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def edit_map(current: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a map, for ``shards`` shards of nearly equal size.

    Each shard keeps its largest slots as far as they fit into an equal share of all bytes. The
    others, and those of shards that no longer exist, go one by one, largest first, to the
    shard that holds least. All of this works on the fixed number of slots, not on records.
    """
    share = sizes.agg((F.sum("bytes") / shards).alias("share"))
    slots = (current.join(sizes, "virtual_slot").crossJoin(F.broadcast(share))
             .withColumn("upto", F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")))
             .withColumn("stays", (F.col("upto") <= F.col("share")) & (F.col("shard") < shards)))
    kept = F.when(F.col("stays"), F.struct("shard", "bytes"))
    free = F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("less"), "virtual_slot"))
    state = slots.agg(F.max("version").alias("version"), F.collect_list(kept).alias("kept"), F.sort_array(F.collect_list(free)).alias("free"))
    none = F.array_repeat(F.lit(0).cast("long"), shards)

    def add(loads: Column, shard: Column, size: Column) -> Column:
        return F.transform(loads, lambda load, k: load + F.when(k == shard, size).otherwise(F.lit(0)))

    def place(at: Column, slot: Column) -> Column:
        least = (F.array_position(at["loads"], F.array_min(at["loads"])) - 1).cast("int")
        return F.struct(add(at["loads"], least, -slot["less"]).alias("loads"), F.concat(at["picks"], F.array(least)).alias("picks"))

    loads = F.aggregate("kept", none, lambda at, slot: add(at, slot["shard"], slot["bytes"]))
    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("picks"))
    moved = (state.withColumn("loads", loads).select("version", "free", F.aggregate("free", start, place)["picks"].alias("picks"))
             .select("version", F.inline(F.arrays_zip(F.col("free.virtual_slot").alias("virtual_slot"), F.col("picks").alias("shard")))))
    stay = slots.where("stays").select("version", "virtual_slot", "shard")
    return stay.unionByName(moved).withColumn("version", F.col("version") + 1)


def save_map(slot_map: DataFrame, folder: str) -> DataFrame:
    """Add one version to the stored map and return that version as stored."""
    version = slot_map.agg(F.max("version")).first()[0]
    path = f"{folder}/version={version}"
    slot_map.drop("version").coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path).withColumn("version", F.lit(version))


def balanced_map(docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Store a first map and its balanced successor under ``folder``; return the latter."""
    first = save_map(first_map(docs.sparkSession, shards), folder)
    return save_map(edit_map(first, slot_sizes(docs), shards), folder)


def with_shard(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``docs`` with ``shard`` and ``virtual_slot``; columns of these names are replaced."""
    of = slot_map.select(F.col("virtual_slot").alias("mapped"), F.col("shard").alias("to"))
    slot = virtual_slot(docs["doc_id"], docs["text"])
    others = [docs[c] for c in docs.columns if c not in ("shard", "virtual_slot")]
    return docs.join(of, slot == of["mapped"]).select(*others, of["to"].alias("shard"), of["mapped"].alias("virtual_slot"))


def numbered(records: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: each record's place in its shard, from 0 without gaps.

    Records are counted within their virtual slot; each slot starts where the one before it in
    the shard ends. So no task sorts a whole shard.
    """
    counts = records.groupBy("shard", "virtual_slot").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n")
    starts = counts.select(F.col("virtual_slot").alias("of"), before.alias("start"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    placed = records.withColumn("inside", inside)
    return placed.join(starts, placed["virtual_slot"] == starts["of"]).select(
        *(placed[c] for c in records.columns), (F.col("start") + F.col("inside")).cast("long").alias("slot"))


def new_map_folder(spark: SparkSession) -> str:
    return scratch_path(spark, f"slot-map-{uuid.uuid4().hex}")


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place there, with shards of nearly equal bytes."""
    docs = spark.read.parquet(table_path(root, "documents"))
    placed = with_shard(docs, balanced_map(docs, shards, new_map_folder(spark)))
    records = placed.select("doc_id", record_size(F.col("text")).alias("size"),
                            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "virtual_slot")
    return numbered(records, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All documents with their ``shard`` and ``virtual_slot``."""
    return with_shard(docs, balanced_map(docs, shards, new_map_folder(docs.sparkSession)))
