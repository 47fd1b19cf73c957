"""The prefix trie of conversations, built from whole sequences instead of turn by turn.

Identical conversations are first collapsed into one weighted sequence with the list of those
that end there. Only one conversation of each sequence is then cut into its prefixes, and the
prefixes are added up. Sequences that are no proper prefix of another one are the leaves.

A prefix is known by its length and a 128-bit key: the exclusive-or of hashes of its turns, each
taken together with the turn's place. Keys of all prefixes are therefore running aggregates, which
long conversations compute in chunks, and a turn's text is read only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homelens.session import ensure_checkpoint_dir

# Turns of a conversation, and conversations of one sequence, that one group holds at most.
CHUNK = 1 << 10
WORDS = r"[^\x20\x09-\x0D]+"


def _carried(rows: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Totals of all earlier chunks of each conversation, a row for each chunk that has any."""
    order = Window.partitionBy("conv_id").orderBy("chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "chunk").agg(*(total.alias(name) for name, total in totals.items()))
    running = [(F.bit_xor(name) if name.startswith("key") else F.sum(name)).over(before).alias(f"{name}_before") for name in totals]
    return (sums.select(F.col("conv_id").alias("of_conv"), F.col("chunk").alias("of_chunk"), *running, F.row_number().over(order).alias("nth"))
            .where(F.col("nth") > 1).drop("nth"))


def _with_carried(rows: DataFrame, carried: DataFrame) -> DataFrame:
    same = (rows["conv_id"] == carried["of_conv"]) & rows["chunk"].eqNullSafe(carried["of_chunk"])
    return rows.join(carried, same, "left").drop("of_conv", "of_chunk")


def turn_places(turns: DataFrame, tie_breaks: Sequence[str]) -> DataFrame:
    """``turns`` with ``place``: where a turn stands in its conversation, from 1.

    Turns are ordered by ``turn``, missing ones first, and then by the columns ``tie_breaks``. A
    conversation is numbered in chunks of neighbouring turn numbers, so a very long one is
    spread over tasks.
    """
    rows = turns.withColumn("chunk", F.floor(F.col("turn") / CHUNK))
    carried = _carried(rows, {"count": F.count("*")})
    inside = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy("turn", *tie_breaks))
    rows = _with_carried(rows.withColumn("place", inside), carried)
    return rows.withColumn("place", F.col("place") + F.coalesce("count_before", F.lit(0))).drop("chunk", "count_before")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn as the end of a prefix of its conversation, without texts.

    Columns: ``conv_id``, ``depth``, the prefix's key ``key_a``, ``key_b``, that of the prefix
    before it, ``up_a``, ``up_b``, the ``words`` of the turn and ``words_upto`` of the prefix.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    hashed = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit("second"), text, role).alias("hash_b"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    placed = (turn_places(hashed, ["hash_a", "hash_b"])
              .select("conv_id", F.col("place").alias("depth"), F.floor(F.col("place") / CHUNK).alias("chunk"), "words",
                      F.xxhash64("place", "hash_a", "hash_b").alias("own_a"), F.xxhash64("hash_b", "place", "hash_a").alias("own_b")))
    carried = _carried(placed, {"key_a": F.bit_xor("own_a"), "key_b": F.bit_xor("own_b"), "words": F.sum("words")})
    upto = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = _with_carried(placed.select("*", F.bit_xor("own_a").over(upto).alias("key_a"), F.bit_xor("own_b").over(upto).alias("key_b"),
                                          F.sum("words").over(upto).alias("words_upto")), carried)
    none = F.lit(0).cast("long")
    keys = {c: F.col(f"key_{c}").bitwiseXOR(F.coalesce(f"key_{c}_before", none)) for c in "ab"}
    return running.select("conv_id", "depth", keys["a"].alias("key_a"), keys["b"].alias("key_b"),
                          keys["a"].bitwiseXOR(F.col("own_a")).alias("up_a"), keys["b"].bitwiseXOR(F.col("own_b")).alias("up_b"),
                          "words", (F.col("words_upto") + F.coalesce("words_before", none)).alias("words_upto"))


SEQUENCE = ["depth", "key_a", "key_b"]


def _joined_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sorted chunks of each sequence, digesting its list of conversations on the way."""
    names = [*SEQUENCE, "conv_id", "weight", "words_upto", "ends_sha256"]
    current, digest, first, weight, words = None, None, 0, 0, 0
    for batch in batches:
        done = []
        for *key, low, count, upto, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key != current:
                if current:
                    done.append((*current, first, weight, words, digest.hexdigest()))
                current, digest, first, weight, words = key, hashlib.sha256(), low, 0, upto
            elif weight:
                digest.update(b",")
            digest.update(ids.encode())
            weight += count
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*current, first, weight, words, digest.hexdigest())], names)


def collapsed_sequences(ends: DataFrame) -> DataFrame:
    """Each distinct whole conversation once.

    ``ends`` has one row for each conversation: its ``conv_id``, the key of the whole sequence
    and ``words_upto``. Returned are the key, the smallest ``conv_id``, the ``weight`` (how many
    conversations are equal) and ``ends_sha256``, the digest of their ids in ascending order,
    joined by commas. Ids are first joined in chunks of neighbouring ids; the digest then runs
    over a sequence's chunks in order and holds one of them at a time.
    """
    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = F.sort_array(F.collect_list("conv_id"))
    chunks = (ends.groupBy(*SEQUENCE, F.floor(F.col("conv_id") / CHUNK).alias("chunk"))
              .agg(ids.alias("ids"), F.first("words_upto").alias("words_upto"))
              .select(*SEQUENCE, F.col("ids")[0].alias("low"), F.size("ids").cast("long").alias("count"), "words_upto",
                      F.concat_ws(",", F.col("ids").cast("array<string>")).alias("joined")))
    return (chunks.repartition(tasks, *SEQUENCE).sortWithinPartitions(*SEQUENCE, "low")
            .mapInArrow(_joined_lists, "depth long, key_a long, key_b long, conv_id long, weight long, words_upto long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, a row for each distinct beginning.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation is its turns in
    order of ``turn``, missing ones first. A missing role or text counts as empty. Turns without a
    conv_id belong to no conversation and are left out. Ties in ``turn`` are put in an arbitrary
    but fixed order of their contents; repeated rows are repeated turns. ``conversations`` may
    name further ones (``conv_id``) that have no turns at all. Without any conversation there are
    no nodes.

    The root has depth 0 and no text. Columns of a node: ``conv_id`` (the smallest that begins with
    it), ``depth``, ``parent_conv_id`` (its parent's conv_id), ``n_convs`` (all that begin with it),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words that need not be read again if each node of the subtree is read once
    instead of once for each conversation) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, see `collapsed_sequences`).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = conversation_prefixes(turns).checkpoint()
    none = F.lit(0).cast("long")
    last = F.max_by(F.struct("key_a", "key_b", "words_upto"), "depth").alias("last")
    ends = (prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"), last)
            .select("conv_id", "depth", "last.key_a", "last.key_b", "last.words_upto"))
    if conversations is not None:
        silent = (conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                  .join(ends.select("conv_id"), "conv_id", "left_anti"))
        ends = ends.unionByName(silent.select("conv_id", *(none.alias(c) for c in (*SEQUENCE, "words_upto"))))
    sequences = collapsed_sequences(ends).checkpoint()

    # Prefixes of one conversation for each sequence, the root included.
    whole = sequences.select("conv_id", "weight", F.col("depth").alias("length"), F.col("words_upto").alias("words_total"))
    root = whole.select("conv_id", *(none.alias(c) for c in (*SEQUENCE, "up_a", "up_b", "words", "words_upto")),
                        "weight", "length", "words_total")
    cut = prefixes.join(whole, "conv_id").unionByName(root).checkpoint()
    begun = F.col("words_upto") - F.col("words")  # words before the turn
    nodes = (cut.groupBy(*SEQUENCE).agg(F.min("conv_id").alias("owner"), F.max(F.col("depth") < F.col("length")).alias("inner"),
                                        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min(begun).alias("begun"))
             .checkpoint())
    leaves = sequences.join(nodes.where("inner"), SEQUENCE, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))

    # The nodes that a conversation owns, as the smallest one that has them, reach from some depth to
    # its end. Only the first of them hangs on a node of another owner.
    first = F.min_by(F.struct("up_a", "up_b", "begun"), "depth").alias("first")
    owned = (nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("owned_from"), first)
             .select("conv_id", "owned_from", F.col("first.begun").alias("owned_begun"), (F.col("owned_from") - 1).alias("up_depth"),
                     "first.up_a", "first.up_b"))
    above = nodes.select(F.col("depth").alias("up_depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"),
                         F.col("owner").alias("above"))
    facts = owned.join(above, ["up_depth", "up_a", "up_b"], "left").select("conv_id", "owned_from", "owned_begun", "above")
    rows = cut.join(leaves, "conv_id", "left").join(facts, "conv_id", "left")

    owns = F.col("depth") >= F.col("owned_from")
    next_owned = (F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("owned_from"))
    # Words from here to the end: read by every equal conversation, and those in nodes of its own.
    ahead, own_ahead = F.col("words_total") - begun, F.col("words_total") - F.greatest(begun, F.col("owned_begun"))
    own_ahead = F.when(F.col("owned_from").isNotNull(), own_ahead).otherwise(0)
    trie = rows.groupBy(*SEQUENCE).agg(
        F.min("conv_id").alias("conv_id"), F.max(F.when(owns, F.when(F.col("depth") > F.col("owned_from"), F.col("conv_id"))
                                                        .otherwise(F.col("above")))).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"), F.sum(F.when(next_owned, 1).otherwise(0)).alias("n_children"),
        F.coalesce(F.sum("leaf"), none).alias("n_leaves"), F.sum(F.col("weight") * ahead - own_ahead).alias("saved_tokens"))
    lists = sequences.select(*SEQUENCE, "ends_sha256")
    return trie.join(lists, SEQUENCE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
