"""Near duplicates by the Jaccard similarity of their word shingles, joined through parity sketches.

Every shingle of a text flips one bit of the text's sketch. Each shingle that only one of two texts
has changes at most one bit, so two sketches never differ in more bits than the texts differ in
shingles. A sketch is cut into more blocks than similar texts may differ in shingles; some blocks
must then be equal, and only texts that share one are looked at. How many blocks that takes depends
on the size of a text, so texts of similar size form bands with sketches of their own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators.components import component_roots
from homelens.session import ensure_checkpoint_dir
from homelens.sources.tables import table_path

SEED = 42
WORDS_AT_ONCE = 1 << 16
# Smallest set size of each band; a band's largest sets are up to half as large again.
BANDS = sorted({int(1.5 ** k) for k in range(60)})
BAND_MASK = 63  # the lowest bits of a block's key hold its band
# Sketches that are compared at once, and the most of one group that a task takes: larger groups
# are cut into parts, and each pair of parts is compared on its own.
TILE, PART = 256, 1 << 13
WORDS_COMPARED = 1 << 20
# Sets that are few enough to send their keys to every task, instead of shuffling all texts.
FEW = 200_000


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles.

    Words are split at ASCII blanks and A-Z are lower-cased. A text with fewer words than a
    shingle is one shingle; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    digest, join, found = xxhash.xxh64_intdigest, b" ".join, []
    for at in range(0, max(len(words) - shingle_words + 1, 1), WORDS_AT_ONCE):
        some = words[at:at + WORDS_AT_ONCE + shingle_words - 1]
        shingles = zip(*(some[k:] for k in range(shingle_words))) if len(some) >= shingle_words else [some]
        found.append(np.unique(np.fromiter((digest(join(s), SEED) for s in shingles), dtype=np.uint64)))
    return np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


def _band(size: int) -> int:
    return bisect_right(BANDS, size) - 1


def _differing(size: int, percent: int) -> int:
    """In how many shingles a set of this size may differ from any similar one."""
    return size * (100 - percent) // percent


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def parity_sketch(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, bytes]:
    """Keys of the blocks to be looked up in one band, and the sketch folded to a byte a block, in whole words.

    Similar texts have equal blocks in all places but as many as they may differ in shingles. So
    if both look up one block more than that, chosen by the same rule, they meet. The fullest
    blocks are chosen, since texts that aren't similar rarely share them.
    """
    most = _differing(BANDS[band + 1] - 1, percent) + 1
    blocks = most + most // 4
    place = (shingles >> np.uint64(6)) % np.uint64(blocks)
    bit = place.astype(np.int64) * 64 + (shingles & np.uint64(63)).astype(np.int64)
    parity = (np.bincount(bit, minlength=blocks * 64) & 1).astype(np.uint8)
    words = np.packbits(parity, bitorder="little").view(np.uint64)
    keys = _mixed(words ^ _mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)))
    keys = (keys & ~np.uint64(BAND_MASK)) | np.uint64(band)
    held = np.bincount(place.astype(np.int64), minlength=blocks)
    chosen = np.lexsort((keys, -held))[:_differing(len(shingles), percent) + 1]
    folded = words.copy()
    for shift in (32, 16, 8):
        folded ^= folded >> np.uint64(shift)
    return keys[chosen], folded.astype(np.uint8).tobytes() + bytes(-blocks % 8)


SKETCHED = "doc_id long, text_hash long, node long, size long, keys array<long>, sketches array<struct<band:int,bits:binary>>"


def sketched_texts(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every row's set of shingles as a number (``node``), its size, and its sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("band", pa.int32()), ("bits", pa.binary())]))]
        for batch in batches:
            rows = []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), shingle_words)
                size, keys, sketches = len(shingles), [], []
                if _differing(size, percent):  # otherwise only equal sets are similar
                    for band in range(_band(size), _band(size * 100 // percent) + 1):
                        own, bits = parity_sketch(shingles, band, percent)
                        keys.append(own)
                        sketches.append({"band": band, "bits": bits})
                node = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)
                rows.append((int(node), size, np.concatenate(keys).view(np.int64) if keys else [], sketches))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "text_hash", "node", "size", "keys", "sketches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(sketch, SKETCHED)


def meeting_groups(sets: DataFrame) -> DataFrame:
    """``key`` and ``node`` for the sets that share a block; of groups with equal members one is kept."""
    keyed = sets.select(F.explode("keys").alias("key"), "node")
    members = F.bit_xor(F.xxhash64("node")).alias("members")
    groups = keyed.groupBy("key").agg(F.count("*").alias("n"), members).where(F.col("n") > 1)
    chosen = groups.groupBy("n", "members", F.col("key").bitwiseAND(F.lit(BAND_MASK))).agg(F.min("key").alias("key")).select("key")
    return keyed.join(chosen, "key")


def verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, compared shingle by shingle."""
    second = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    first = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    every = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(second, "b").join(first, "a").where(100 * shared >= percent * every).select("a", "b")


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits each row of ``a`` differs from each row of ``b``."""
    total, step = np.zeros((len(a), len(b)), dtype=np.int64), max(WORDS_COMPARED // (len(a) * len(b)), 1)
    for at in range(0, a.shape[1], step):
        total += np.bitwise_count(a[:, None, at:at + step] ^ b[None, :, at:at + step]).sum(axis=2, dtype=np.int64)
    return total


def _likely_pairs(rows: list[tuple], percent: int, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs of one group that aren't connected yet and whose sketches differ in few enough bits.

    Unless ``every`` pair is asked for, only pairs that connect further members are returned, the
    closest ones first: their texts are most likely to be similar.
    """
    nodes, sizes, roots = (np.array(c) for c in list(zip(*rows))[1:4])
    bits = np.frombuffer(b"".join(r[4] for r in rows), dtype=np.uint64).reshape(len(rows), -1)
    parent = {int(r): int(r) for r in roots}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for part in (4,) if every else (1, 2, 3, 4):  # quarters of the most bits in which a pair may differ
        if not every:
            roots = np.array([root(r) for r in roots.tolist()])
        for low in range(0, len(rows), TILE):
            for high in range(low, len(rows), TILE):
                a, b = slice(low, low + TILE), slice(high, high + TILE)
                apart = roots[a, None] != roots[None, b]
                if not apart.any():
                    continue
                allowed = (sizes[a, None] + sizes[None, b]) * (100 - percent) * part
                for x, y in zip(*np.nonzero(apart & (_differing_bits(bits[a], bits[b]) * (100 + percent) * 4 <= allowed))):
                    x, y = x + low, y + high
                    if x < y:
                        first, second = root(int(roots[x])), root(int(roots[y]))
                        if every or first != second:
                            parent[first] = second
                            yield int(nodes[x]), int(nodes[y])


def likely_pairs(groups: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that share a block, look similar and aren't connected by ``roots``."""
    labelled = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_groups = (labelled.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
                   .where(F.col("least") != F.col("most")).select("key", F.ceil(F.col("n") / PART).cast("int").alias("parts")))
    bits = sets.select("node", "size", F.explode("sketches").alias("s")).select("node", "size", "s.band", "s.bits")
    rows = (labelled.join(open_groups, "key").withColumn("band", F.col("key").bitwiseAND(F.lit(BAND_MASK)).cast("int")).join(bits, ["node", "band"])
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node", "size", "root", "bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(members, key=lambda row: row[0]):
            found = list(_likely_pairs(list(group), percent, every))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = rows.repartition(tasks, "group").sortWithinPartitions("group", "node").mapInArrow(compare, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def candidate_shingles(docs: DataFrame, sets: DataFrame, groups: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` of every set that shares a block with another, from one text each."""
    wanted = sets.join(groups.select("node").distinct(), "node", "left_semi").select(F.col("doc_id").alias("wanted_id"), "text_hash").checkpoint()
    if wanted.count() <= FEW:
        wanted = F.broadcast(wanted)
    same = (F.xxhash64(docs["text"]) == wanted["text_hash"]) & docs["doc_id"].cast("long").eqNullSafe(wanted["wanted_id"])
    texts = docs.join(wanted, same, "left_semi").select("text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = shingle_set(text.as_py(), shingle_words)
                node = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([int(node)]), pa.array([found.view(np.int64)], pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.mapInArrow(collect, "node long, shingles array<long>").dropDuplicates(["node"])


def similar_sets(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of every set that is similar to another one, directly or by a chain.

    Sets that share a block are compared by sketch. At first only as many pairs are checked as could
    connect each group. Where that failed, because a pair only looked similar, all pairs that are
    still unconnected and look similar are checked, so no link between two groups is lost.
    """
    groups = meeting_groups(sets).checkpoint()
    shingles = candidate_shingles(docs, sets, groups, shingle_words).checkpoint()
    alone = groups.select("node", F.col("node").alias("root")).limit(0)
    links = verified(likely_pairs(groups, sets, alone, percent, every=False), shingles, percent).checkpoint()
    roots = component_roots(links).checkpoint()
    more = verified(likely_pairs(groups, sets, roots, percent, every=True), shingles, percent).checkpoint()
    return roots if more.isEmpty() else component_roots(links.unionByName(more))


def similar_documents(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two texts are linked if the shingles they share are at least ``percent`` of all that either
    has. ``component_id`` is the smallest doc_id that a chain of links reaches, the document's own
    included. Missing, empty and blank texts have no shingles and are linked with nothing, not
    even with each other. Rows without a doc_id take part in chains, but name no component.
    Texts are told apart by a 64-bit digest of their shingles.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = sketched_texts(docs, shingle_words, percent).checkpoint()
    sets = rows.where(F.size("keys") > 0).dropDuplicates(["node"]).checkpoint()
    roots = similar_sets(docs, sets, shingle_words, percent).withColumnRenamed("node", "of_node")
    known = rows.select("doc_id", "node", "size")
    rooted = known.where(F.col("size") > 0).groupBy("node").agg(F.min("doc_id").alias("first"))
    rooted = rooted.join(roots, rooted["node"] == roots["of_node"], "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_node = rooted.join(named, "root").select("node", "component_id")
    linked = known.where(F.col("size") > 0).join(of_node, "node").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    alone = known.where(F.col("size") == 0).select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_documents(spark.read.parquet(table_path(root, "documents")))
