"""Near duplicates by SimHash: fingerprints of word shingles, linked where few bits differ.

Fingerprints within the radius must agree in some of their bit blocks, so only fingerprints that
share such blocks are compared. There, bit planes lie vertically: one word holds the same bit of
64 fingerprints, and bitwise counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators.components import component_roots
from homelens.session import ensure_checkpoint_dir
from homelens.sources.tables import table_path

SEED = 42  # of the shingles' XXH64
BITS = 64
WORDS_AT_ONCE = 1 << 16
# Fingerprints whose distances are counted together, and the most that one task takes of a
# larger set that shares its blocks: such a set is cut into parts, and each pair of parts is a task.
TILE = 512
PART = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's shingles as a signed 64-bit number.

    Words are split at ASCII blanks and A-Z are lower-cased. A text with fewer words than a
    shingle is one shingle; without words it has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    count, ones = max(len(words) - shingle_words + 1, 1), np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, WORDS_AT_ONCE):
        some = words[at:at + WORDS_AT_ONCE + shingle_words - 1]
        shingles = zip(*(some[k:] for k in range(shingle_words))) if len(some) >= shingle_words else [some]
        hashes = np.fromiter((digest(join(s), SEED) for s in shingles), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of every text of a column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    rows = np.zeros(-(-len(prints) // 64) * 64, dtype=np.uint64)
    rows[:len(prints)] = prints
    bits = np.unpackbits(rows.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _exceeds(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Where the count that is spread over the counter's planes is larger than the radius."""
    more, equal = over.copy(), ~over
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            more |= equal & counter[k]
            equal &= ~counter[k]
    return more


def close_pairs(queries: np.ndarray, planes: np.ndarray, rows: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of a query and one of ``rows`` fingerprints within the radius.

    A carry-save counter adds one plane after the other. As soon as every distance in the block
    exceeds the radius, the remaining planes are skipped.
    """
    counter = [np.zeros((len(queries), planes.shape[1]), dtype=np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros_like(counter[0]) if counter else np.zeros((len(queries), planes.shape[1]), dtype=np.uint64)
    for bit in range(BITS):
        mask = np.where(queries >> np.uint64(bit) & np.uint64(1), ~np.uint64(0), np.uint64(0))
        carry = planes[bit][None, :] ^ mask[:, None]
        for plane in counter:
            carry, plane[...] = plane & carry, plane ^ carry
        over |= carry
        if bit % 8 == 7 and not (~_exceeds(counter, over, radius)).any():
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    near = np.unpackbits(np.ascontiguousarray(~_exceeds(counter, over, radius)).view(np.uint8), axis=1, count=rows, bitorder="little")
    return np.nonzero(near)


class _Forest:
    """Union-find over positions; only links that join two trees are kept."""

    def __init__(self, size: int):
        self.parent = list(range(size))
        self.kept: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(self, a: int, b: int) -> None:
        x, y = self.root(a), self.root(b)
        if x != y:
            self.parent[max(x, y)] = min(x, y)
            self.kept.append((a, b))


def spanning_links(prints: np.ndarray, ends: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within the radius inside each group.

    ``ends`` has the end of each group in ``prints``. Small groups are compared together, a tile
    at a time: a close pair across two groups is as true a link as one within a group.
    """
    forest, first, n = _Forest(len(prints)), 0, len(prints)
    while first < n:
        fits = np.searchsorted(ends, first + TILE, side="right") - 1
        last = int(ends[fits]) if fits >= 0 and ends[fits] > first else int(ends[np.searchsorted(ends, first, side="right")])
        for at in range(first, last, TILE):
            block = prints[at:min(at + TILE, last)]
            planes = bit_planes(block)
            for q in range(first, at + 1, TILE):
                a, b = close_pairs(prints[q:min(q + TILE, last)], planes, len(block), radius)
                for x, y in zip((a + q).tolist(), (b + at).tolist()):
                    if x < y:
                        forest.link(x, y)
        first = last
    return forest.kept


def _shared_blocks(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for every choice of two bit blocks, out of ``radius + 2``.

    Two fingerprints within the radius differ in at most ``radius`` blocks, so some choice of two
    blocks is equal in both.
    """
    edges = [round(BITS * k / (radius + 2)) for k in range(radius + 3)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    choices = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    rows = F.explode(F.array(*(F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("blocks"))
                               for k, m in enumerate(signed))))
    return prints.select("print", rows.alias("of")).select("print", "of.choice", "of.blocks")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints within the radius of each other.

    ``prints`` has distinct fingerprints in its column ``print``. Not all close pairs are
    returned, but any two fingerprints that a chain of close pairs joins are joined by links.
    """
    keyed = _shared_blocks(prints, radius)
    sizes = keyed.groupBy("choice", "blocks").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    parts = F.ceil(F.col("n") / PART).cast("int")
    grouped = (keyed.join(sizes, ["choice", "blocks"])
               .withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("print", "choice", "blocks", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    keys = ["choice", "blocks", "low", "high"]
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                                       for c in batch.columns], axis=1)])
            if not len(held):
                continue
            ends = np.append(np.flatnonzero((held[1:, 1:] != held[:-1, 1:]).any(axis=1)) + 1, len(held))
            done = len(held) if batch is None else int(ends[-2]) if len(ends) > 1 else 0
            if done:
                values = np.ascontiguousarray(held[:done, 0])
                found = spanning_links(values.view(np.uint64), ends[ends <= done], radius)
                if found:
                    a, b = np.array(found).T
                    yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])
            held = held[done:]

    return (grouped.repartition(tasks, *keys).sortWithinPartitions(*keys)
            .select("print", *keys).mapInArrow(compare, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that a chain of links reaches, the document's own
    included. Missing and empty texts have fingerprint 0 and are linked like others. Rows
    without a doc_id keep their fingerprint and take part in chains, but never name a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")).checkpoint()
    roots = component_roots(fingerprint_links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = rooted.select("print", "root").join(named, "root").select("print", "component_id")
    return prints.join(of_print, prints["fingerprint"] == of_print["print"]).select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest doc_id.

    All columns are kept. Rows that repeat a doc_id are one document and stay or go together;
    rows without a doc_id stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
