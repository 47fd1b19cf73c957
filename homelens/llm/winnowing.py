"""Document fingerprints by winnowing.

All runs of k characters are hashed. Of every window of w neighbouring hashes the smallest one is
kept, the rightmost if there are several, together with its position. Two texts that share a run
of at least w + k - 1 characters therefore always share a fingerprint hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.llm.characters import code_points, gram_hashes
from homelens.sources.tables import table_path

# Texts that share 15 characters in a row share a hash, so half of a short text is still recognised.
GRAM, WINDOW = 8, 8
LOW = np.uint64(0xFFFFFFFF)
# Results leave a task after this many texts, or whenever their strings reach this many characters.
TEXTS_AT_ONCE = 100
RESULT_CHARS = 4_000_000


class Fingerprint:
    """Chosen hashes of a text and their positions.

    A text with fewer characters than a gram is one gram; one with fewer grams than a window is
    one window. An empty or missing text has no hashes.
    """

    def __init__(self, text: str | None, gram: int = GRAM, window: int = WINDOW):
        codes = code_points(text)
        hashes = gram_hashes(codes, min(gram, len(codes))) if len(codes) else np.zeros(0, dtype=np.uint64)
        # The hash stands above the reversed position: of equal hashes the rightmost is smallest.
        ranked = (hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64))
        span, left = 1, min(window, len(hashes))
        while span < left:
            step = min(span, left - span)
            ranked = np.minimum(ranked[:-step], ranked[step:])
            span += step
        chosen = ranked[np.concatenate([[True], ranked[1:] != ranked[:-1]])] if len(ranked) else ranked
        self.hashes = (chosen >> np.uint64(32)).astype(np.uint32)
        self.positions = (LOW - (chosen & LOW)).astype(np.int64)

    def __str__(self) -> str:
        """``hash@position`` for each choice, in order of position."""
        pairs = np.stack([self.hashes.astype(np.int64), self.positions], axis=1).ravel()
        return ("%08x@%d " * len(self.hashes))[:-1] % tuple(pairs.tolist())

    @cached_property
    def distinct(self) -> np.ndarray:
        """The hashes in order, each once."""
        ordered = np.sort(self.hashes)
        return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered

    def likeness(self, other: Fingerprint) -> float:
        """Shared hashes as a part of both texts' hashes, from 0 to 1; two empty texts are alike."""
        own, others = self.distinct, other.distinct
        both = len(np.intersect1d(own, others, assume_unique=True))
        return 2 * both / (len(own) + len(others)) if len(own) + len(others) else 1.0


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of every text: an array of ``hash`` and ``position``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [Fingerprint(part.column(1)[k].as_py()) for k in range(part.num_rows)]
                ends = np.cumsum([0, *(len(f.hashes) for f in found)]).astype(np.int32)
                choices = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([f.hashes for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f.positions for f in found]))], ["hash", "position"])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), choices)],
                                                 ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        choose, "doc_id long, fingerprint array<struct<hash:long,position:long>>")


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most the value, looked up in two steps."""
    if not bounds:
        return F.lit(0)
    size = math.isqrt(len(bounds)) + 1
    rows = [bounds[k:k + size] for k in range(0, len(bounds), size)]
    upto = F.size(F.filter(F.lit([r[0] for r in rows]), lambda b: b <= value))
    inside = F.size(F.filter(F.element_at(F.array(*(F.lit(r) for r in rows)), upto), lambda b: b <= value))
    return F.when(upto == 0, 0).otherwise((upto - 1) * size + inside)


def with_following(docs: DataFrame) -> DataFrame:
    """Rows arranged so that each document is followed by the next one in descending doc_id.

    Documents are dealt out by ranges of doc_id. The first document of each range also closes the
    range above it, as a ``guest``; the very first one closes the last range. No task sees more
    than its own ranges. Missing ids come last. Rows that repeat an id stand in order of text.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)))
    shares = [k / tasks for k in range(1, tasks)]
    bounds = docs.agg(F.percentile_approx(key, shares or [0.5], 10 * max(tasks, 1000)).alias("at")).first()["at"] or []
    rows = docs.select(_range_number(key, sorted(set(bounds))).alias("range"), F.lit(False).alias("guest"), key.alias("key"), "doc_id", "text")
    # One row for each range, so as many as there are tasks.
    heads = sorted(rows.groupBy("range").agg(F.max("key").alias("key")).collect(), reverse=True)
    closes = {heads[k]["key"]: heads[k - 1]["range"] for k in range(len(heads))}
    if not closes:
        return rows
    places = spark.createDataFrame(list(closes.items()), "head long, closes int")
    guests = (rows.where(F.col("key").isin(list(closes))).join(F.broadcast(places), F.col("key") == F.col("head"))
              .select(F.col("closes").alias("range"), F.lit(True).alias("guest"), "key", "doc_id", "text"))
    return (rows.unionByName(guests).repartition(tasks, "range")
            .sortWithinPartitions("range", "guest", F.desc("key"), "text"))


def spliced(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the following text's start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


EDIT_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


def compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, of its spliced form and of the next text, and how alike they are.

    Texts are taken out of a batch one by one and results are handed on in small batches, so
    memory depends on the longest text and not on how many texts a batch holds.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [c.split()[0] for c in EDIT_COLUMNS.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    before, out, size = None, [], 0
    for batch in batches:
        for at in range(batch.num_rows):
            place, guest, doc_id, text = (c[at].as_py() for c in batch.columns)
            text = text or ""
            row = (place, guest, doc_id, text, Fingerprint(text))
            if before and before[0] == place and not before[1]:
                edited = spliced(before[3], text)
                print_of_edited = Fingerprint(edited)
                out.append((before[2], len(before[3]), hashlib.sha256(edited.encode()).hexdigest(), str(before[4]),
                            str(print_of_edited), before[4].likeness(print_of_edited), before[4].likeness(row[4])))
                size += len(out[-1][3]) + len(out[-1][4])
            before = row
            if size >= RESULT_CHARS:
                yield packed(out)
                out, size = [], 0
    if out:
        yield packed(out)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how well it survives the exchange of half the text."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return with_following(docs).select("range", "guest", "doc_id", "text").mapInArrow(compare_edits, EDIT_COLUMNS)
