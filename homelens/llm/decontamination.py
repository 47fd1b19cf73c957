"""Benchmark passages inside documents, found with a few edits allowed.

A passage that occurs with at most e edits shares a known number of character q-grams with the
place where it occurs, all on neighbouring diagonals (position in the document minus position in
the passage). Shared q-grams are counted in overlapping bands of diagonals; bands that reach the
number are aligned with the passage, letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.llm.characters import folded, gram_hashes
from homelens.sources.tables import table_path

GRAM = 12
# Edits allowed for each character of a passage.
EDIT_SHARE = 0.05
# Longer passages are looked for in pieces of this length, so that bands stay narrow.
PIECE = 400
# Benchmark text that one pass over the documents looks for; more text takes more passes.
CHARS_PER_PASS = 8_000_000
# Long texts are searched in windows of this many characters, which overlap by more than the longest
# occurrence of a piece; a window with more meetings of equal q-grams than this is halved.
WINDOW, OVERLAP, MEETINGS = 1 << 16, 3 * PIECE, 1 << 21
SLOTS = 22  # bits of the table that sorts out most positions at once

MATCH = "array<struct<item_id:long,edits:int,end:int>>"


class PassageIndex:
    """The q-grams of all benchmark passages, and the search for passages in texts."""

    def __init__(self, items: tuple[tuple[int | None, str], ...]):
        self.item_ids: list[int | None] = []
        self.codes: list[np.ndarray] = []
        for item_id, text in items:
            codes = folded(text)
            pieces = max(-(-len(codes) // PIECE), 1)
            for piece in np.array_split(codes, pieces):
                if len(piece) >= GRAM:
                    self.item_ids.append(item_id)
                    self.codes.append(piece)
        sizes = np.array([len(c) for c in self.codes], dtype=np.int64)
        # With more edits than this, a passage need not share any q-gram with its occurrence.
        self.edits = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - GRAM) // GRAM)
        self.needed = sizes - GRAM + 1 - GRAM * self.edits
        grams = [gram_hashes(c, GRAM) for c in self.codes]
        hashes = np.concatenate([*grams, np.zeros(0, dtype=np.uint64)])
        passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, dtype=np.int64)]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.passage, self.place = hashes[order], passage[order], place[order]
        self.slots = np.zeros(1 << SLOTS, dtype=bool)
        self.slots[(self.hashes >> np.uint64(64 - SLOTS)).astype(np.int64)] = True

    def search(self, text: str | None) -> list[tuple[int | None, int, int]]:
        """Item, edits and end position of the best occurrence of each item in the text.

        A long text is searched in overlapping windows that hold every possible occurrence whole. A
        window in which q-grams meet too often is halved. A window whose text came up before
        is passed over: the earlier occurrence counts.
        """
        codes, best, seen = folded(text), {}, set()
        windows = [(at, min(at + WINDOW + OVERLAP, len(codes))) for at in range(0, max(len(codes) - OVERLAP, 1), WINDOW)][::-1]
        while windows:
            start, end = windows.pop()
            part = codes[start:end]
            if len(codes) > len(part):
                digest = xxhash.xxh3_128_digest(part.tobytes())
                if digest in seen:
                    continue
                seen.add(digest)
            hashes = gram_hashes(part, GRAM)
            at = np.flatnonzero(self.slots[(hashes >> np.uint64(64 - SLOTS)).astype(np.int64)])
            if not len(at):
                continue
            low, high = (np.searchsorted(self.hashes, hashes[at], side=s) for s in ("left", "right"))
            if (high - low).sum() > MEETINGS and len(part) > 2 * OVERLAP:
                half = (start + end) // 2
                windows += [(half - OVERLAP // 2, end), (start, half + OVERLAP // 2)]
                continue
            for item, edits, last in self._search_window(part, at, low, high):
                if item not in best or (edits, start + last) < best[item]:
                    best[item] = (edits, start + last)
        return [(item, edits, end) for item, (edits, end) in best.items()]

    def _search_window(self, codes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int | None, int, int]]:
        """Occurrences in a window, of whose q-grams those at ``at`` meet the index from ``low`` to ``high``."""
        times = high - low
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
        passage = self.passage[entry]
        width = self.edits[passage] + 1
        band = (np.repeat(at, times) - self.place[entry]) // width
        keys = np.stack([np.concatenate([passage, passage]), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])[:keys.shape[1]])
        shared = np.diff(np.append(first, keys.shape[1]))
        passage, band = keys[:, first]
        enough, exact = shared >= self.needed[passage], -1
        for p, b in zip(passage[enough].tolist(), band[enough].tolist()):
            if p == exact:  # bands come in order, so a later one can't end earlier without edits
                continue
            edits, end = self._align(codes, p, b)
            if edits <= self.edits[p]:
                yield self.item_ids[p], edits, end
                exact = p if edits == 0 else exact

    def _align(self, codes: np.ndarray, passage: int, band: int) -> tuple[int, int]:
        """Fewest edits between a passage and any part of the text inside a band, and that part's end."""
        wanted, spare = self.codes[passage], int(self.edits[passage])
        first = band * (spare + 1) - spare  # a path may leave the band by as many diagonals as it has edits
        width = 2 * (spare + 1) + 2 * spare
        part = np.full(len(wanted) + width, -1, dtype=np.int64)
        low, high = max(first, 0), min(first + len(part), len(codes))
        part[low - first:high - first] = codes[low:high]
        steps = np.arange(width)
        row = np.zeros(width, dtype=np.int64)
        for i, code in enumerate(wanted.tolist()):
            moved = row + (part[i:i + width] != code)
            moved[:-1] = np.minimum(moved[:-1], row[1:] + 1)
            row = np.minimum.accumulate(moved - steps) + steps
            if row.min() > spare:
                return spare + 1, -1
        end = int(np.argmin(row))
        return int(row[end]), min(first + end + len(wanted), len(codes))


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int | None, str], ...]) -> PassageIndex:
    """Built once in each Python worker."""
    return PassageIndex(items)


def passages_in(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items that each text contains, with the number of edits and the end position.

    Case and the kind of blank don't count. Items without a text, or with fewer than 12
    characters, are too short to tell a leak and match nothing; neither do missing texts.
    Benchmark text is sent to the executors in parts of bounded size.
    """
    spark = benchmark.sparkSession
    items = benchmark.where(F.length("text") >= GRAM).select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // CHARS_PER_PASS)
    found = F.array().cast(MATCH)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).distinct().collect()
        found = F.concat(found, _search(spark, tuple(sorted(((r["item_id"], r["text"]) for r in part), key=repr)))(text))
    return found


def _search(spark: SparkSession, items: tuple[tuple[int | None, str], ...]):
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(MATCH)
    def search(texts: pd.Series) -> pd.Series:
        index = _index(shared.value)
        names = ("item_id", "edits", "end")
        return pd.Series([[dict(zip(names, m)) for m in index.search(t)] for t in texts], dtype=object)

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it contains."""
    found = docs.select("doc_id", F.explode(passages_in(docs["text"], benchmark)).alias("match"))
    return found.select("doc_id", "match.item_id", "match.edits", "match.end")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that leaked into the documents."""
    return benchmark_leaks(spark.read.parquet(table_path(root, "documents")),
                           spark.read.parquet(table_path(root, "benchmark")))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return docs.where(F.size(passages_in(docs["text"], benchmark)) == 0)
