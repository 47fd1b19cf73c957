"""Removal of long strings that occur before, across and inside documents.

Every byte covered by a string of 100 bytes that also starts earlier is a repeat. Texts are first
cut where their content says so: all windows of 100 bytes in a row that share their smallest
24-byte gram form a segment, so equal windows always lie in segments with the same gram. Segments
that repeat as a whole are found by their digests. Of the others with a gram in common, a suffix
array is built for many segments at once, column by column from their ends: each round inserts
one symbol of every segment into the Burrows-Wheeler transform and updates the common prefixes.
Where a gram is so common that its segments would overburden one task, their windows are compared
by digests instead, each window on its own, so that they spread over all tasks.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homelens.llm.characters import gram_hashes
from homelens.session import scratch_path
from homelens.sources.files import write_and_read
from homelens.sources.tables import table_path

LENGTH, GRAM = 100, 24
WINDOWS = LENGTH - GRAM + 1  # grams of a window, and so the most windows of a segment
LOW = np.uint64(0xFFFFFFFF)
# Two windows that share a gram go on alike for half the rest of a window, to its left or right.
HALF = (LENGTH - GRAM) // 2
# Bytes of segments whose suffixes are sorted together. Segments that share a gram stay together.
POOL = 1 << 20
# From about so many segments on, a gram's windows are compared one by one.
COMMON = 1 << 14
# Common grams are counted in one of so many blocks of text, each of so many characters.
SAMPLED, BLOCK = 64, 1 << 16
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, behind all others


def packed(start, windows, gram_at=0):
    """A segment's place: its start in the text, its number of windows, and where in it the gram lies."""
    return start << 16 | windows << 8 | gram_at


def unpacked(place):
    return place >> 16, place >> 8 & 255, place & 255


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, place and shared gram's hash of every segment of a text."""
    if len(text) < LENGTH:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    hashes = gram_hashes(np.frombuffer(text, dtype=np.uint8), GRAM)
    ranked = (hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    span = 1
    while span < WINDOWS:
        step = min(span, WINDOWS - span)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        span += step
    start = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    gram_at = (LOW - (ranked[start] & LOW)).astype(np.int64)
    return start, packed(start, np.diff(np.append(start, len(ranked))), gram_at - start), hashes[gram_at].view(np.int64)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The gram of every segment."""
    for batch in batches:
        found = [segments(t.encode())[2] for t in batch.column(0).to_pylist()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["gram"])


def common_grams(keyed: DataFrame, common: int = COMMON) -> np.ndarray:
    """Hashes of the grams that about ``common`` segments or more share, judged by a sample of blocks."""
    numbers = F.sequence(F.lit(0), F.floor(F.length("text") / BLOCK).cast("int"))
    chosen = F.filter(numbers, lambda k: F.pmod(F.xxhash64("doc", "version", k), F.lit(SAMPLED)) == 0)
    blocks = F.transform(chosen, lambda k: F.substring(F.col("text"), k * BLOCK + 1, F.lit(BLOCK)))
    found = (keyed.select(F.explode(blocks).alias("text")).mapInArrow(_grams, "gram long")
             .groupBy("gram").count().where(F.col("count") >= max(common // SAMPLED, 1)).select("gram").collect())
    return np.array(sorted(r["gram"] for r in found), dtype=np.int64)


def _marked(parts: list[tuple[np.ndarray, ...]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Joined columns in order of gram, content, doc, version and place, and which rows repeat a content."""
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort(columns[4::-1])
    columns = [c[order] for c in columns]
    same = [c[1:] == c[:-1] for c in columns]
    return columns, np.concatenate([[False], same[0] & same[1] & ~(same[2] & same[3] & same[4])])


def _batch(columns: list[np.ndarray], repeats: np.ndarray) -> pa.RecordBatch:
    gram, content, doc, version, place = columns[:5]
    # A known repeat needs to meet no other segment: any task may take it.
    gram = np.where(repeats, content ^ doc ^ version ^ place, gram)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (gram, content, doc, version, place, repeats)],
                                      ["gram", "content", "doc", "version", "place", "repeats"])


def _digests(text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A digest of each part of a text."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(text[s:e]) for s, e in zip(start.tolist(), end.tolist())),
                       dtype=np.uint64, count=len(start)).view(np.int64)


def _windows(text: bytes, doc: int, version: int, place: int) -> tuple[np.ndarray, ...]:
    """Each window of a segment as a segment of its own, with the whole window as its gram."""
    start, windows, _ = unpacked(place)
    starts = start + np.arange(windows)
    gram = gram_hashes(np.frombuffer(text[start:start + windows + LENGTH - 1], dtype=np.uint8), LENGTH).view(np.int64)
    return gram, _digests(text, starts, starts + LENGTH), np.full(windows, doc), np.full(windows, version), packed(starts, 1)


def described(keyed: DataFrame, common: int = COMMON) -> DataFrame:
    """All segments; of those with a common gram, all windows.

    Those that repeat within a batch are marked, so that few of them meet later.
    """
    shared = keyed.sparkSession.sparkContext.broadcast(common_grams(keyed, common))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions, texts = (c.to_pylist() for c in batch.columns)
            texts, parts = [(t or "").encode() for t in texts], []
            for row, text in enumerate(texts):
                start, place, gram = segments(text)
                if len(start):
                    content = _digests(text, start, start + unpacked(place)[1] + LENGTH - 1)
                    parts.append((gram, content, *(np.full(len(start), v) for v in (docs[row], versions[row])), place,
                                  np.full(len(start), row)))
            if not parts:
                continue
            columns, repeats = _marked(parts)
            split = np.isin(columns[0], shared.value) & ~repeats
            yield _batch([c[~split] for c in columns], repeats[~split])
            doc, version, place, row = (c[split].tolist() for c in columns[2:])
            for k in range(0, len(row), COMMON):
                yield _batch(*_marked([_windows(texts[r], d, v, p) for d, v, p, r in
                                       zip(*(c[k:k + COMMON] for c in (doc, version, place, row)))]))

    return keyed.mapInArrow(describe, "gram long, content long, doc long, version long, place long, repeats boolean")


def _compared(found: DataFrame) -> DataFrame:
    """The segments that repeat as a whole (``again``), and the first ones that may repeat in part.

    A segment is worth a closer look if segments of other content share its gram.
    """
    order = Window.partitionBy("gram").orderBy("content", "doc", "version", "place")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = {c: F.lag(c).over(order) for c in ("content", "doc", "version", "place")}
    same = F.coalesce(before["content"] == F.col("content"), F.lit(False))
    itself = F.coalesce((before["doc"] == F.col("doc")) & (before["version"] == F.col("version"))
                        & (before["place"] == F.col("place")), F.lit(False))
    return (found.select("gram", "doc", "version", "place", (F.col("repeats") | (same & ~itself)).alias("again"),
                             (F.first("content").over(whole) != F.last("content").over(whole)).alias("mixed"))
            .where(F.col("again") | F.col("mixed")).drop("mixed"))


def suffix_array(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes of some texts in order, and their common prefixes with the one before.

    Positions count through the joined texts. In each round, every text that has a symbol left
    inserts the suffix that starts with it. Where it belongs follows from the transform so far:
    suffixes stand in the order of their first symbols, and those that start alike in the order
    of their rests. Common prefixes are counted up to the length that matters.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8) + np.uint8(1)  # UTF-8 has no byte 255; 0 is free
    start = np.cumsum(sizes) - sizes
    n = len(texts)
    place = (start + sizes).astype(np.int32)  # of the suffix in each row; at first the empty ones
    prefix = np.zeros(n, dtype=np.uint8)     # shared with the row before
    owner = np.arange(n, dtype=np.int32)     # text whose latest suffix this is, or -1
    symbol = np.where(sizes > 0, joined[np.maximum(place - 1, 0)] if len(joined) else 0, 0).astype(np.uint8)
    while (owner >= 0).any():
        ended = len(symbol) - np.count_nonzero(symbol)
        rest = np.argsort(symbol, kind="stable")[ended:]  # row of each suffix's rest, in the new order
        fresh = np.flatnonzero(owner[rest] >= 0)
        texts_of = owner[rest[fresh]]
        fresh += n
        size = n + len(rest)
        old_rows = np.ones(size, dtype=bool)
        old_rows[fresh] = False
        grown = [np.empty(size, dtype=a.dtype) for a in (place, prefix, symbol)]
        for old, wide in zip((place, prefix, symbol), grown):
            wide[old_rows] = old
        grown[0][fresh] = at = place[rest[fresh - n]] - 1
        grown[2][fresh] = np.where(at > start[texts_of], joined[np.maximum(at - 1, 0)], 0)
        touched = np.unique(np.concatenate([fresh, fresh + 1]))
        touched = touched[(touched > n) & (touched < size)]
        low, high = rest[touched - 1 - n], rest[touched - n]
        alike = symbol[low] == symbol[high]
        grown[1][touched] = 0
        grown[1][touched[alike]] = np.minimum(_least(prefix, low[alike] + 1, high[alike] + 1), LENGTH - 1) + 1
        if n < size:
            grown[1][n] = 0
        place, prefix, symbol = grown
        owner = np.full(size, -1, dtype=np.int32)
        owner[fresh] = texts_of
    return place[n:], prefix[n:]


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value in each range; no range is empty."""
    order = np.argsort(low, kind="stable")
    bounds = np.stack([low[order], high[order]], axis=1).ravel()
    found = np.empty(len(low), dtype=values.dtype)
    found[order] = np.minimum.reduceat(np.append(values, values[-1:]), bounds)[::2] if len(low) else 0
    return found


def repeated_windows(texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and offset of every window that an earlier window of the collection equals.

    ``doc`` and ``start`` tell where each text comes from; they decide which window is earlier.
    """
    if not texts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    place, prefix = suffix_array(texts)
    ends = np.cumsum([len(t) for t in texts])
    text = np.searchsorted(ends, place, side="right")
    alike = prefix >= LENGTH
    kept = alike | np.append(alike[1:], False)
    group, text, place = np.cumsum(~alike)[kept], text[kept], place[kept]
    offset = place - (ends[text] - np.array([len(t) for t in texts])[text])
    order = np.lexsort((start[text] + offset, doc[text], group))
    group, text, offset = group[order], text[order], offset[order]
    from_doc, from_start = doc[text], start[text] + offset
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, dtype=np.int64)
    leader = np.repeat(first, np.diff(np.append(first, len(group))))
    later = (from_doc != from_doc[leader]) | (from_start != from_start[leader])
    return text[later], offset[later]


def may_repeat(texts: list[bytes], gram_at: list[int]) -> np.ndarray:
    """Indices of the texts that share what lies left or right of their gram with another text.

    Others can't share a whole window, however common their gram is.
    """
    left = [t[g - HALF:g + GRAM] if g >= HALF else b"" for t, g in zip(texts, gram_at)]
    right = [t[g:g + GRAM + HALF] if len(t) >= g + GRAM + HALF else b"" for t, g in zip(texts, gram_at)]
    lefts, rights = Counter(left), Counter(right)
    lefts[b""] = rights[b""] = 0
    return np.array([k for k, (a, b) in enumerate(zip(left, right)) if lefts[a] > 1 or rights[b] > 1], dtype=np.int64)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of repeated windows, from segments in order of gram."""
    gram, key, start, gram_at, texts, size = [], [], [], [], [], 0

    def search() -> pa.RecordBatch:
        some = may_repeat(texts, gram_at)
        keys = sorted(set(key))
        number = {k: n for n, k in enumerate(keys)}
        docs, starts = np.array([number[k] for k in key], dtype=np.int64)[some], np.array(start, dtype=np.int64)[some]
        text, offset = repeated_windows([texts[k] for k in some.tolist()], docs, starts)
        doc, version = np.array(keys, dtype=np.int64)[docs[text]].T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, version, packed(starts[text] + offset, 1))],
                                          ["doc", "version", "place"])

    for batch in batches:
        for g, d, v, s, at, t in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= POOL and g != gram[-1]:
                yield search()
                gram, key, start, gram_at, texts, size = [], [], [], [], [], 0
            gram.append(g)
            key.append((d, v))
            start.append(s)
            gram_at.append(at)
            texts.append(t)
            size += len(t)
    if texts:
        yield search()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that are to be compared."""
    kinds = [("gram", pa.int64()), ("doc", pa.int64()), ("version", pa.int64()), ("start", pa.int64()), ("gram_at", pa.int64()),
             ("bytes", pa.binary())]
    for batch in batches:
        rows = []
        for doc, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            text = text.encode()
            for one in wanted:
                start, windows, gram_at = unpacked(one["place"])
                rows.append((one["gram"], doc, version, start, gram_at, text[start:start + windows + LENGTH - 1]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated strings, as bytes, with what was removed."""
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            text = (text or "").encode()
            change = np.zeros(len(text) + 1, dtype=np.int64)
            if places:
                start, windows, _ = unpacked(np.array(places, dtype=np.int64))
                np.add.at(change, start, 1)
                np.add.at(change, start + windows + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
            left = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if places else text
            rows.append((doc, len(text), int(gone.sum()), runs, left))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def with_keys(docs: DataFrame) -> DataFrame:
    """The texts with ``doc`` and ``version``, which together tell every text apart and put them in order."""
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(docs["text"]).alias("version"), docs["text"].alias("text"))


def without_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every text.

    A string starts earlier in a document with a smaller doc_id, or further up in the same one.
    Strings are judged on the texts as they come in. Missing and short texts lose nothing. Different
    texts with the same doc_id are documents of their own, in a fixed order; rows that repeat both
    count as one document. Those without a doc_id come after all others.
    What is left of a text may end within a character, so it is returned as bytes. ``common`` is
    about how many segments with the same gram one task takes.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = with_keys(docs)
    compared = write_and_read(_compared(described(keyed, common)), scratch_path(spark, f"segments-{uuid.uuid4().hex}"))
    wanted = (compared.where(~F.col("again")).groupBy("doc", "version")
              .agg(F.collect_list(F.struct("gram", "place")).alias("wanted")))
    opened = (keyed.join(wanted, ["doc", "version"]).select("doc", "version", "text", "wanted")
              .mapInArrow(_cut_out, "gram long, doc long, version long, start long, gram_at long, bytes binary"))
    partly = (opened.repartition(tasks, "gram").sortWithinPartitions("gram")
              .mapInArrow(_searched, "doc long, version long, place long"))
    places = (compared.where("again").select("doc", "version", "place").unionByName(partly)
              .groupBy("doc", "version").agg(F.collect_list("place").alias("places")))
    kept = keyed.join(places, ["doc", "version"], "left").select("doc", "text", "places").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated strings of 100 bytes take from every document, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(table_path(root, "documents")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
