"""Language identification by cross-parsing.

For every language a suffix automaton holds a sample of labelled text. A document is cut, from
left to right, into the longest phrases that occur in the sample. The closer the language, the
longer the phrases: the language that describes the document with the fewest phrases, each
weighed by the bits of a pointer into its sample, wins.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homelens.llm.characters import folded, letters
from homelens.sources.tables import table_path

UNDETERMINED = "und"
# Long texts are parsed in blocks of so many characters, many blocks at a time.
BLOCK = 512
BLANK, UNSEEN = 1, 0  # symbols of everything that isn't a letter, and of letters that no sample has
# Texts are parsed so many (block, language) pairs at a time.
PAIRS = 1 << 20
# Texts are encoded in groups of about so many characters, so that many long ones at once take little memory.
GROUP = 1 << 21


class Transitions:
    """A hash table from (state, symbol) to the next state, for many lookups at once."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray):
        bits = (4 * len(keys) + 1).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.targets = np.zeros(1 << bits, dtype=np.int32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] < 0]
            self.keys[slot[free]] = keys[free]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & self.last
        self.targets[slot] = targets

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The next states; 0 where there is none."""
        keys = keys.ravel()
        slot = self._slot(keys)
        found = self.keys[slot]
        missed = found != keys
        target = self.targets[slot]
        target[missed] = 0
        left = np.flatnonzero(missed & (found >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) & self.last
            found = self.keys[slot[left]]
            hit = found == keys[left]
            target[left[hit]] = self.targets[slot[left[hit]]]
            left = left[~hit & (found >= 0)]
        return target


class CrossParser:
    """Suffix automata of one text sample per language, joined in one transition table."""

    def __init__(self, languages: tuple[str, ...], samples: tuple[str, ...]):
        self.languages = languages
        codes = [folded(s) for s in samples]
        alphabet = np.unique(np.concatenate([c[letters()[c]] for c in codes]))
        self.symbols = np.where(letters(), np.int32(UNSEEN), np.int32(BLANK))
        self.symbols[alphabet] = np.arange(2, 2 + len(alphabet), dtype=np.int32)
        self.width = 2 + len(alphabet)
        # State 0 stands for "no such phrase".
        keys, targets, roots, first = [], [], [], 1
        self.begin = np.zeros((len(codes), self.width), dtype=np.int32)  # first step of a phrase in each language
        for k, c in enumerate(codes):
            states, source, symbol, target = _automaton(self._encode(c))
            keys.append((source + first) * self.width + symbol)
            targets.append(target + first)
            self.begin[k, symbol[source == 0]] = target[source == 0] + first
            roots.append(first)
            first += states
        self.table = Transitions(np.concatenate(keys), np.concatenate(targets))
        self.roots = np.array(roots, dtype=np.int32)
        self.bits = np.array([math.log2(len(c) + 2) for c in codes])

    def _encode(self, codes: np.ndarray) -> np.ndarray:
        """Symbols of a text, with each run of non-letters as one blank."""
        symbols = self.symbols[codes]
        blank = symbols == BLANK
        return symbols[~(blank & np.concatenate([[False], blank[:-1]]))]

    def costs(self, texts: list[str | None]) -> np.ndarray:
        """Bits a character that each language needs for each text; NaN for a text without letters."""
        encoded = [self._encode(folded(t)) for t in texts]
        lengths = np.array([len(e) for e in encoded], dtype=np.int64)
        lettered = np.array([bool((e != BLANK).any()) for e in encoded], dtype=bool)
        symbols = np.concatenate([*encoded, np.zeros(1, dtype=np.int32)])
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = np.repeat(np.cumsum(lengths) - lengths, blocks) + number * BLOCK
        size = np.minimum(lengths[owner] - number * BLOCK, BLOCK)
        order = np.argsort(-size, kind="stable")
        total = np.zeros((len(self.languages), len(texts)))
        for some in np.array_split(order, len(order) * len(self.languages) // PAIRS + 1):
            for language, found in enumerate(self._phrases(symbols, start[some], size[some])):
                total[language] += np.bincount(owner[some], weights=found, minlength=len(texts))
        cost = total.T * self.bits / np.maximum(lengths, 1)[:, None]
        cost[~lettered] = np.nan
        return cost

    def _phrases(self, symbols: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Number of phrases of every block (largest first) in every language."""
        count = np.zeros((len(self.roots), len(start)), dtype=np.int32)
        state = np.repeat(self.roots[:, None], len(start), axis=1)
        roots = np.repeat(self.roots[:, None], len(start), axis=1)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        for step, n in enumerate(active):
            symbol = symbols[start[:n] + step]
            old, root = state[:, :n], roots[:, :n]
            new = self.table[old.astype(np.int64) * self.width + symbol].reshape(old.shape)
            begins = (new == 0) | (old == root)  # the phrase can't go on, or none is open
            count[:, :n] += begins
            again = self.begin[:, symbol]
            state[:, :n] = np.where(new != 0, new, np.where(again != 0, again, root))
        return count

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text, and by what share it beats the next one."""
        group = np.cumsum([len(t or "") for t in texts]) // GROUP
        groups = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1)
        cost = np.concatenate([self.costs([texts[i] for i in some]) for some in groups])
        known = ~np.isnan(cost[:, 0])
        best = np.where(known, np.argmin(np.where(known[:, None], cost, 0), axis=1), 0)
        ranked = np.sort(cost, axis=1)
        score = 1 - ranked[:, 0] / ranked[:, 1] if len(self.languages) > 1 else np.ones(len(texts))
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, score, 0.0)


def _automaton(symbols: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The suffix automaton of one sequence: number of states, and each transition's state, symbol and next state."""
    edges: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for s in symbols.tolist():
        current = len(edges)
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p != -1 and s not in edges[p]:
            edges[p][s] = current
            p = link[p]
        if p != -1:
            q = edges[p][s]
            if longest[p] + 1 == longest[q]:
                link[current] = q
            else:
                clone = len(edges)
                edges.append(dict(edges[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p != -1 and edges[p].get(s) == q:
                    edges[p][s] = clone
                    p = link[p]
                link[q] = link[current] = clone
        last = current
    moves = np.array([(state, s, target) for state, out in enumerate(edges) for s, target in out.items()],
                     dtype=np.int64).reshape(-1, 3)
    return len(edges), *moves.T


@lru_cache(maxsize=1)
def _parser(languages: tuple[str, ...], samples: tuple[str, ...]) -> CrossParser:
    """Built once in each Python worker."""
    return CrossParser(languages, samples)


def labelled_sample(docs: DataFrame, max_chars: int = 1 << 14, docs_per_language: int = 96) -> dict[str, str]:
    """A text sample of up to ``max_chars`` characters for each value of ``lang``: what the automata learn from.

    Each language takes an equal part of up to ``docs_per_language`` documents, chosen by a hash
    of doc_id. Languages whose chosen documents hold no letter are left out.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= docs_per_language)
              .withColumn("among", F.count("*").over(Window.partitionBy("lang"))))
    part = max(max_chars // docs_per_language, 1) * 4
    take = F.greatest(F.lit(part), F.ceil(max_chars / F.col("among"))).cast("int")
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("lang", "place", F.substring(F.col("text"), F.lit(1), take).alias("text")).distinct().collect())
    texts: dict[str, list[str]] = {}
    for r in sorted((r for r in rows if r["text"]), key=lambda r: (r["lang"], r["place"], r["text"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    samples = {lang: " ".join(parts)[:max_chars] for lang, parts in texts.items()}
    return {lang: sample for lang, sample in samples.items() if any(map(str.isalpha, sample))}


def language(spark: SparkSession, text: Column, samples: dict[str, str]) -> Column:
    """A struct of ``lang`` and ``score`` for a text column, read to its last character.

    ``score`` is the share by which the winner's cost lies below the runner-up's (1 if only one
    language was learned). A missing text or one without letters is ``und`` with score 0, and so
    is every text if there are no samples. Ties go to the first language in order of name.
    """
    if not samples:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast((tuple(samples), tuple(samples.values())))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = _parser(*shared.value).predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": score})

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that language samples never come from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    samples = labelled_sample(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language(spark, F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """The documents whose language could be told, with all their columns.

    Texts that are missing or hold no letter go, as do those whose winner leads the runner-up by
    less than ``min_score``. If no document is labelled, no language can be ruled out, and every
    text with a letter stays.
    """
    samples = labelled_sample(docs)
    if not samples:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = language(docs.sparkSession, docs["text"], samples)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
