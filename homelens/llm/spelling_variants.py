"""Spelling variants: words that differ in one letter, found by rotating them.

A terminator is put behind every word, and all rotations of the result are sorted. Whatever letter
of a word is edited, some rotation starts right behind it, so the edited letter stands at its end:
two words that differ in that letter share all of the rotation but the last letter, and a word
that lacks it is exactly the shared part. A scan of each shared part's group thus meets every pair
of neighbours. A group holds at most one word for each letter of the alphabet, and one without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
TERMINATOR = "\u0000"
# Distinct words that a task counts before it hands their numbers on.
WORDS_HELD = 500_000


def ascii_lower(text: str) -> str:
    """A-Z in lower case; all other letters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for the frequent words of all texts.

    Words are runs of Latin letters with A-Z in lower case. Each task adds up its own counts first.
    """
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words.findall(ascii_lower(text.as_py() or "")))
                if len(held) >= WORDS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Rotations of the terminated word, with the edited letter left off or with no letter edited.

    ``edited`` tells the two apart. Which letter of a run of equal ones is missing can't be told;
    ``first`` marks the one that counts.
    """
    def rotation(at: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, at + 1 + skipped, F.length(word)), F.lit(TERMINATOR), F.substring(word, F.lit(1), at))

    def letter(at: Column) -> Column:
        return F.substring(word, at, F.lit(1))

    skipping = F.transform(F.sequence(F.lit(0), F.length(word) - 1), lambda at: F.struct(
        rotation(at, 1).alias("shared"), F.lit(True).alias("edited"), ((at == 0) | (letter(at) != letter(at + 1))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: F.struct(
        rotation(at, 0).alias("shared"), F.lit(False).alias("edited"), F.lit(False).alias("first")))
    return F.concat(skipping, whole)


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has any, how many others are one edit away, and the most frequent of them.

    ``words`` has distinct, non-empty words in ``word`` and their numbers in ``n``. Edits are one
    inserted, deleted or replaced code point. Columns: ``word``, ``n_near``, ``form`` and
    ``form_n``; of equally frequent neighbours the first in code-point order is the form.
    """
    rotated = words.select("word", "n", F.explode(_rotations(F.col("word"))).alias("r"))
    # Sorted by falling number, then by word.
    member = F.struct((-F.col("n")).alias("less"), "word", "r.edited", "r.first")
    groups = rotated.groupBy("r.shared").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    split = groups.select("all", F.filter("all", lambda m: m["edited"]).alias("edited"), F.filter("all", lambda m: m["first"]).alias("longer"),
                          F.filter("all", lambda m: ~m["edited"]).alias("whole"))
    split = split.select("edited", "longer", "whole", F.explode("all").alias("own"))
    other = F.when(F.get("edited", F.lit(0))["word"] != F.col("own.word"), F.get("edited", F.lit(0))).otherwise(F.get("edited", F.lit(1)))
    shorter = F.when(F.col("own.first"), F.get("whole", F.lit(0)))

    def rank(found: Column) -> Column:
        return F.when(found.isNotNull(), F.struct(found["less"].alias("less"), found["word"].alias("word")))

    near = split.select(
        F.col("own.word").alias("word"),
        F.when(F.col("own.edited"), F.size("edited") - 1 + shorter.isNotNull().cast("int")).otherwise(F.size("longer")).alias("n_near"),
        F.when(F.col("own.edited"), F.least(rank(other), rank(shorter))).otherwise(rank(F.get("longer", F.lit(0)))).alias("best"))
    return (near.where(F.col("n_near") > 0).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, ``root``. There must be no circles.

    Every step doubles the length of the way that is known.
    """
    ways = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = ways.select(F.col("word").alias("via"), F.col("root").alias("end"))
        longer = ways.join(ahead, ways["root"] == ahead["via"], "left").select("word", F.coalesce("end", "root").alias("root"),
                                                                               F.col("end").isNotNull().alias("moved")).checkpoint()
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times_rarer: int = 5) -> DataFrame:
    """The frequent words of all texts, each with the usual form of which it may be a misspelling.

    A word is a variant of its most frequent neighbour at one edit's distance, if that one occurs
    at least ``times_rarer`` times (more than 1) as often. Columns: ``word``; ``form``, or null;
    ``root``, where the way from form to form ends (the word itself if it has no form); ``n``,
    the word's occurrences; ``n_near``, its neighbours; ``form_n``, the form's occurrences.

    Missing and empty texts have no words. Repeated rows count each time. Without frequent words
    the result is empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_length, min_count).checkpoint()
    near = near_words(words)
    known = words.join(near, "word", "left")
    usual = F.col("form_n") >= times_rarer * F.col("n")
    found = known.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                         F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
