"""Token counts of a byte-level BPE tokenizer, with a shortcut for words that are one token.

The tokenizer first splits a text into pre-tokens, then merges bytes inside each of them. Before
any text is read, every vocabulary string is encoded alone; those that come out as one token are
known to count 1 wherever they are a whole pre-token. Only the other pre-tokens are merged.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

from homelens.sources.tables import table_path

# How byte-level BPE splits a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLASSES = (r"\p{L}", r"\p{N}", r"\s")
REMEMBERED = 200_000  # merged pre-tokens of up to 40 characters that a worker keeps


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that the merges turn into a single token when they stand alone."""
    byte_of = {letter: b for b, letter in byte_letters().items()}
    proved = set()
    for string in tokenizer.get_vocab(with_added_tokens=False):
        if all(c in byte_of for c in string) and len(tokenizer.model.tokenize(string)) == 1:
            try:
                proved.add(bytes(byte_of[c] for c in string).decode())
            except UnicodeDecodeError:
                continue  # part of a character, never a whole pre-token
    return frozenset(proved)


def disputed_characters(tokenizer: Tokenizer) -> frozenset[str]:
    """Characters that the tokenizer's regular expressions class otherwise than Python's do."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    found: set[str] = set()
    for name in CLASSES:
        theirs = set(every) - set(normalizers.Replace(Regex(name), "").normalize_str(every))
        found |= theirs ^ set(regex.findall(name, every))
    return frozenset(found)


class _Merged(dict):
    """Tokens of a pre-token: looked up where known, merged by the tokenizer's model where not."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.letters, self.room = tokenizer.model, byte_letters(), REMEMBERED

    def __missing__(self, piece: str) -> int:
        count = len(self.model.tokenize("".join(map(self.letters.__getitem__, piece.encode()))))
        if self.room and len(piece) <= 40:
            self[piece] = count
            self.room -= 1
        return count


class TokenCounter:
    """Counts the tokens of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str, whole: frozenset[str], disputed: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokens_of = _Merged(self.tokenizer, whole)
        self.split = regex.compile(PRE_TOKEN).findall
        self.disputed = disputed
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.added and self.added.search(text):
            parts = self.added.split(text)  # an added token counts 1 and parts the text
            return len(parts) - 1 + sum(map(self._count_plain, parts))
        return self._count_plain(text)

    def _count_plain(self, text: str) -> int:
        if not text.isascii() and not self.disputed.isdisjoint(text):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return sum(len(self.tokenizer.model.tokenize(piece)) for piece, _ in pieces)
        return sum(map(self.tokens_of.__getitem__, self.split(text)))


@lru_cache(maxsize=4)
def _proof(definition: str) -> tuple[frozenset[str], frozenset[str]]:
    """What is known of a tokenizer before any text is read."""
    tokenizer = Tokenizer.from_str(definition)
    return whole_tokens(tokenizer), disputed_characters(tokenizer)


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[str], disputed: frozenset[str]) -> TokenCounter:
    """Built once in each Python worker."""
    return TokenCounter(definition, whole, disputed)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text, without begin or end tokens; a missing text has none.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library.
    Only the driver reads it. Strings of added tokens inside a text count as those tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    for token in Tokenizer.from_str(definition).get_added_tokens_decoder().values():
        if token.lstrip or token.rstrip or token.single_word:
            raise ValueError(f"added token {token.content!r} takes in its surroundings, which isn't supported")
    shared = spark.sparkContext.broadcast((definition, *_proof(definition)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(*shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(root, "documents"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(spark, F.col("text"), file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
