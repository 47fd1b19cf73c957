"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

The patterns find e-mail and IP addresses, payment cards and phone numbers in their usual forms.
The field learns from those finds, and from variants of them such as numbers without a country
code. It scores whole candidate segments and chooses boundaries and kinds together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Stretches that may hold personal data in an unusual form: many digits, or a written-out @.
STRETCH = re.compile(r"[(+]?[0-9][0-9 ().+/-]{5,}[0-9]|[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9.-]{1,255}")
TOKEN = re.compile(r"\(at\)|\[at\]|[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
SIGN = re.compile(r"@|\(at\)|\[at\]")
MOST_TOKENS = 12  # of one entity

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, sign = 0, text.find("@")
    while sign >= 0:
        name = sign - len(text[free:sign]) + len(text[free:sign].rstrip(LOCAL))
        domain = DOMAIN.match(text, sign + 1) if name < sign else None
        free = sign + 1
        if domain:
            yield "email", name, domain.end()
            free = domain.end()
        sign = text.find("@", free)


def _addresses(text: str) -> Iterator[Span]:
    for chain in NUMBERS.finditer(text) if "." in text else ():
        parts, at = chain[0].split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield "ip", at, end
            at = end + 1


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of every find of the patterns, by start and then in order of kind."""
    found = [*_emails(text), *_addresses(text)]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _features(text: str, start: int, end: int) -> list[str]:
    """What a candidate looks like as a whole, and what it touches."""
    part = text[start:end]
    groups = re.findall("[0-9]+", part)
    digits = "".join(groups)
    before, after = text[start - 1:start], text[end:end + 1]
    return ["always", f"digits {len(digits)}", "groups " + "-".join(str(min(len(g), 9)) for g in groups[:8]),
            "marks " + "".join(sorted(set(re.sub("[A-Za-z0-9]", "", part)))), f"first {part[0] if not part[0].isalnum() else 'x'}",
            f"touches {before.isalnum() or before in ('.', '-', '+')} {after.isalnum()}",
            f"checksum {14 <= len(digits) <= 19 and luhn(digits)}", f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
            f"sign {bool(SIGN.search(part))} {'.' in part.rpartition('at')[2]}"]


class SegmentField:
    """A semi-Markov conditional random field over the tokens of a stretch of text."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def _candidates(self, text: str, low: int, high: int) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
        """Number of tokens, and token and character bounds of all segments that might be an entity."""
        tokens = [m.span() for m in TOKEN.finditer(text, low, high)]
        found = []
        for i, (start, _) in enumerate(tokens):
            if not (text[start].isalnum() or text[start] in "(+"):
                continue
            for j in range(i + 1, min(i + MOST_TOKENS, len(tokens)) + 1):
                end = tokens[j - 1][1]
                part = text[start:end]
                if part[-1].isalnum() and (sum(map(str.isdigit, part)) >= 4 or SIGN.search(part)):
                    found.append((i, j, start, end, _features(text, start, end)))
        return len(tokens), found

    def _score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def decode(self, text: str, low: int, high: int) -> list[Span]:
        """The best way to cut the stretch into entities and single tokens."""
        size, candidates = self._candidates(text, low, high)
        ending: dict[int, list] = {}
        for i, j, start, end, features in candidates:
            ending.setdefault(j, []).extend((i, self._score(kind, features), (kind, start, end)) for kind in KINDS)
        best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
        for j in range(1, size + 1):
            best.append(max([(best[j - 1][0], j - 1, None), *((best[i][0] + s, i, span) for i, s, span in ending.get(j, ()))],
                            key=lambda way: way[0]))
        spans, j = [], size
        while j:
            if best[j][2]:
                spans.append(best[j][2])
            j = best[j][1]
        return spans

    def fit(self, stretches: list[tuple[str, int, int, set[Span]]], rounds: int = 8, step: float = 0.5) -> SegmentField:
        """Raise the likelihood of the given spans against all other segmentations."""
        squares: dict[tuple[str, str], float] = {}
        prepared = [(*self._candidates(text, low, high), spans) for text, low, high, spans in stretches]
        for _ in range(rounds):
            for size, candidates, spans in prepared:
                ways = [(i, j, kind, features, self._score(kind, features), (kind, start, end) in spans)
                        for i, j, start, end, features in candidates for kind in KINDS]
                forward, backward = self._sums(size, ways)
                slope: dict[tuple[str, str], float] = {}
                for i, j, kind, features, score, true in ways:
                    off = true - exp(min(forward[i] + score + backward[j] - forward[size], 0.0))
                    if abs(off) > 1e-4:
                        for f in features:
                            slope[kind, f] = slope.get((kind, f), 0.0) + off
                for key, value in slope.items():
                    squares[key] = squares.get(key, 1e-2) + value * value
                    self.weights[key] = 0.9999 * self.weights.get(key, 0.0) + step * value / squares[key] ** 0.5
        return self

    @staticmethod
    def _sums(size: int, ways: list) -> tuple[list[float], list[float]]:
        """Log sums over all segmentations up to, and from, each token."""
        def add(values: list[float]) -> float:
            top = max(values)
            return top + log(sum(exp(v - top) for v in values))

        into: dict[int, list] = {}
        out: dict[int, list] = {}
        for i, j, _, _, score, _ in ways:
            into.setdefault(j, []).append((i, score))
            out.setdefault(i, []).append((j, score))
        forward, backward = [0.0], [0.0] * (size + 1)
        for j in range(1, size + 1):
            forward.append(add([forward[j - 1], *(forward[i] + s for i, s in into.get(j, ()))]))
        for i in reversed(range(size)):
            backward[i] = add([backward[i + 1], *(backward[j] + s for j, s in out.get(i, ()))])
        return forward, backward


def training_stretches(texts: Iterable[str]) -> list[tuple[str, int, int, set[Span]]]:
    """Stretches of text with the patterns' finds, and variants that the patterns don't know."""
    found = []
    for text in texts:
        spans = pattern_spans(text)
        for m in STRETCH.finditer(text):
            low, high = max(m.start() - 1, 0), min(m.end() + 1, len(text))
            piece = text[low:high]
            inside = {(k, s - low, e - low) for k, s, e in spans if low <= s and e <= high}
            found.append((piece, 0, len(piece), inside))
            for kind, start, end in inside if len(inside) == 1 else ():
                part = piece[start:end]
                if kind == "phone" and (code := re.match(r"\+[0-9]+[ -]", part)):
                    part = part[code.end():]
                elif kind == "email":
                    part = part.replace("@", "(at)")
                else:
                    continue
                varied = piece[:start] + part + piece[end:]
                found.append((varied, 0, len(varied), {(kind, start, start + len(part))}))
    return found


def learned_field(docs: DataFrame, most_docs: int = 600, most_stretches: int = 1500) -> SegmentField:
    """A field learned from stretches of whole texts, at most ``most_stretches`` of ``most_docs`` texts.

    Both come first by hash among all texts with digits or @. Only hashes are compared at first, and
    then only the chosen stretches, which are short, reach the driver.
    """
    likely = docs.select("text", F.xxhash64("doc_id", "text").alias("order")).where(F.col("text").rlike("[0-9]{5}|[0-9] ?[(.]|@"))
    orders = [r["order"] for r in likely.select("order").distinct().orderBy("order").limit(most_docs).collect()]
    if not orders:
        return SegmentField()
    chosen = (docs.select("text", F.xxhash64("doc_id", "text").alias("order")).where(F.col("order").isin(orders))
              .dropDuplicates(["order"]).select("text"))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(piece, [dict(zip(("kind", "start", "end"), s)) for s in sorted(inside)])
                     for piece, _, _, inside in training_stretches(batch["text"])]
            yield pd.DataFrame(found, columns=["piece", "inside"])

    rows = (chosen.mapInPandas(stretches, "piece string, inside array<struct<kind:string,start:int,end:int>>")
            .orderBy(F.xxhash64("piece"), "piece").limit(most_stretches).collect())
    return SegmentField().fit([(r["piece"], 0, len(r["piece"]), {tuple(s) for s in r["inside"]}) for r in rows])


def all_spans(text: str, field: SegmentField, base: list[Span]) -> list[Span]:
    """The patterns' finds and the field's further ones, which never overlap them."""
    added, taken = [], sorted((s, e) for _, s, e in base)
    for m in STRETCH.finditer(text) if field.weights else ():
        low, high = max(m.start() - 1, 0), min(m.end() + 1, len(text))
        near = [(s, e) for s, e in taken if s < high and e > low] if taken else []
        added += [span for span in field.decode(text, low, high)
                  if not any(s < span[2] and e > span[1] for s, e in near) and not (added and added[-1][2] > span[1])]
    return in_order([*base, *added])


FOUND = "base array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>"


def personal_spans(spark: SparkSession, text: Column, field: SegmentField) -> Column:
    """``base`` (the patterns' finds) and ``spans`` (all finds) of every text, read to its end.

    Positions are code points, the end exclusive. Missing and empty texts have no finds.
    """
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        base = [pattern_spans(t or "") for t in texts]
        spans = [all_spans(t or "", shared.value, b) for t, b in zip(texts, base)]
        rows = lambda found: pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in f] for f in found], dtype=object)
        return pd.DataFrame({"base": rows(base), "spans": rows(spans)})

    return find(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' finds, and all spans."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = docs.select("doc_id", personal_spans(spark, F.col("text"), learned_field(docs)).alias("found"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found.base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(line(F.col("found.base")), 256).alias("base_sha256"),
                        line(F.col("found.spans")).alias("spans"))
