"""Text quality by co-training.

One classifier sees only what a text says and looks like, the other only what is known about the
page: language, source and extent. Each labels the documents it is surest of for the other one.
At last both are weighed against labelled documents that neither has learned from.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.sources.tables import table_path

SAMPLE_CHARS = 20_000
MOST_WORDS = 2000


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _shape(text: str | None, words: list[str]) -> list[float]:
    """What a text looks like, whatever its language: each figure lies between 0 and about 1."""
    text, n = text or "", max(len(words), 1)
    letters = sum(map(str.isalpha, words))
    return [letters / n, len(set(words)) / n ** 0.8, sum(map(len, words)) / n / 10, words.count("|") / n,
            text.count("\n") / n, sum(w[-1] in ".,;:!?" for w in words) / n, float(n < 20)]


@dataclass
class Linear:
    """A logistic regression; a missing feature counts 0."""
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, decay: float = 1e-4, steps: int = 300) -> Linear:
        """Full-batch fit with momentum; both classes weigh the same."""
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
        w, b, speed, drift = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
        rate = 4 / (np.square(x).sum(axis=1).max() + 1)
        for _ in range(steps):
            off = weight * (y - 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))))
            speed, drift = 0.9 * speed + rate * (off @ x - decay * w), 0.9 * drift + rate * off.sum()
            w, b = w + speed, b + drift
        return cls(w, b)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias


@dataclass
class QualityModel:
    """Both views' classifiers and the weights that join them."""
    words: dict[str, int]
    known: dict[tuple[str, str], int]
    text: Linear
    page: Linear
    joint: Linear

    def text_features(self, texts: list[str | None]) -> np.ndarray:
        """Shape, and for each known word the root of its share of the text."""
        x = np.zeros((len(texts), SHAPES + len(self.words)))
        for row, text in zip(x, texts):
            words = _words(text)
            row[:SHAPES] = _shape(text, words)
            for word, count in Counter(words).items():
                if (k := self.words.get(word)) is not None:
                    row[SHAPES + k] = min(1.0, 3 * (count / len(words)) ** 0.5)
        return x

    def page_features(self, langs: list, sources: list, lengths: list[int]) -> np.ndarray:
        x = np.zeros((len(langs), 1 + len(self.known)))
        for row, lang, source, length in zip(x, langs, sources, lengths):
            row[0] = np.log1p(length) / 12
            for pair in (("lang", lang), ("source", source)):
                if pair in self.known:
                    row[1 + self.known[pair]] = 1
        return x

    def scores(self, texts: list, langs: list, sources: list) -> np.ndarray:
        """Probabilities of good quality by text, by page and by both."""
        views = np.stack([self.text.logit(self.text_features(texts)),
                          self.page.logit(self.page_features(langs, sources, [len(t or "") for t in texts]))], axis=1)
        return 1 / (1 + np.exp(-np.clip(np.column_stack([views, self.joint.logit(np.clip(views, -8, 8))]), -30, 30)))


SHAPES = len(_shape("", []))


def _telling_words(texts: list[str | None], good: np.ndarray) -> dict[str, int]:
    """The words whose presence differs most between good and bad texts."""
    seen = [Counter(w for t, g in zip(texts, good) if g == side for w in set(_words(t))) for side in (0, 1)]
    sizes = [max(int((good == side).sum()), 1) for side in (0, 1)]
    rank = {w: abs(seen[0][w] / sizes[0] - seen[1][w] / sizes[1]) / ((seen[0][w] + seen[1][w] + 5) / sum(sizes)) ** 0.5
            for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= 3}
    return {w: k for k, w in enumerate(sorted(rank, key=lambda w: (-rank[w], w))[:MOST_WORDS])}


def co_train(labelled: pd.DataFrame, pool: pd.DataFrame, rounds: int = 4, each: float = 0.03, sure: float = 0.9) -> QualityModel | None:
    """Learn from labelled rows (``good`` is 0 or 1) and a pool of unlabelled ones.

    In every round each view passes on the labels of up to ``each`` of the pool for either class,
    if it is at least ``sure`` of them. Every fifth labelled row is kept for joining the views.
    Without labels of both classes there is nothing to learn, and the result is None.
    """
    if labelled["good"].nunique() < 2:
        return None
    last = np.arange(len(labelled)) % 5 == 4
    if labelled["good"][~last].nunique() < 2 or labelled["good"][last].nunique() < 2:
        last = np.zeros(len(labelled), dtype=bool)
    learn, check = labelled[~last], labelled[last] if last.any() else labelled
    known = sorted({("lang", v) for v in learn["lang"].dropna()} | {("source", v) for v, n in learn["source"].value_counts().items() if n >= 5})
    none = Linear(np.zeros(0), 0.0)
    model = QualityModel(_telling_words(learn["text"].tolist(), learn["good"].to_numpy()), {p: k for k, p in enumerate(known)}, none, none, none)

    def views(rows: pd.DataFrame) -> list[np.ndarray]:
        texts = rows["text"].tolist()
        return [model.text_features(texts), model.page_features(rows["lang"].tolist(), rows["source"].tolist(), [len(t or "") for t in texts])]

    own, free, truth = views(learn), views(pool), learn["good"].to_numpy(dtype=float)
    given = [np.full(len(pool), np.nan), np.full(len(pool), np.nan)]  # what each view was told of the pool
    for turn in range(rounds + 1):
        fitted = []
        for view in (0, 1):
            told = ~np.isnan(given[view])
            fitted.append(Linear.fit(np.concatenate([own[view], free[view][told]]), np.concatenate([truth, given[view][told]])))
        model.text, model.page = fitted
        for view in (0, 1) if turn < rounds and len(pool) else ():
            chance = 1 / (1 + np.exp(-np.clip(fitted[view].logit(free[view]), -30, 30)))
            for side, value in ((1 - chance, 0.0), (chance, 1.0)):
                surest = np.argsort(-side, kind="stable")[:max(int(each * len(pool) * (turn + 1)), 1)]
                given[1 - view][surest[side[surest] >= sure]] = value
    seen = np.stack([f.logit(x) for f, x in zip(fitted, views(check))], axis=1)
    model.joint = Linear.fit(np.clip(seen, -8, 8), check["good"].to_numpy(dtype=float), decay=1e-3, steps=2000)
    return model


def learned_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 4000, most_others: int = 3000) -> QualityModel | None:
    """A model learned from bounded samples of labelled and unlabelled documents, chosen by hash.

    A document is good if its quality is 1 and it isn't toxic. Labels without a quality don't count.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    rated = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("rated"), good.cast("int").alias("good"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = rated.orderBy(F.xxhash64("rated"), "rated").limit(most_labelled)
    columns = ["doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"), "lang", "source"]
    labelled = docs.select(*columns).join(F.broadcast(chosen), F.col("doc_id") == F.col("rated")).orderBy(*order).collect()
    ids = docs.select("doc_id").join(rated, F.col("doc_id") == F.col("rated"), "left_anti").orderBy(*order).limit(most_others)
    pool = docs.select(*columns).join(F.broadcast(ids.withColumnRenamed("doc_id", "free")), F.col("doc_id") == F.col("free")).orderBy(*order).collect()
    names = ["text", "lang", "source"]
    return co_train(pd.DataFrame([[*(r[n] for n in names), r["good"]] for r in labelled], columns=[*names, "good"]),
                    pd.DataFrame([[r[n] for n in names] for r in pool], columns=names))


def quality_scores(spark: SparkSession, text: Column, lang: Column, source: Column, model: QualityModel | None) -> Column:
    """``text_score``, ``page_score`` and ``quality_score`` of whole texts; all null without a model."""
    names = ("text_score", "page_score", "quality_score")
    if model is None:
        return F.struct(*(F.lit(None).cast("double").alias(n) for n in names))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        parts = [shared.value.scores(*(c.iloc[k:k + 500].tolist() for c in (texts, langs, sources))) for k in range(0, len(texts), 500)]
        return pd.DataFrame(np.concatenate([*parts, np.zeros((0, 3))]), columns=list(names))

    return score(text, lang, source)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document, and whether it is worth keeping."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = learned_quality(docs, spark.read.parquet(table_path(root, "labels")))
    scored = docs.select("doc_id", quality_scores(spark, F.col("text"), F.col("lang"), F.col("source"), model).alias("of"))
    return scored.select("doc_id", "of.*").withColumn("keep", F.coalesce(F.col("quality_score") >= 0.5, F.lit(True)))
