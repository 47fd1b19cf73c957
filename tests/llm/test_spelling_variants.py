"""Spelling variants against a version that compares every two words."""

from __future__ import annotations

import random

import pytest

from homelens.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def compared(words: dict[str, int], times_rarer: int) -> dict[str, tuple]:
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= times_rarer * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_variants_equal_the_comparison_of_all_words(spark, letters):
    pick = random.Random(len(letters))
    words = {"".join(pick.choices(letters, k=pick.choice([3, 4, 5]))): pick.choice([1, 2, 2, 9, 60, 700]) for _ in range(150)}
    rows = [(k, " ".join([word] * n), "own", "own") for k, (word, n) in enumerate(words.items())]
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, SCHEMA), min_length=3, min_count=2).collect()
    assert len({r["word"] for r in got}) == len(got)
    assert {r["word"]: tuple(r)[1:] for r in got} == compared({w: n for w, n in words.items() if n >= 2}, 5)


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "WORDS_HELD", 2)
    rows = [(1, None), (2, ""), (3, "ÉTUDES études Études"), (3, "ÉTUDES études Études"), (None, "wonder,Wonder1wonder\nwonde short"),
            (5, "x" * 100_000), (5, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    got = {r["word"]: r["n"] for r in spelling_variants.word_counts(docs, 6, 2).collect()}
    assert got == {"études": 2, "Études": 4, "wonder": 3, "x" * 100_000: 2}
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    chain = [(str(k), str(k + 1)) for k in range(11)] + [("a", "b")]
    roots = spelling_variants.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {r["word"]: r["root"] for r in roots} == {**{str(k): "11" for k in range(11)}, "a": "b"}
