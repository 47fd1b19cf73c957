"""The Jaccard join of word shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from homelens.llm import shingle_join

SCHEMA = "doc_id long, text string, node string, size string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()


def compared(rows, percent):
    """The smallest doc_id that each row reaches, by comparing every two texts."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: [d for (d, _), h in zip(rows, group) if h == g and d is not None] for g in group}
    return sorted(((d or -1, len(s), min(ids[g], default=-1) if s else d) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def found(spark, rows, percent):
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    got = shingle_join.similar_documents(docs, percent=percent).collect()
    return sorted(((r["doc_id"] or -1, r["n_shingles"], -1 if r["component_id"] is None else r["component_id"]) for r in got), key=repr)


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_equal_the_comparison_of_all_pairs(spark, percent):
    pick = random.Random(percent)
    passage = [f"p{k}" for k in range(60)]
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c", "a b c a b c"]
    for size in (8, 10, 12, 19, 31, 60, 250, 900):
        base = [pick.choice("abcdefgh") + str(pick.randrange(99)) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, size // 50, size // 35, size // 25):
            words = list(base)
            for _ in range(edits):
                words[pick.randrange(len(words))] = f"new{pick.random()}"
            texts += [" ".join(words), " ".join(words[:len(words) - edits] + passage[:edits])]
    texts += [" ".join([*passage, *(f"own{pick.random()}" for _ in range(9))]) for _ in range(20)]  # share a passage only
    order = list(range(len(texts)))
    pick.shuffle(order)
    rows = [(d, t) for d, t in zip(order, texts)] + [(order[-30], texts[-30]), (None, texts[-31])]
    assert found(spark, rows, percent) == compared(rows, percent)


def test_a_chain_is_one_group_and_no_rows_give_none(spark):
    words = [f"w{k}" for k in range(160)]
    rows = [(100 - k, " ".join(words[k:k + 100])) for k in range(0, 60, 3)]
    assert {r[2] for r in found(spark, rows, 90)} == {min(d for d, _ in rows)}
    assert found(spark, [], 90) == []


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    pick = np.random.default_rng(4)
    for size in (9, 40, 700):
        whole = np.unique(pick.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([whole[size // 12:], pick.integers(0, 1 << 63, size // 30, dtype=np.uint64)]))
        band = shingle_join._band(size)
        (keys, bits), (other_keys, other_bits) = (shingle_join.parity_sketch(s, band, 90) for s in (whole, other))
        differing = np.bitwise_count(np.frombuffer(bits, np.uint8) ^ np.frombuffer(other_bits, np.uint8)).sum()
        assert differing <= len(np.setxor1d(whole, other)) and np.intersect1d(keys, other_keys).size


def test_pairs_of_one_group_connect_it(monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 4)
    rows = [(0, node, 500, node, bytes([5 * (node // 10)] * 8)) for node in range(30)]
    few, every = (list(shingle_join._likely_pairs(rows, 99, e)) for e in (False, True))
    assert len(few) == 27 and len(every) == 3 * 45 and set(few) <= set(every)
