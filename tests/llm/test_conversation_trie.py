"""The prefix trie of conversations against a version that lists every prefix."""

from __future__ import annotations

import hashlib

import pytest

from homelens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, owner string"


def listed_trie(turns, silent=()):
    """All nodes by their definition: every conversation is listed under each of its beginnings."""
    conversations = {c: [] for c in silent}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, children = {}, {}
    for conv_id, own in conversations.items():
        own = [t[2:] for t in sorted(own)]
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append((conv_id, len(own)))
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids, own = [c for c, _ in members[node]], children.get(node, [])
        words = len(node[-1][1].split()) if node else 0
        below[node] = (sum(below[c][0] for c in own) or 1, (len(ids) - 1) * words + sum(below[c][1] for c in own))
        ends = ",".join(str(c) for c, length in sorted(members[node]) if length == len(node))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        rows[min(ids), len(node)] = (parent, len(ids), len(own), *below[node], hashlib.sha256(ends.encode()).hexdigest())
    return rows


def trie_of(spark, turns, silent=()):
    table = spark.createDataFrame([(*t, "own", "own") for t in turns], SCHEMA)
    named = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    rows = conversation_trie.prefix_trie(table, named).collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


# Chat turns made up for the test.
ODD = [(1, 0, "user", "hello there"), (1, 1, "assistant", "hi"), (2, 0, "user", "hello there"), (2, 1, "assistant", "hi"),
       (3, 0, "user", "hello there"), (4, None, None, None), (4, 0, "user", "hello there"), (5, 0, "", ""), (5, 0, "", ""),
       (6, 5, "user", "hello there"), (6, 9, "assistant", "hi"), (6, 10, "user", "one more  question "), (None, 0, "user", "lost"),
       (7, 0, "assistant", "hello there"), (8, 0, "userhello", " there")]


def test_trie_of_odd_conversations(spark):
    assert trie_of(spark, ODD, silent=[1, 9]) == listed_trie(ODD, silent=[9])


def test_trie_without_conversations(spark):
    assert trie_of(spark, []) == {}
    assert trie_of(spark, [], silent=[3]) == listed_trie([], silent=[3])


@pytest.mark.parametrize("chunk", [4, 1 << 10])
def test_long_and_frequent_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_trie, "CHUNK", chunk)
    turns = [(c, k, "user", "same") for c in range(40) for k in range(5)]
    turns += [(50, k, "user", "same" if k < 30 else f"turn {k}") for k in range(60)]
    turns += [(60, None, "user", f"undated {k}") for k in range(9)] + [(60, 3, "user", "same")]
    assert trie_of(spark, turns) == listed_trie(turns)
