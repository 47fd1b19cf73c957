"""The search for benchmark passages against a full edit-distance table, also on repetitive texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from homelens.llm import decontamination
from homelens.llm.decontamination import EDIT_SHARE, GRAM, PassageIndex


def fewest_edits(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between the item and any part of the text, and the first place where such a part ends."""
    row = list(range(len(item) + 1))
    best = (row[-1], 0)
    for end, letter in enumerate(text, 1):
        above, row = row, [0]
        for k, wanted in enumerate(item):
            row.append(min(above[k] + (wanted != letter), above[k + 1] + 1, row[k] + 1))
        best = min(best, (row[-1], end))
    return best


def edited(text: str, edits: int, pick: random.Random) -> str:
    letters = list(text)
    for _ in range(edits):
        at = pick.randrange(1, len(letters) - 1)
        letters[at:at + pick.choice([0, 1])] = [pick.choice("xyz")]
    return "".join(letters)


@pytest.mark.parametrize("window", [1 << 16, 900])
def test_search_equals_the_full_table(monkeypatch, window):
    monkeypatch.setattr(decontamination, "WINDOW", window)
    monkeypatch.setattr(decontamination, "MEETINGS", window * 4)
    pick = random.Random(window)
    items = ["".join(pick.choices("abcd ", k=n)) for n in (12, 30, 80, 200, 380)] + ["-" * 60, "ab" * 50, "-" * 40 + "end of the line, for once " * 2]
    index = PassageIndex(tuple(enumerate(items)))
    for trial in range(12):
        parts = [edited(pick.choice(items), pick.randrange(6), pick) if pick.random() < 0.6 else "".join(pick.choices("abcd -", k=200))
                 for _ in range(12)] + ["-" * pick.choice([20, 90, 700])]
        text = "".join(parts)
        want = {}
        for k, item in enumerate(items):
            edits, end = fewest_edits(item, text)
            if edits <= min(int(len(item) * EDIT_SHARE), (len(item) - GRAM) // GRAM):
                want[k] = edits
        assert {k: edits for k, edits, _ in index.search(text)} == want, trial


def test_very_long_repetitive_texts_take_little_memory():
    items = ("-" * 300, "-" * 300 + " and then something else that is not there at all", "ab" * 150)
    index = PassageIndex(tuple(enumerate(items)))
    tracemalloc.start()
    found = {k: (edits, end) for k, edits, end in index.search("-" * 10_000_000)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {0: (0, 300)} and peak < 1e9
    assert {k for k, _, _ in index.search("ab" * 200_000)} == {2}
    assert index.search(None) == [] and isinstance(index.hashes, np.ndarray)
