"""Texts as arrays of code points, for work that numpy does on many characters at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CODE_POINTS = 0x110000
SPACE = 32


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Each code point's lower-case form where that is one character; every blank as a space."""
    table = np.arange(CODE_POINTS, dtype=np.uint32)
    for code in range(CODE_POINTS):
        char = chr(code)
        if char.isspace():
            table[code] = SPACE
        elif len(low := char.lower()) == 1:
            table[code] = ord(low)
    return table


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), dtype=bool, count=CODE_POINTS)


def code_points(text: str | None) -> np.ndarray:
    """The text's code points; a missing text has none."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def folded(text: str | None) -> np.ndarray:
    """Lower-case code points, one for each character of the text, with every blank as a space."""
    return _folding()[code_points(text)]


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` symbols in a row, by position of the first one.

    Hashes of short grams are joined to those of longer ones, so the cost grows with the
    logarithm of the length. Equal grams have equal hashes wherever they stand.
    """
    if len(codes) < length:
        return np.zeros(0, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    power, span = codes.astype(np.uint64) + np.uint64(1), 1  # hashes of all grams of `span` symbols
    total, done = None, 0
    left = length
    while True:
        if left & 1:
            if total is None:
                total = power
            else:
                n = len(codes) - (done + span) + 1
                total = total[:n] * np.uint64(pow(base, span, 1 << 64)) + power[done:done + n]
            done += span
        left >>= 1
        if not left:
            break
        power = power[:-span] * np.uint64(pow(base, span, 1 << 64)) + power[span:]
        span *= 2
    total = total[:len(codes) - length + 1]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))
