"""Words of many texts at once: positions and 64-bit keys from UTF-8 bytes, in NumPy."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Digits, letters and all bytes of characters beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Letters and all bytes of characters beyond ASCII.
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each run of ``inside`` bytes; no word spans two texts.

    ``offsets`` has the start of every text in ``data``, and the end of the last one.
    """
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each word's bytes. Words are taken block by block, so that memory stays bounded."""
    keys, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        lengths = ends[at:to] - starts[at:to]
        heads = np.cumsum(lengths) - lengths
        inner = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
        letters = data[inner + np.repeat(starts[at:to], lengths)].astype(np.uint64) + np.uint64(1)
        keys[at:to] = np.add.reduceat(letters * powers[inner], heads)
        at = to
    return mix(keys)
