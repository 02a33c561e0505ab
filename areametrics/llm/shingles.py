"""Hashes of words and of runs of words, computed over many texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return; A-Z count
as a-z.  Two independent 64-bit hashes of equal words are equal on every machine.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fixed_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd numbers for one seed."""
    start = np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + start) | np.uint64(1)


def word_hashes(run: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the run, and how many words each text has."""
    parts = [t.encode("utf-8", "surrogatepass") for t in run]
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1))
    starts, ends = edge[::2], edge[1::2]  # a line feed closes the last word
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    length = ends - starts
    place = np.arange(len(data)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    letter, power = fixed_numbers(256, seed), fixed_numbers(int(max(length.max(), 1)) + 1, seed + 1)
    value = letter[_LOWER[data]]
    value *= power[np.minimum(place, len(power) - 1)]
    value[space] = 0
    return mixed(np.add.reduceat(value, starts) + length.astype(np.uint64)), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and how many there are of each text.

    A text with fewer words, but at least one, has a single run of all of them.
    """
    factor = fixed_numbers(width, 99)
    n = len(words)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(n)  # words from here to the end of the text
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total += np.where(left > i, padded[i:i + n] * factor[i], np.uint64(0))
    first = np.repeat(ends - counts, counts) == np.arange(n)
    keep = (left >= width) | (first & (left < width))
    return mixed(total[keep]), np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
