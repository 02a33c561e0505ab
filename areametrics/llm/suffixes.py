"""Suffix arrays of one shard: Larsson-Sadakane refinement, and Kasai's common prefixes in lanes."""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    out = np.zeros(len(data), dtype=np.uint64)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` in the order of their suffixes.

    Groups of suffixes that are still equal after some bytes are sorted by the groups of the suffixes
    that follow those bytes, which doubles the sorted length each time; settled suffixes rest.
    """
    first = packed(data)
    order = np.argsort(first, kind="stable")
    if len(data) and not data[-1]:  # the end sorts before a zero byte
        order = np.lexsort((np.minimum(len(data) - np.arange(len(data)), 8), first))
    rank = np.empty(len(data), dtype=np.int64)

    def settle(places: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank sorted places by the first slot of their group; return groups of several."""
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        group = np.cumsum(new) - 1
        rank[places] = slots[np.flatnonzero(new)[group]]
        several = np.bincount(group)[group] > 1
        return places[several], slots[several]

    short, start = np.minimum(len(data) - order, 8), first[order]
    new = (start[1:] != start[:-1]) | (short[1:] != short[:-1])
    places, slots = settle(order, np.arange(len(data)), np.concatenate((np.zeros(min(1, len(data)), int), np.cumsum(new))))
    sorted_bytes = 8
    while len(places):
        follow = places + sorted_bytes
        then = np.where(follow < len(data), rank[np.minimum(follow, len(data) - 1)] + 1, 0)
        keys = rank[places] * (len(data) + 1) + then
        by_key = np.argsort(keys, kind="stable")
        places = places[by_key]
        order[slots] = places
        places, slots = settle(places, slots, keys[by_key])
        sorted_bytes *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Length that each suffix in ``order`` shares with the one before it, up to ``most``.

    ``order`` holds the places ``starts[i]`` to ``starts[i] + counts[i] - 1`` of each lane i.  As one
    moves on by a byte, the shared length drops by one at most, unless the neighbour's lane ends; all
    lanes move together.
    """
    before = np.full(len(data) + 1, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    last = np.zeros(len(data) + 1, dtype=bool)
    last[(starts + counts - 1)[counts > 0]] = True
    eight = np.concatenate((packed(data), np.zeros(most + 8, dtype=np.uint64)))
    padded = np.concatenate((data.astype(np.int16), np.full(most + 8, -1, dtype=np.int16)))
    shared = np.zeros(len(data) + 1, dtype=np.int64)
    lanes, length = np.flatnonzero(counts > 0), np.zeros(len(starts), dtype=np.int64)
    step = 0
    while len(lanes):
        here = starts[lanes] + step
        there = before[here]
        n = np.where(there >= 0, length[lanes], 0)
        for table, stride in ((eight, 8), (padded, 1)):
            going = np.flatnonzero((there >= 0) & (n < most))
            while len(going):
                x, y = here[going] + n[going], there[going] + n[going]
                going = going[(table[x] == table[y]) & (np.maximum(x, y) + stride <= len(data))]
                n[going] += stride
                going = going[n[going] < most]
        n = np.minimum(n, most)
        shared[here] = n
        length[lanes] = np.where((there >= 0) & ~last[there], np.maximum(n - 1, 0), 0)
        step += 1
        lanes = lanes[counts[lanes] > step]
    return shared[order]
