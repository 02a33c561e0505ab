"""Finding passages of a benchmark in training documents.

A window that is similar to an item shares most of its shingles, so at least one of the item's rarest.  These
lead from a text to the items it may hold, and a phrase that very many items share leads to none.  Windows as long as the
item then slide over the text, and a running count tells how many shingles each one shares.  The SimHash
fingerprints of those with enough are looked up in an index of the items' fingerprints that is cut into
blocks: two fingerprints within the radius must be close in one block at least, so none is missed.  What the
index finds is confirmed by the exact similarity of shingles, weighted by how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.characters import pieces
from areametrics.llm.shingles import WIDTH, shingle_hashes, word_hashes
from areametrics.llm.tables import read, words_of

PERCENT = 75
BLOCKS, BITS = 8, 8
#: Shingle sets at similarity 0.75 differ in about 11 of 64 bits; 24 leaves four deviations of room.
RADIUS = 24
#: The benchmark is worked off in blocks of so many words; each block is matched with all documents.
BLOCK_WORDS = 1_000_000

_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def simhashes(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` shingles at ``starts``: each bit is the majority's."""
    signs = ((shingles[:, None] & _BIT) != 0).astype(np.int32) * 2 - 1
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)))
    return ((sums[starts + size] - sums[starts] > 0) * _BIT).sum(axis=1, dtype=np.uint64)


def shared_counts(places: np.ndarray, shingles: np.ndarray, times: np.ndarray, size: int, windows: int) -> np.ndarray:
    """How many shingles each of the first ``windows`` windows of ``size`` shingles shares with an item.

    ``shingles`` are those at ``places`` of the text that the item holds ``times`` times; a window's
    further ones don't count.
    """
    order = np.lexsort((places, shingles))
    places, shingles, times = places[order], shingles[order], times[order]
    back = np.arange(len(places)) - times
    full = np.where((back >= 0) & (shingles[back] == shingles), places[back], -1)  # windows with this one have enough
    end = np.minimum(places + 1, windows)
    begin = np.minimum(np.maximum(full, places - size) + 1, end)
    return np.cumsum(np.bincount(begin, minlength=windows + 1) - np.bincount(end, minlength=windows + 1))[:windows]


class BenchmarkIndex:
    """Shingles and fingerprints of one block of benchmark items; items of equal shingles are kept once."""

    def __init__(self, ids: list[int], texts: list[str], radius: int = RADIUS, percent: int = PERCENT):
        words, counts = word_hashes(texts)
        shingles, sizes = shingle_hashes(words, counts)
        ends = np.cumsum(sizes)
        alike: dict[bytes, list[int]] = {}
        for i, end, n in zip(ids, ends, sizes):
            alike.setdefault(shingles[end - n:end].tobytes(), []).append(i)
        self.ids, self.radius, self.percent = list(alike.values()), radius, percent
        self.items = [np.frombuffer(x, dtype=np.uint64) for x in alike]
        self.sizes = np.array([len(x) for x in self.items], dtype=np.int64)
        self.known, number = np.unique(np.concatenate([*self.items, np.zeros(0, np.uint64)]), return_inverse=True)
        numbers = np.split(number, np.cumsum(self.sizes)[:-1])
        self.numbers = [np.unique(x, return_counts=True) for x in numbers]
        holders = np.bincount(np.concatenate([x for x, _ in self.numbers]), minlength=len(self.known))
        rare = [x[np.argsort(holders[x], kind="stable")][:len(x) + (-percent * len(x) // 100) + 1] for x in numbers]
        leads = np.unique(np.concatenate([x * len(self.items) + i for i, x in enumerate(rare)]))
        self.lead, self.item = np.divmod(leads, len(self.items))
        self.prints = np.array([simhashes(s, np.array([0]), len(s))[0] if len(s) else 0 for s in self.items], dtype=np.uint64)
        self.blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.near = [[np.flatnonzero(_ONES[self.blocks[:, b] ^ v] <= radius // BLOCKS) for v in range(256)]
                     for b in range(BLOCKS)]

    def within_radius(self, fingerprint: np.uint64) -> np.ndarray:
        """All items whose fingerprint differs in at most ``radius`` bits."""
        parts = np.array([fingerprint]).view(np.uint8)
        found = np.unique(np.concatenate([self.near[b][v] for b, v in enumerate(parts)]))
        return found[_ONES[self.blocks[found] ^ parts].sum(axis=1) <= self.radius]

    def _candidates(self, number: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text and item where one of the item's rarest shingles occurs."""
        text, number = np.divmod(np.unique(text * len(self.known) + number), len(self.known))
        first = np.searchsorted(self.lead, number, "left")
        items = np.searchsorted(self.lead, number, "right") - first
        entry = np.repeat(first - np.cumsum(items) + items, items) + np.arange(items.sum())
        pairs = np.unique(np.repeat(text, items) * len(self.items) + self.item[entry])
        yield from zip(*(x.tolist() for x in np.divmod(pairs, len(self.items))))

    def search(self, run: list[str]) -> Iterator[tuple[int, int, int, int, float, int]]:
        """Text, item, first word, words, similarity and differing bits of each leak, the best place of each."""
        shingles, sizes = shingle_hashes(*word_hashes(run))
        if not len(shingles) or not len(self.known):
            return
        ends = np.cumsum(sizes)
        number = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        at = np.flatnonzero(self.known[number] == shingles)
        number, text = number[at], np.searchsorted(ends, at, "right")
        for t, i in self._candidates(number, text):
            lo, hi = np.searchsorted(text, (t, t + 1))
            held, times = self.numbers[i]
            place = np.minimum(np.searchsorted(held, number[lo:hi]), len(held) - 1)
            mine = held[place] == number[lo:hi]
            if 100 * mine.sum() < self.percent * self.sizes[i]:
                continue
            own, size = shingles[ends[t] - sizes[t]:ends[t]], min(int(self.sizes[i]), int(sizes[t]))
            places = at[lo:hi][mine] - (ends[t] - sizes[t])
            common = shared_counts(places, own[places], times[place[mine]], size, len(own) - size + 1)
            score = common / (size + self.sizes[i] - common)
            starts = np.flatnonzero(100 * score >= self.percent)
            for start in starts[np.argsort(-common[starts], kind="stable")]:
                print_ = simhashes(own[start:start + size], np.array([0]), size)[0]
                if i in self.within_radius(print_):
                    distance = int(_ONES[np.array([print_ ^ self.prints[i]]).view(np.uint8)].sum())
                    for item_id in self.ids[i]:
                        yield t, item_id, int(start), size + WIDTH - 1, float(score[start]), distance
                    break


def _blocks(benchmark: DataFrame, most_words: int) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of items with ``most_words`` words in all, or of one longer item."""
    ids, texts, words = [], [], 0
    items = benchmark.where("text is not null and item_id is not null")
    for row in items.select("item_id", "text", F.size(words_of(F.col("text"))).alias("words")).toLocalIterator():
        if ids and words + row["words"] > most_words:
            yield ids, texts
            ids, texts, words = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        words += row["words"]
    if ids:
        yield ids, texts


LEAK = "item_id long, first_word int, words int, similarity double, distance int"
LEAKS = "array<struct<" + LEAK.replace(", ", ",").replace(" ", ":") + ">>"


def _searching(index: BenchmarkIndex):
    names = [x.split()[0] for x in LEAK.split(", ")]

    def leaks(texts: pd.Series) -> pd.Series:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, run in pieces(texts):
            for text, *leak in index.search(run):
                out[first + text].append(dict(zip(names, leak)))
        return pd.Series(out, dtype=object)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, radius: int = RADIUS,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each document and benchmark item that it contains, whole or nearly so.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns
    ``doc_id``, ``item_id``, ``first_word`` and ``words`` of the best window, its ``similarity`` (at
    least ``percent`` / 100) and ``distance``, the bits in which the fingerprints differ.  Items with
    fewer than five words match only texts of exactly these words.  NULL and empty texts, and rows
    without an item id, match nothing.  Repeated documents each have their rows.
    """
    found = docs.select("doc_id").where("false").selectExpr("doc_id", *[
        f"cast(null as {kind}) {name}" for name, kind in (x.split() for x in LEAK.split(", "))])
    for ids, texts in _blocks(benchmark, block_words):
        leaks = F.pandas_udf(_searching(BenchmarkIndex(ids, texts, radius, percent)), LEAKS)
        found = found.union(docs.select("doc_id", F.inline(leaks("text"))))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, radius: int = RADIUS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item; each is judged by its text alone."""
    for ids, texts in _blocks(benchmark, block_words):
        leaks = F.pandas_udf(_searching(BenchmarkIndex(ids, texts, radius, percent)), LEAKS)
        docs = docs.where(F.size(leaks("text")) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
