"""Exact removal of long passages that occur more than once in a corpus, by suffix arrays.

A suffix array over the whole corpus would have to sort every byte against every other.  Here the
corpus is first cut by content: of the 32-byte strings in each 200-byte window, the one with the
smallest hash is the window's anchor, so equal windows have equal anchors at equal places.

1. Anchors are counted.  The windows of an anchor that occurs once are unique.
2. An anchor's span is the text of all its windows.  Where a whole span occurs again, all of it repeats.
3. The other spans around repeated anchors, the frayed edges of passages, are dealt into shards by
   anchor.  Each shard sorts its windows in a suffix array and finds those that share 200 bytes.
4. An anchor with very many different spans is split over shards, whose sorted windows are then merged
   by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.shingles import fixed_numbers, mixed
from areametrics.llm.suffixes import common_prefixes, suffix_array
from areametrics.llm.tables import keyed, read, written

LENGTH = 200
GRAM = 32
#: A shard sorts about this many spans; an anchor with more is split.
SHARD_SPANS = 3000
#: Places of the bit table that says which texts may have spans; it is broadcast, and never has more.
PLACES = 2**27

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


class Fingerprints:
    """Hashes of any substrings of ``data``, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        self.back = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
        power[0] = self.back[0] = 1
        power, self.back = np.cumprod(power), np.cumprod(self.back)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(fixed_numbers(256, 11)[data] * power[:-1])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchor hash, span hash, first and last window start of every anchor in one text."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    gram = min(GRAM, length)
    rolled, width = fixed_numbers(256, 12)[data], 1
    while width < gram:
        more = min(width, gram - width)
        rolled = rolled[:-more] * np.uint64(_BASE + 2 * width) + rolled[more:] if more == width else (
            rolled[:-more] * np.uint64(_BASE + 2 * width) + rolled[more:] * np.uint64(3))
        width += more
    hashes = mixed(rolled)
    # the smallest hash of a window and, among equal ones, the leftmost
    least, width, want = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64), 1, length - gram + 1
    while width < want:
        more = min(width, want - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lo = np.flatnonzero(np.diff(at, prepend=-1))
    hi = np.append(lo[1:], n) - 1
    at = at[lo]
    spans = Fingerprints(data).of(lo, hi + length)
    return hashes[at].view(np.int64), mixed(spans + (at - lo).astype(np.uint64)).view(np.int64), lo, hi


def _anchor_rows(length: int):
    def rows(texts: pd.Series) -> pd.DataFrame:
        found = [anchors(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8), length) for text in texts]
        return pd.DataFrame({name: [x[i] for x in found] for i, name in enumerate(("anchor", "span", "lo", "hi"))})

    return rows


def _runs(row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where a run of consecutive starts in one row begins, for sorted rows and starts."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    return np.flatnonzero(new)


REPEATED = "row long, lo long, hi long, fingerprint long, shard long"


def _repeats_in_shard(length: int):
    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        """Runs of window starts that repeat within the shard; of split anchors, also each distinct window."""
        rows = rows.reset_index(drop=True)
        data = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8)
        size = rows["bytes"].map(len).to_numpy()
        starts, counts = np.cumsum(size) - size, size - length + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        is_window, row_of = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=np.int64)
        is_window[starts[owner] + place], row_of[starts[owner] + place] = True, owner
        order = suffix_array(data)
        order = order[is_window[order]]
        same = common_prefixes(data, order, starts, counts, length) >= length
        twice = same | np.append(same[1:], False)
        out = []

        def add(places: np.ndarray, until: np.ndarray, fingerprint: np.ndarray | int, shard: np.ndarray | int) -> None:
            row = row_of[places]
            first = rows["lo"].to_numpy()[row] - starts[row]
            out.append(pd.DataFrame({"row": rows["row"].to_numpy()[row], "lo": places + first, "hi": until + first,
                                     "fingerprint": fingerprint, "shard": shard}))

        found = np.sort(order[twice])
        if len(found):
            begin = _runs(row_of[found], found)
            add(found[begin], found[np.append(begin[1:], len(found)) - 1], 0, -1)
        split = rows["split"].to_numpy()[row_of[order]]
        distinct = order[~same & split]
        if len(distinct):
            single = ~twice[~same & split]
            add(distinct, np.where(single, distinct, distinct - 1),
                Fingerprints(data).of(distinct, distinct + length).view(np.int64), int(rows["shard"].iloc[0]) & 2**62 - 1)
        return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in REPEATED.split(", ")})

    return repeats


def _merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows that are alone in their shard but occur in another one, by binary search in its sorted windows."""
    rows = rows.reset_index(drop=True)
    prints = rows["fingerprint"].to_numpy()
    order = np.argsort(prints, kind="stable")
    among = prints[order]
    elsewhere = np.searchsorted(among, prints, "right") - np.searchsorted(among, prints, "left") > 1
    return rows[elsewhere & (rows["hi"] >= rows["lo"]).to_numpy()][["row", "lo", "hi"]]


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges ``lo`` to ``hi`` (exclusive) of ``texts`` whose every ``length``-byte window occurs elsewhere too.

    ``texts`` has ``text`` and ``row``, a number that no other row has.  Ranges may overlap.
    """
    texts = texts.select("row", "text").where("text is not null")
    find = F.pandas_udf(_anchor_rows(length), "anchor array<long>, span array<long>, lo array<long>, hi array<long>")
    all_anchors = written(texts.select("row", find("text").alias("a")).select(
        "row", F.inline(F.arrays_zip("a.anchor", "a.span", "a.lo", "a.hi"))), "anchors")
    again = all_anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    again = written(again, "repeated-anchors")  # a join of two plain tables can split the rows of a frequent anchor
    shared = written(all_anchors.join(again, "anchor", "left_semi"), "shared-anchors")
    spans = written(shared.groupBy("anchor", "span").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "lo", "hi")).alias("at")), "spans")
    whole = shared.join(spans.where("times > 1").select("anchor", "span"), ["anchor", "span"], "left_semi").select(
        "row", "lo", (F.col("hi") + length).alias("hi"))

    frayed = spans.groupBy("anchor").agg(F.count("*").alias("spans")).where("spans > 1")
    shards = max(1, int(spans.count() // SHARD_SPANS))
    parts = F.ceil(F.col("spans") / SHARD_SPANS)
    edges = spans.join(frayed, "anchor").withColumn("split", parts > 1).withColumn("shard", F.when(
        F.col("split"), F.xxhash64("anchor", F.pmod(F.col("span"), parts))).otherwise(F.pmod("anchor", F.lit(shards))))
    edges = edges.groupBy("at.row").agg(F.collect_list(F.struct(
        F.col("at.lo").alias("lo"), F.col("at.hi").alias("hi"), "shard", "split")).alias("edges"))
    cut = F.transform(F.array(F.col("text").cast("binary")), lambda b: F.transform("edges", lambda e: F.struct(
        e["lo"].alias("lo"), e["shard"].alias("shard"), e["split"].alias("split"),
        F.substring(b, e["lo"] + 1, e["hi"] - e["lo"] + length).alias("bytes"))))[0]
    edges = written(edges, "edges")
    dealt = _among(texts, edges)[0].join(edges, "row").select("row", F.explode(cut).alias("e")).select("row", "e.*")
    found = written(dealt.groupBy("shard", "split").applyInPandas(_repeats_in_shard(length), REPEATED), "repeats")
    inside = found.where("shard = -1").select("row", "lo", (F.col("hi") + length).alias("hi"))
    merged = found.where("shard != -1").groupBy(F.pmod("fingerprint", F.lit(16 * shards))).applyInPandas(
        _merge_shards, "row long, lo long, hi long").select("row", "lo", (F.col("hi") + length).alias("hi"))
    return whole.union(inside).union(merged)


def _among(texts: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts whose ``row`` may be in ``found``, and those whose row is not, told apart without a shuffle.

    Every row of ``found`` sets one bit of a table of fixed size.  A few other texts share a bit by chance.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(PLACES))
    bits = found.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    marked = texts.withColumn("place", place).withColumn("word", F.shiftright("place", 6)).join(F.broadcast(bits), "word", "left")
    may = F.coalesce(F.getbit("bits", F.col("place") % 64), F.lit(0)) == 1
    return marked.where(may).select(*texts.columns), marked.where(~may).select(*texts.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a number for each row: the id where ids are whole numbers, each occurring once."""
    if dict(docs.dtypes)["doc_id"] in ("int", "bigint"):
        rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if rows == ids:
            return docs.select("doc_id", "text", F.col("doc_id").cast("long").alias("row"))
    return keyed(docs.select("doc_id", "text"), "row")


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, ranges in zip(texts, spans):
        data = (text or "").encode("utf-8", "surrogatepass")
        kept, end, runs = [], 0, 0
        for lo, hi in sorted((r["lo"], r["hi"]) for r in (ranges if ranges is not None else ())):
            if lo > end or not runs:
                kept.append(data[end:lo])
                runs += 1
            end = max(end, hi)
        kept = b"".join([*kept, data[end:]])
        out.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text every byte that lies in a ``length``-byte string with another start anywhere.

    Strings are compared as UTF-8 bytes over all rows, the same text included, and judged on the
    input: every occurrence goes.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` and ``kept_text``, where a character cut in two becomes a replacement mark.
    NULL texts count as empty; ids may be NULL or occur again.  Other columns are ignored.  ``docs`` is read
    several times, so write it first if it is costly or differs between readings.
    """
    texts = _numbered(docs)
    spans = written(repeated_spans(texts, length).groupBy("row").agg(
        F.collect_set(F.struct("lo", "hi")).alias("spans")), "removed")
    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    some, none = _among(texts, spans)
    both = some.join(spans, "row", "left").select("doc_id", "text", "spans").union(
        none.select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType)))
    return both.select("doc_id", F.pandas_udf(_cut, result)("text", "spans").alias("r")).select("doc_id", "r.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages of 200 bytes and more."""
    return remove_repeats(read(spark, tables_dir, "documents")).drop("kept_text")
