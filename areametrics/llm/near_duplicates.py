"""Near-duplicate documents by MinHash, with every link confirmed on whole sets of shingles.

1. Each text becomes its set of five-word shingles, of which 128 universal hash minima are kept, cut
   into 32 bands.  Texts with equal sets are one from here on.
2. Texts that share a band meet in a bucket.  Each bucket's first text is compared with the others,
   and what is linked becomes components.
3. Buckets that still hold several components are compared in full, in blocks that fit a task; only
   links between components come out, so a large group of copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.characters import pieces
from areametrics.llm.components import components
from areametrics.llm.shingles import fixed_numbers, mixed, shingle_hashes, word_hashes
from areametrics.llm.tables import read, written

#: 128 minima in 32 bands: two texts at similarity 0.75 miss each other in every band once in 200,000 times.
BANDS, ROWS = 32, 4
PERCENT = 75
#: Documents to compare are broadcast by id up to this many, and joined by a shuffle beyond.
MOST_BROADCAST_IDS = 2_000_000
#: A block of a bucket holds about this many shingles, and this many texts.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2_000


def _sets(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece of the batch: shingle hashes text by text, and their number for each text."""
    for _, run in pieces(texts):
        yield shingle_hashes(*word_hashes(run))


PROFILE = "n long, key_a long, key_b long, bands array<long>"


def _profile(texts: pd.Series) -> pd.DataFrame:
    factors, terms = fixed_numbers(BANDS * ROWS, 5).astype(np.uint32) | 1, fixed_numbers(BANDS * ROWS, 6).astype(np.uint32)
    place = fixed_numbers(ROWS, 7)
    out = []
    for hashes, counts in _sets(texts):
        starts = np.cumsum(counts) - counts
        full = np.flatnonzero(counts)
        n, keys = np.zeros(len(counts), dtype=np.int64), np.zeros((2, len(counts)), dtype=np.uint64)
        bands = np.zeros((len(counts), BANDS), dtype=np.uint64)
        if len(full):
            small, minima = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((len(full), BANDS * ROWS), np.uint32)
            for i, (a, b) in enumerate(zip(factors, terms)):
                minima[:, i] = np.minimum.reduceat(small * a + b, starts[full])
            for r in range(ROWS):
                bands[full] += mixed(minima[:, r::ROWS].astype(np.uint64) + np.uint64(1)) * place[r]
            bands[full] = mixed(bands[full] + np.arange(BANDS, dtype=np.uint64))
            for i in full:
                own = np.unique(hashes[starts[i]:starts[i] + counts[i]])
                n[i] = len(own)
                keys[0, i], keys[1, i] = own.sum(), mixed(own + np.uint64(1)).sum()
        out.append(pd.DataFrame({"n": n, "key_a": keys[0].view(np.int64), "key_b": keys[1].view(np.int64),
                                 "bands": list(bands.view(np.int64))}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"n": [], "key_a": [], "key_b": [], "bands": []})


def _shingle_set(texts: pd.Series) -> pd.Series:
    """The sorted set of a text, 64 bits for each shingle."""
    out = []
    for hashes, counts in _sets(texts):
        ends = np.cumsum(counts)
        out += [np.unique(hashes[e - c:e]).astype("<u8").tobytes() for e, c in zip(ends, counts)]
    return pd.Series(out, dtype=object)


def linked(common: np.ndarray, n: np.ndarray | int, m: np.ndarray | int, percent: int = PERCENT) -> np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` with so many common members are similar enough."""
    return 100 * common >= percent * (n + m - common)


def _alike(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(x, y):
            a, b = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
            both = np.sort(np.concatenate((a, b)))
            out.append(bool(linked(int((both[1:] == both[:-1]).sum()), len(a), len(b), percent)))
        return pd.Series(out, dtype=bool)

    return alike


def _links_in_block(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between different components, enough of them to connect what belongs together."""
        rows = rows.drop_duplicates("id").reset_index(drop=True)
        sets = [np.frombuffer(x, "<u8") for x in rows["shingles"]]
        ids, size = rows["id"].to_numpy(), np.array([len(s) for s in sets])
        _, root = np.unique(rows["root"].to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), size)
        _, word, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen > 1
        word, owner = (np.cumsum(shared) - 1)[word[shared[word]]], owner[shared[word]]
        order = np.argsort(word, kind="stable")
        word, owner = word[order], owner[order]
        outside = np.flatnonzero(root != np.bincount(root).argmax())
        found = []
        for part in np.array_split(outside, len(outside) // 256 + 1):
            common = np.zeros((len(part), len(sets)), dtype=np.float32)
            for at in range(0, int(shared.sum()), 2048):
                lo, hi = np.searchsorted(word, (at, at + 2048))
                holds = np.zeros((len(sets), 2048), dtype=np.float32)
                holds[owner[lo:hi], word[lo:hi] - at] = 1
                common += holds[part] @ holds.T
            x, y = np.nonzero(linked(common, size[part][:, None], size[None, :], percent) & (root[part][:, None] != root))
            pairs = pd.DataFrame({"a": ids[part[x]], "b": ids[y], "from": root[part[x]], "to": root[y]})
            found.append(pairs.drop_duplicates(["from", "to"])[["a", "b"]])
        return pd.concat(found)

    return links


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles share at least ``percent`` of their
    union; ``component_id`` is the smallest id that a document reaches over links, and ``kept`` marks
    the document of that id.  A text with fewer than five words is one shingle; texts without words
    and NULL texts have none and are linked with nothing.  Rows with the same id count as linked.
    Other columns are ignored.
    """
    profile = written(docs.select("doc_id", F.pandas_udf(_profile, PROFILE)("text").alias("p")).select("doc_id", "p.*"), "profiles")
    key = ["key_a", "key_b", "n"]
    texts = profile.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    meeting = texts.select("id", "n", F.explode("bands").alias("bucket"))
    buckets = meeting.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum("n").alias("shingles"), F.min("id").alias("first"),
        F.bit_xor(F.xxhash64("id")).alias("who")).where("texts > 1")
    members = written(meeting.join(buckets, "bucket"), "buckets")

    ids = members.select(F.col("id").alias("doc_id")).distinct()
    if ids.count() <= MOST_BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = written(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), F.pandas_udf(_shingle_set, "binary")("text").alias("shingles")), "shingles")

    alike = _alike(percent)
    pairs = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(alike("x", "y")).select("a", "b")
    roots = written(components(links), "roots")

    # Buckets of two are decided; of buckets with the same texts, one is enough.
    placed = members.where("texts > 2").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed_up = placed.groupBy("bucket", "who", "texts").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where(
        "lo != hi").groupBy("who", "texts").agg(F.min("bucket").alias("bucket")).select("bucket")
    blocks = F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("texts") / BLOCK_TEXTS)).cast("int")
    dealt = placed.join(mixed_up, "bucket", "left_semi").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "root", "bucket", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    more = dealt.join(sets, "id").groupBy("bucket", "lo", "hi").applyInPandas(_links_in_block(percent), "a long, b long")
    known = roots.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    roots = components(known.union(more))

    groups = written(texts.select(*key, "id").join(roots, "id", "left").select(
        *key, F.coalesce("root", "id").alias("component")), "groups")
    named = profile.join(groups, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    return named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))
