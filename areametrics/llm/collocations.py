"""Phrases whose words stand together far more often than apart, mined from whole texts with stripes.

A stripe is a prefix with a counter of the words that follow it.  Each task counts its texts into stripes:
the empty prefix counts single words, a prefix of two words what comes third.  Merging the stripes of a prefix
adds their counters word by word, and one merged stripe yields three things at once: the count of each
extension, the count of the prefix (its total) and, with its greatest counter, what the longer phrase
takes from the shorter.  Stripes are dealt to buckets by prefix, and the empty prefix by word too, so
frequent words spread over all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.shingles import mixed
from areametrics.llm.tables import read, written

LEAST = 10
#: A phrase goes if a longer one holds at least this percentage of its occurrences.
TAKEN = 50
BEST = 2000

#: Texts counted at once in a task, and bytes of text whose stripes one bucket merges.
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 8_000_000

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

STRIPES = "lang string, bucket int, prefixes string, words string, counts array<int>"
PHRASES = "lang string, phrase string, occurrences long"


def _joined(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The strings between neighbouring ``bounds``, one on each line."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), "\n")


def pieces_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, A-Z in lower case, and whether each is the last of its piece."""
    data = np.frombuffer(_joined(texts.fill_null(""), np.array([0, len(texts)]))[0].as_buffer(), dtype=np.uint8)
    kind = _KIND[data]
    edge = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    bounds = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[kind == 0]]))
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), starts)
    return words, np.append(piece[1:] != piece[:-1], True)[:len(starts)]


def stripes(texts: pa.Array, buckets: int) -> tuple[np.ndarray, pa.Array, pa.Array, np.ndarray]:
    """Bucket, prefix, next word (empty at the end of a piece) and count of every stripe entry, by bucket."""
    words, last = pieces_of(texts)
    coded = words.dictionary_encode()
    known, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    spread = mixed(np.fromiter((zlib.crc32(w.as_buffer()) for w in known), np.uint64, len(known)))
    at = np.flatnonzero(~last)
    pairs, pair = np.unique(code[at] * len(known) + code[at + 1], return_inverse=True)
    third = np.where(last[at + 1], len(known), code[np.minimum(at + 2, len(code) - 1)])
    entries, counts = np.unique(pair * (len(known) + 1) + third, return_counts=True)
    first, second = np.divmod(pairs, max(len(known), 1))
    of, third = np.divmod(entries, len(known) + 1)
    bucket = np.concatenate((spread, mixed(spread[first] * np.uint64(3) + spread[second])[of])) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    prefixes = pc.binary_join_element_wise(known.take(pa.array(first)), known.take(pa.array(second)), " ")
    prefix = pa.concat_arrays([pa.array([""] * len(known), pa.string()), prefixes.take(pa.array(of))])
    word = pa.concat_arrays([known, pa.concat_arrays([known, pa.array([""])]).take(pa.array(third))])
    count = np.concatenate((np.bincount(code, minlength=len(known)), counts))
    return bucket[order].astype(np.int32), prefix.take(pa.array(order)), word.take(pa.array(order)), count[order]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about BLOCK_BYTES of text."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BLOCK_BYTES)) + 1
        yield batch.slice(start, end - start)
        start = end


def _count(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in _blocks(batch)):
            for lang in block.column("lang").unique():
                texts = block.column("text").filter(pc.equal(block.column("lang"), lang))
                bucket, prefixes, words, counts = stripes(texts, buckets)
                at = np.flatnonzero(np.diff(bucket, prepend=-1))
                bounds = np.append(at, len(bucket))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(at), pa.string()), pa.array(bucket[at]), _joined(prefixes, bounds),
                     _joined(words, bounds), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts, pa.int32()))],
                    names=["lang", "bucket", "prefixes", "words", "counts"])

    return count


def _merge(least: int):
    def lines(column: pa.ChunkedArray) -> pa.DictionaryArray:
        parts = [pc.split_pattern(chunk, "\n").flatten() for chunk in column.chunks]
        return pa.chunked_array(parts, pa.string()).combine_chunks().dictionary_encode()

    def merge(rows: pa.Table) -> pa.Table:
        """Frequent phrases of one bucket's merged stripes, and how many words its part of the empty prefix counts."""
        prefixes, words = lines(rows["prefixes"]), lines(rows["words"])
        counts = np.concatenate([c.flatten().to_numpy() for c in rows["counts"].chunks]).astype(np.int64)
        prefix, word = (x.indices.to_numpy().astype(np.int64) for x in (prefixes, words))
        size = len(words.dictionary)
        keys = prefix * size + word
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.diff(keys[order], prepend=-1))
        extended = np.add.reduceat(counts[order], new)
        of, then = np.divmod(keys[order][new], size)
        totals = np.zeros(len(prefixes.dictionary), dtype=np.int64)
        np.add.at(totals, of, extended)
        is_empty = pc.equal(prefixes.dictionary, "").to_numpy(zero_copy_only=False)
        whole = np.flatnonzero((totals >= least) | is_empty)
        goes_on = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[then]
        longer = np.flatnonzero((extended >= least) & goes_on)
        phrases = pc.utf8_ltrim(pc.binary_join_element_wise(
            prefixes.dictionary.take(pa.array(of[longer])), words.dictionary.take(pa.array(then[longer])), " "), characters=" ")
        phrase = pa.concat_arrays([prefixes.dictionary.take(pa.array(whole)), phrases])
        return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(phrase), pa.string()), "phrase": phrase,
                         "occurrences": np.concatenate((totals[whole], extended[longer]))})

    return merge


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of one to three words with at least ``least`` occurrences in a language, with that number.

    The empty phrase holds parts of the number of all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = texts.mapInArrow(_count(max(64, size // BUCKET_BYTES)), STRIPES)
    return parts.groupBy("lang", "bucket").applyInArrow(_merge(least), PHRASES)


def _words_between(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, taken: int = TAKEN, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two or three words in each language, by how firmly their parts hold together.

    Texts end at sentence marks and line breaks, words at blanks; A-Z count as a-z.  A phrase that occurs ``a`` times
    is cut in two where that scores least: ``a * a`` over the occurrences ``l`` and ``r`` of its parts, in millionths.
    Phrases are left out below ``least`` occurrences, or if a longer one holds ``taken`` percent of them.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties in
    score go by ``a``, then by phrase.  A NULL language counts as ``und``, a NULL text as empty; repeated rows count
    each time, and other columns are ignored.
    """
    found = written(frequent_phrases(docs, least), "phrases")
    words = found.where("phrase = ''").groupBy("lang").agg(F.sum("occurrences").alias("n"))
    counts = found.where("phrase != ''")
    split = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    longer = split.where(F.size("words") == 3).select("lang", "occurrences", F.explode(F.array(
        _words_between(F.col("words"), 1, 2), _words_between(F.col("words"), 2, 2))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("occurrences").alias("longer"))
    kept = split.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("occurrences") * taken)
    cuts = kept.select("lang", "phrase", F.col("occurrences").alias("a"), "words",
                       F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words_between(F.col("words"), 1, F.col("k")).alias("left"),
                       _words_between(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("occurrences").alias(name)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(38,0)") for name in "alr"}
    cuts = cuts.withColumns({f"wide_{name}": column for name, column in wide.items()}).withColumn(
        "score", F.expr("1000000 * wide_a * wide_a div (wide_l * wide_r)"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")
    ranked = scored.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank")
    return ranked.where(F.col("rank") <= best).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language in the documents."""
    return collocations(read(spark, tables_dir, "documents"))
