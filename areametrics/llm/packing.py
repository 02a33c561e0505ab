"""Packing tokenized examples into training sequences, as vector bin packing.

A sequence has three limits at once: tokens, segments (examples or pieces of them) and tokens that bear
loss.  Each next example is the one whose needs point the same way as the room that is left, by their dot
product, so an example rich in prompt tokens joins those rich in answers.  Every task packs its own
rows, some hundred at a time: nothing is shuffled, and a table of any size packs alike.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.tables import read

END = 0
#: So many examples are packed together.
TOGETHER = 1024

#: How byte-level vocabularies split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


def byte_vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file (``tokenizer.json``) whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]  # the others are shown from U+0100 on
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


Batches = Iterator[pa.RecordBatch]


def _encoder(vocabulary: str) -> Callable[[Batches], Batches]:
    encoding = byte_vocabulary(vocabulary)

    def encode(batches: Batches) -> Batches:
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
            ids = [encoding.encode_to_numpy(t or "", allowed_special="all") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(x) + 1 for x in ids])
            values = np.full(ends[-1], END, dtype=np.int32)
            for x, end in zip(ids, ends):
                values[end - 1 - len(x):end - 1] = x
            bounds = pa.array(np.append(0, ends), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, values), pa.array(np.zeros(len(ids), np.int64))],
                names=["doc_id", "ids", "prompt_tokens"])

    return encode


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, closed by id 0; a NULL text is empty.

    ``vocabulary`` is a file that the driver reads and sends to the tasks.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(vocabulary), "doc_id long, ids array<int>, prompt_tokens long").drop("prompt_tokens")


def fill(sizes: np.ndarray, prompts: np.ndarray, limits: Limits, cut: bool) -> list[tuple[int, int, int, int]]:
    """Example, start, length and sequence of every piece, in the order of their sequences.

    The first ``prompts`` tokens of an example bear no loss.  With ``cut``, room that no whole example fits is
    filled with the head of the shortest one that fills it, and a sequence that can't be filled ends at a
    power of two.  Without it, an example beyond the limits gets a sequence of its own.
    """
    start, left = np.zeros_like(sizes), sizes.copy()
    loss = np.maximum(sizes - prompts, 0)
    pieces, sequence = [], 0
    while left.any():
        (tokens, segments, losing), inside = limits, []
        while segments and tokens:
            fits = (left <= tokens) & (loss <= losing) & (left > 0)
            # the dot product of needs and room, each as a share of its limit; the one segment is the same for all
            match = left * (tokens / limits.tokens**2) + loss * (losing / limits.loss_tokens**2)
            item = int(np.argmax(np.where(fits, match, -1.0)))
            length = int(left[item])
            if not fits[item]:
                if cut:
                    heads = np.minimum(np.minimum(left, tokens), left - loss + losing)
                    length = int(heads.max())
                    item = int(np.argmin(np.where((heads == length) & (left > 0), left, np.iinfo(np.int64).max)))
                elif inside or not left.any():
                    break
                else:
                    item = int(np.argmax(left > 0))
                    length = int(left[item])
            if not length:
                break
            inside.append((item, int(start[item]), length))
            start[item] += length
            left[item] -= length
            before, loss[item] = int(loss[item]), min(loss[item], left[item])
            tokens, segments, losing = max(tokens - length, 0), segments - 1, max(losing - before + int(loss[item]), 0)
        used = int(sum(piece[2] for piece in inside))
        surplus = used - 2 ** (used.bit_length() - 1) if cut and used < limits.tokens else 0
        while surplus:  # back to the examples, the last piece first
            item, begin, length = inside.pop()
            back = min(surplus, length)
            surplus, start[item], left[item] = surplus - back, start[item] - back, left[item] + back
            loss[item] = min(left[item], sizes[item] - prompts[item]) if prompts[item] < sizes[item] else 0
            if length > back:
                inside.append((item, begin, length - back))
        pieces += [(*piece, sequence) for piece in inside]
        sequence += 1
    return pieces


def _packer(limits: Limits, cut: bool) -> Callable[[Batches], Batches]:
    def packed(batches: Batches) -> Batches:
        sequence = TaskContext.get().partitionId() << 33
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
            ids = batch.column("ids")
            sizes, prompts = (x.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                              for x in (ids.value_lengths(), batch.column("prompt_tokens")))
            placed = np.array(fill(sizes, prompts, limits, cut), dtype=np.int64).reshape(-1, 4)
            if not len(placed):
                continue
            item, start, length, place = placed.T
            before = np.cumsum(length) - length
            offset = before - before[np.searchsorted(place, place)]
            order = np.lexsort((start, item))  # pieces in the order of the ids, which stay where they are
            bounds = pa.array(np.concatenate(([0], np.cumsum(length[order]))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(item[order])), pa.array(start[order]), pa.array(length[order]),
                 pa.array(sizes[item[order]]), pa.array(sequence + place[order]), pa.array(offset[order]),
                 pa.ListArray.from_arrays(bounds, ids.flatten())],
                names=[column.split()[0] for column in PIECES.split(", ")])
            sequence += int(place[-1]) + 1

    return packed


def pack(examples: DataFrame, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """Pieces of ``examples`` (``doc_id``, ``ids``, and ``prompt_tokens`` if some bear no loss), placed in sequences.

    Returns for each piece ``doc_id``, ``start`` and ``length`` within its example, ``doc_tokens``, ``sequence_id``, ``offset``
    within the sequence, and its ``ids``.  With ``cut`` examples may be divided, so that sequences are full or end at a
    power of two; see :func:`fill`.  Examples without ids have no pieces.  Ids of documents may be NULL or occur again.
    """
    prompt = F.col("prompt_tokens") if "prompt_tokens" in examples.columns else F.lit(0)
    return examples.select("doc_id", "ids", prompt.cast("long").alias("prompt_tokens")).mapInArrow(_packer(limits, cut), PIECES)


def with_checksums(batches: Batches) -> Batches:
    """``ids_crc32`` in place of ``ids``: the checksum of a piece's ids as little-endian unsigned 32-bit numbers."""
    for batch in batches:
        ids = batch.column("ids")
        data, bounds = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes()), 4 * (ids.offsets.to_numpy() - ids.offsets[0].as_py())
        sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", sums)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens.

    ``vocabulary`` is a byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.  Texts are tokenized
    and packed in one pass, so their ids never leave the task.
    """
    encode = _encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = _packer(Limits(), cut=True)
    pieces = read(spark, tables_dir, "documents").select("doc_id", "text").mapInArrow(
        lambda batches: with_checksums(packed(encode(batches))), PIECES.replace("ids array<int>", "ids_crc32 long"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
