"""Packing: pieces against the ids they came from, and the limits of every sequence."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from areametrics.llm import packing
from areametrics.llm.packing import Limits, fill, pack, tokenized

# made up for the tests
ODD = [None, "", " ", "\n\n \t", "one", "<|endoftext|> stays one id", "Ünïcode 漢字 \U00010400 \x00 it's 2027", "  two  spaces  ", "word " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer_file(spark, sf_tiny, vocabulary):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    tokenizer = Tokenizer.from_file(vocabulary)
    for row in tokenized(docs, vocabulary).collect():
        assert row["ids"] == [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]


def sequences(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append(r)
    for pieces in found.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == [sum(r["length"] for r in pieces[:i]) for i in range(len(pieces))]
    return found


def test_cut_pieces_hold_every_id_once_in_sequences_without_padding(spark):
    chance = random.Random(3)
    ids = {i: [chance.randrange(50000) for _ in range(chance.choice([0, 1, 2, 7, 300, 1024, 1025, 9000]))] for i in range(700)}
    table = spark.createDataFrame([(i, x, "clash") for i, x in ids.items()] + [(None, None, None)], "doc_id long, ids array<int>, start string")
    rows = pack(table.repartition(3), cut=True).collect()
    back = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(back[r["doc_id"]]) and r["length"] == len(r["ids"]) and r["doc_tokens"] == len(ids[r["doc_id"]])
        back[r["doc_id"]] += r["ids"]
    assert back == {i: x for i, x in ids.items() if x}
    sizes = [sum(r["length"] for r in pieces) for pieces in sequences(rows).values()]
    assert max(sizes) == 1024 and all(s & (s - 1) == 0 for s in sizes) and sum(s < 1024 for s in sizes) < 40


def test_whole_examples_keep_all_three_limits(spark, sf_tiny):
    turns = spark.read.parquet(f"{sf_tiny}/conversations.parquet").na.fill("").orderBy("conv_id", "turn").collect()
    examples = defaultdict(lambda: [0, 0])
    for t in turns:  # a word is a token here; what the assistant says bears loss
        examples[t["conv_id"]][t["role"] == "assistant"] += len(t["text"].split())
    table = [(i, [7] * (p + a), p) for i, (p, a) in enumerate(examples.values())] + [(-1, [7] * 500, 0), (-2, [7] * 90, 5)]
    limits = Limits(tokens=400, segments=5, loss_tokens=200)
    rows = pack(spark.createDataFrame(table, "doc_id long, ids array<int>, prompt_tokens long").coalesce(1), limits).collect()
    prompt = {i: p for i, _, p in table}
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, x, _ in table if x)
    packed = sequences(rows)
    loss = [sum(r["length"] - prompt[r["doc_id"]] for r in p) for p in packed.values()]
    tokens = [sum(r["length"] for r in p) for p in packed.values()]
    for pieces, t, l in zip(packed.values(), tokens, loss, strict=True):
        assert len(pieces) == 1 or t <= 400 and len(pieces) <= 5 and l <= 200
    least = max(sum(tokens) / 400, len(rows) / 5, sum(loss) / 200)
    assert len(packed) <= 1.25 * least + 2


def test_opposite_needs_share_a_sequence():
    sizes, prompts = np.array([10, 10, 10, 10]), np.array([10, 10, 0, 0])
    pieces = fill(sizes, prompts, Limits(20, 4, 10), cut=False)
    assert sorted(sorted(i // 2 for i, *_, s in pieces if s == n) for n in (0, 1)) == [[0, 1], [0, 1]]


def test_checksum_reads_ids_as_little_endian():
    ids = pa.array([[9], [1, 50256], []], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([ids.slice(1)], names=["ids"])
    assert next(packing.with_checksums([batch]))["ids_crc32"].to_pylist() == [zlib.crc32(b"\x01\x00\x00\x00\x50\xc4\x00\x00"), 0]
