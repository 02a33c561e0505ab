"""Quality rules, sharding and mixing on small made-up tables, against plain Python."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from areametrics.llm import mixing, quality, sharding

# made up for the tests
ODD = [None, "", " \n\t", "one", "a b c a b c a b c", "x y z\n\nx y z\n x y z", "same same same same", "# $ % *** |",
       "Ä ö\x0bü\x0cß\r\nñ", "the cat and the dog of the house " * 30, "w " * 5000]


def docs(spark, texts, **columns):
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns({k: F.lit(v) for k, v in columns.items()})


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_plain_python(spark):
    got = quality.assess(docs(spark, ODD, n_words="clash", m=1)).orderBy("doc_id").collect()
    for row, text in zip(got, ODD, strict=True):
        assert tuple(row[1:6]) == counts(text), text
        n, repeated = row["n_words"], row["n_repeat_words"]
        assert row["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (row["kept"] and row["base_failed"])


def test_rules_decide_over_texts_of_sound_length(spark):
    sound = " ".join(f"the w{i}a" for i in range(60))
    texts = [sound, sound.replace("the ", "### "), sound.replace("the ", "qq "), sound.replace("the", "t" * 40)]
    rows = quality.assess(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True, False, False, False]
    assert rows[1]["failed_rules"] == ["symbols", "stop_words"]


def test_shards_are_stable_even_and_gapless(spark):
    table = docs(spark, [f"text {i}" for i in range(3000)] + [None, "same", "same"], shard="clash", slice=3)
    rows = sharding.shard(table, 24).collect()
    grown = {r["doc_id"]: r["shard"] for r in sharding.shard(table, 25).collect()}
    assert all(r["grown_shard"] == grown[r["doc_id"]] and r["grown_shard"] in (r["shard"], 24) for r in rows)
    assert 60 < sum(r["shard"] != r["grown_shard"] for r in rows) < 190
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 24 and min(sizes.values()) > 80
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n))
    missing = next(r for r in rows if r["doc_id"] == 3000)
    assert (missing["size"], missing["text_crc32"]) == (8, 0)
    assert next(r for r in rows if r["doc_id"] == 3001)["text_crc32"] == zlib.crc32(b"same")


def test_sharding_takes_null_and_repeated_keys_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a"), (None, "b"), (7, "c"), (7, "c")], "doc_id long, text string")
    rows = sharding.shard(table, 3).collect()
    assert len(rows) == 4 and len({(r["shard"], r["slot"]) for r in rows}) == 4
    assert sharding.shard(table.where("false")).count() == 0
    with pytest.raises(ValueError):
        sharding.shard(table, 0)


def test_poisson_counts_follow_their_rate(spark):
    for rate in (0.3, 4.0, 900.0):
        row = spark.range(20000).select(mixing.poisson_count(F.lit(rate), mixing.uniform(F.col("id"), 1)).alias("n")).agg(
            F.avg("n"), F.var_samp("n")).first()
        assert row[0] == pytest.approx(rate, rel=0.05) and row[1] == pytest.approx(rate, rel=0.1)


def test_mixing_meets_given_weights(spark):
    table = docs(spark, ["x" * (1 + i % 2) * 10 for i in range(8000)], copy="clash")
    mixed = mixing.mix(table, {"s0": 0.75, "s1": 0.25})
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    size = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.length("text"))).collect()}
    assert size["s0"] / sum(size.values()) == pytest.approx(0.75, abs=0.03)
    assert sum(size.values()) == pytest.approx(120000, rel=0.05)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix(table, {"s0": 0.75, "s1": 0.25}).collect()))


def test_mixing_takes_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "text", None), (None, "text", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in mixing.mix(table, seed=3).collect()} <= {1, 2, 3, None}
    assert mixing.mix(table.where("false")).count() == 0
    assert mixing.mix(table, {"a": 0.0}).where("source = 'b'").count() == 0
