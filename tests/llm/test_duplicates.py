"""Repeat removal, near duplicates and leaks on small made-up texts, against brute force."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest

from areametrics.llm import components, decontamination, near_duplicates, repeats, suffixes


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def copies(rng):
    """Texts with exact and near copies, shared passages, and odd rows."""
    base = [words(rng, 120) for _ in range(8)]
    texts = [" ".join(w) for w in base]
    for w in base[:5]:
        for edits in (0, 1, 3, 6, 10):
            new = list(w)
            for _ in range(edits):
                new[rng.randrange(len(new))] = "edited"
            texts.append(" ".join(new))
    texts += [" ".join(words(rng, 30) + base[5][20:90] + words(rng, 30)) for _ in range(6)]
    return [*texts, None, "", " ", "Short text", "short  TEXT", "a" * 900, "ab" * 300, "é" * 250, texts[0] * 4]


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for text in (b"", b"a", b"mississippi" * 5, bytes(60), bytes(rng.choices(b"ab", k=300))):
        data = np.frombuffer(text, dtype=np.uint8)
        order = suffixes.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        if text:
            shared = suffixes.common_prefixes(data, order, np.array([0]), np.array([len(text)]), 20)
            for k in range(1, len(text)):
                a, b = text[order[k - 1]:], text[order[k]:]
                assert shared[k] == min(20, next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))


@pytest.mark.parametrize("shard_spans", [3000, 4])
def test_repeated_bytes_are_removed_exactly(spark, monkeypatch, shard_spans):
    monkeypatch.setattr(repeats, "SHARD_SPANS", shard_spans)
    texts = copies(random.Random(2))
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - 199):
            if seen[d[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(d, gone) if not g)
        runs = len([1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1])])
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), sum(gone), runs), i
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeats_of_rows_without_an_id(spark):
    rng = random.Random(7)
    shared = " ".join(words(rng, 60))
    texts = [" ".join([*words(rng, 40), shared, *words(rng, 40)]) for _ in range(3)]
    ids = (None, 1, 1)
    named = {r["kept_sha256"] for r in repeats.remove_repeats(table(spark, texts)).collect()}
    rows = repeats.remove_repeats(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    assert {r["kept_sha256"] for r in rows} == named and all(r["n_removed"] >= len(shared) for r in rows)
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 1]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicate_groups_match_brute_force(spark):
    texts = copies(random.Random(3))
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_duplicates_of_empty_and_repeated_rows(spark):
    empty = table(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "g")], "doc_id long, text string")
    assert near_duplicates.near_duplicates(twice).where("kept").count() == 3


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    rows = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["root"] for r in rows if r["id"] not in (0, 100)} == (
        {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)})


def test_leaks_are_found_with_edits_and_nowhere_else(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (20, 45, 60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (None, "x y"), (8, "two words")],
                                      "item_id long, text string")
    edited = list(items[2])
    edited[30] = "edited"
    texts = [" ".join(words(rng, 50) + items[0] + words(rng, 9)), " ".join(edited).upper(), " ".join(items[1][:20] + words(rng, 40)),
             " ".join(words(rng, 80)), None, "", "Two words", " ".join(items[1] + words(rng, 5) + items[0])]
    for block_words in (1_000_000, 30):
        rows = decontamination.find_leaks(table(spark, texts), benchmark, block_words=block_words).collect()
        assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (1, 2), (6, 8), (7, 1), (7, 0)}
    assert next(r for r in rows if r["doc_id"] == 0)["first_word"] == 50
    assert decontamination.find_leaks(table(spark, texts), benchmark.where("false")).count() == 0
    index = decontamination.BenchmarkIndex(list(range(3)), [" ".join(w) for w in items])
    for print_ in index.prints:
        for _ in range(50):
            near = print_ ^ np.uint64(sum(1 << b for b in rng.sample(range(64), decontamination.RADIUS)))
            want = [i for i, p in enumerate(index.prints) if bin(int(near ^ p)).count("1") <= decontamination.RADIUS]
            assert index.within_radius(near).tolist() == want


def test_leaks_with_swapped_halves_in_long_texts(spark):
    rng = random.Random(5)
    item = words(rng, 54)
    texts = [" ".join(words(rng, 200) + item[27:] + item[:27] + words(rng, 200))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    row, = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert (row["first_word"], round(row["similarity"], 2)) == (200, 0.85)


def test_shared_shingles_of_all_windows():
    rng = random.Random(6)
    for _ in range(200):
        text, item = (np.array(rng.choices(range(6), k=n)) for n in (rng.randrange(8, 40), 8))
        places = np.flatnonzero(np.isin(text, item))
        times = np.array([(item == x).sum() for x in text[places]], dtype=int)
        want = [sum((Counter(text[i:i + 8].tolist()) & Counter(item.tolist())).values()) for i in range(len(text) - 7)]
        assert decontamination.shared_counts(places, text[places], times, 8, len(text) - 7).tolist() == want


def test_leaks_equal_trying_every_window():
    chance, items, texts = random.Random(21), [], []
    words = [f"w{i}" for i in range(12)] + ["common"] * 3
    for _ in range(60):  # few words, so that items share many shingles
        items.append([chance.choice(words) for _ in range(chance.choice([1, 5, 6, 12, 30]))])
    for _ in range(120):
        text = [chance.choice(words) for _ in range(chance.randrange(40))]
        for item in chance.sample(items, 2):
            edited = [w if chance.random() > 0.03 else "edit" for w in item]
            text[(at := chance.randrange(len(text) + 1)):at] = edited
        texts.append(text)

    def shingles(run):
        return [tuple(run[i:i + 5]) for i in range(max(len(run) - 4, min(len(run), 1)))]
    want = {}
    for t, text in enumerate(map(shingles, texts)):
        for i, item in enumerate(map(shingles, items)):
            size = min(len(item), len(text))
            best = max(((Counter(text[a:a + size]) & Counter(item)).total() for a in range(len(text) - size + 1)), default=0)
            if 100 * best >= 75 * (size + len(item) - best):
                want[t, i] = best / (size + len(item) - best)
    index = decontamination.BenchmarkIndex(list(range(len(items))), [" ".join(x) for x in items], radius=64)
    got = {(t, i): similarity for t, i, _, _, similarity, _ in index.search([" ".join(t) for t in texts])}
    assert got == pytest.approx(want) and len(want) > 100
    near = decontamination.BenchmarkIndex(list(range(len(items))), [" ".join(x) for x in items])
    assert len(list(near.search([" ".join(t) for t in texts]))) >= 0.99 * len(want)  # what the default radius keeps


def test_a_phrase_that_many_items_share_is_no_burden():
    phrase = "all of these items begin with this phrase"
    items = [f"{phrase} " + " ".join(f"w{i}x{j}" for j in range(12)) for i in range(10_000)]
    index = decontamination.BenchmarkIndex(list(range(10_000)), items)
    start = time.perf_counter()
    found = list(index.search([f"{phrase} " * 10_000, "x " + items[77]]))
    assert [(t, i) for t, i, *_ in found] == [(1, 77)] and time.perf_counter() - start < 2
