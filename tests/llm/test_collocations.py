"""Collocations of small made-up texts, against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from areametrics.llm import collocations as c


def brute(rows, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang in totals:
        scored = []
        for (of, *words), a in counts.items():
            if of != lang or len(words) < 2 or a < least:
                continue
            holds = [n for (o, *w), n in counts.items() if o == lang and len(w) == 3 > len(words) and words in (w[:2], w[1:])]
            if any(100 * n >= 50 * a for n in holds):
                continue
            cuts = [(10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def texts():
    chance = random.Random(5)
    words = ["New", "york", "new", "ÉTÉ", "été", "a\x00b", " ", "of", "the", "city", "x" * 300]
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n", "\x0b"]
    rows = [(chance.choice(["en", "en", "de", None]), "".join(chance.choice(words) + chance.choice(marks) for _ in range(chance.choice([1, 2, 3, 90]))))
            for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", " \t\n"), (None, "..."), ("en", "in situ of " * 400), ("en", "in situ of " * 400)]


def test_equals_counting_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_BYTES", 2000)  # many blocks, whose stripes have to be merged
    rows = texts()
    docs = spark.createDataFrame([(i, lang, text, 1, "clash") for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, lang string, text string, n int, phrase string").repartition(3)
    for least, best in ((10, 2000), (2, 7)):
        got = [tuple(r) for r in c.collocations(docs, least=least, best=best).collect()]
        assert sorted(got) == brute(rows, least, best)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    many = 4_000_000_000
    found = spark.createDataFrame([("en", "", 9 * many), ("en", "a", many + 1), ("en", "b", many + 3), ("en", "a b", many)], c.PHRASES)
    monkeypatch.setattr(c, "frequent_phrases", lambda docs, least: found)
    assert c.collocations(found).first()["score"] == 10**6 * many * many // ((many + 1) * (many + 3))


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
