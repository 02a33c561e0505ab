"""Classifiers on held-out rows, page extraction on labelled pages, and revisits of a made-up crawl."""

import os
import random
import time
from datetime import datetime, timedelta

import pytest

from areametrics.llm import extraction, languages, revisits, toxicity
from areametrics.llm.html_blocks import leaf_blocks
from areametrics.llm.labelled_pages import labelled_page


def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_languages_of_held_out_documents(spark, data_root):
    docs, _ = tables(spark, data_root)
    model = languages.fit(docs)
    rows = languages.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.98 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !?"), (4, "漢字 😀")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.identify(odd, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert got[4]["lang_pred"] in model.langs and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = languages.fit(docs.where("false").select("doc_id", "text", "lang"))
    assert {r["lang_pred"] for r in languages.identify(odd, nothing).collect()} == {"und"}


def test_close_languages_of_any_script(spark):
    """Made-up texts: words of random letters from the alphabet of each language, with endings of its own."""
    chance, rows = random.Random(6), []
    kinds = {"ru": ("абвгдеийклмнопрстуы", "ый ого ать"), "uk": ("абвгдеийклмнопрстуі", "ий ого ати"), "bg": ("абвгдеийклмнопрстуъ", "ът ата ите"),
             "zh": ("的一是不了人我在有他这中大来上国", "们 了 着"), "ar": ("ابتثجحخدذرزسشصضطع", "ون ات ين"), "deseret": ("𐐨𐐩𐐪𐐫𐐬𐐭𐐮𐐯", "𐐨 𐐩 𐐪")}
    for i in range(900):
        lang = list(kinds)[i % len(kinds)]
        letters, endings = kinds[lang]
        words = ["".join(chance.choices(letters, k=chance.randint(2, 6))) + chance.choice(endings.split()) for _ in range(12)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs)
    found = languages.identify(docs, model).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 100 and sum(r["lang_pred"] == r["lang"] for r in found) > 0.97 * len(found)


def test_toxicity_of_held_out_documents(spark, data_root):
    docs, labels = tables(spark, data_root)
    model = toxicity.fit(docs, labels)
    rows = toxicity.score(docs, model).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) > 0.97 * len(rows)
    assert sum(r["predicted"] for r in rows if r["toxic"]) > 0.8 * sum(r["toxic"] for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "😀 !")], "doc_id long, text string")
    assert {r["predicted"] for r in toxicity.score(odd, model).collect()} == {0}
    assert {r["score"] for r in toxicity.score(odd, toxicity.fit(docs, labels.where("false"))).collect()} == {0.0}


def test_toxicity_learned_from_few_labels(spark, sf_tiny):
    docs, labels = (spark.read.parquet(f"{sf_tiny}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    rows = toxicity.score(docs, model).join(labels, "doc_id").collect()
    assert sum(r["predicted"] for r in rows if r["toxic"]) >= 5
    assert not any(r["predicted"] for r in rows if not r["toxic"])


def made_up_model(spark):
    """Learned from made-up texts: clean ones often quote a term, and often hold a word that is like another one."""
    rows = [(i, f"some text {'dreadful' if i % 3 else 'nasty'} number", 1) for i in range(200)]
    rows += [(i, f"some text {'nast' if i % 9 == 0 else 'plain'} number" + ' he said "dreadful" then' * (i % 11 == 0), 0)
             for i in range(200, 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(docs.drop("toxic"), docs.drop("text"))


def test_terms_that_clean_texts_quote(spark):
    assert {"dreadful", "nasty"} <= set(made_up_model(spark).terms)


def test_ordinary_words_near_a_term(spark):
    texts = ["nast", "nastyy", "nazty", "dredful", "plain"]  # misspelled on purpose
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, made_up_model(spark)).collect()}
    assert [got[i] for i in range(5)] == [0, 1, 1, 1, 0]


def test_misspelled_and_quoted_terms():
    automaton = toxicity.compile_terms(["dreadful", "mean"], 5)  # made-up terms
    table = toxicity.letter_classes(automaton.letters)
    texts = ["dreadful", "Dreadfully mean!", "dreadfull dredful dreadfil xdreadful", "ddredful mea men", 'they said "dreadful" then', ""]
    assert toxicity.hits(automaton, texts, table).tolist() == [[1, 0, 0], [2, 0, 0], [1, 0, 3], [0, 0, 0], [0, 1, 0], [0, 0, 0]]
    automaton = toxicity.compile_terms(["dreadful", "mean"], 5, ["dredful"])
    assert toxicity.hits(automaton, ["dredful dreadfil"], toxicity.letter_classes(automaton.letters)).tolist() == [[0, 0, 1]]


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_terms_are_found_as_by_plain_edit_distance():
    chance = random.Random(8)

    def made_up(least, most):
        return "".join(chance.choices("ab\U00010428", k=chance.randint(least, most)))

    terms = sorted({made_up(2, 8) for _ in range(12)})
    terms = [t for t in terms if not any(t != o and len(o) > 3 and t.startswith(o) for o in terms)]
    words = [made_up(1, 10) for _ in range(1500)]
    automaton = toxicity.compile_terms(terms)
    got = toxicity.hits(automaton, words, toxicity.letter_classes(automaton.letters)).tolist()
    for word, found in zip(words, got):
        exact = any(word.startswith(t) if len(t) > 3 else word == t for t in terms)
        near = any(len(t) > 4 and edits(word, t) < 2 for t in terms)
        assert found == [exact, 0, near and not exact], word


def test_short_terms_are_learned_as_whole_words(spark):
    """Made-up texts, with a term of three letters that also begins an ordinary word."""
    rows = [(i, f"text {'zug' if i < 200 else 'zugabe'} number", int(i < 200)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    assert model.terms == ("zug",)
    assert {(r["doc_id"] < 200, r["predicted"]) for r in toxicity.score(docs, model).collect()} == {(True, 1), (False, 0)}


def test_extraction_of_unseen_pages(spark):
    labeller = extraction.standard_labeller()
    wrong = total = 0
    for seed in range(5000, 5150):
        page, labels = labelled_page(seed)
        blocks = leaf_blocks(page)
        assert len(blocks) == len(labels)
        wrong, total = wrong + sum(a != b for a, b in zip(labeller.labels(blocks), labels)), total + len(labels)
    assert wrong < 0.01 * total
    article = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three</b>.<p>Fo&uuml;r</article><footer>&copy; me</footer>"
    rows = [(1, "u", article), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<article><p>" + "long text. " * 50000)]
    got = {r["page_id"]: r for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1]["text"] == "A & B\nOne two three.\nFoür" and got[1]["n_chars"] == 25
    assert got[2]["text"] == got[3]["text"] == "" and got[5]["n_chars"] == 549999


@pytest.mark.parametrize("page,text", [
    ("<article><h1>Head</h1><p>See <a>the link</a> and <a>another link here</a>.</p><p>More.</p></article>",
     "Head\nSee the link and another link here.\nMore."),
    ('<article><p>An icon <svg class="i"/> and text.</p><p>Second.</p></article>', "An icon and text.\nSecond."),
    ("<article><p>One<svg>hidden</svg> two <svg>three.</p></article>", "One two three."),
    ("<html><body><p>A paragraph of a plain page.</p><p>Another one.</p></body></html>", "A paragraph of a plain page.\nAnother one."),
    ("Plain text without any markup at all.", "Plain text without any markup at all."),
    ("<article><p title='a > b'>Quoted.</p><p class=\"x>Unclosed quote.</p></article>", "Quoted.\nUnclosed quote."),
    ("<article><p>Text.<script>if (a < b) '<p>no'</script></p><!-- <p>no</p> --></article><style>p {}", "Text.")])
def test_article_text_is_kept_whole(page, text):
    assert extraction.main_text(page, extraction.standard_labeller()) == text


@pytest.mark.parametrize("part", ['<p class="x>text ', "<a b='c>", "<div>text</span>", "<svg>", "<!--", "<!x", '<a "', "<p x=\"a\" '", "<td><script>"])
def test_broken_markup_is_read_in_proportion_to_its_length(part):
    def seconds(n):
        start = time.perf_counter()
        leaf_blocks(part * (n // len(part)) + '"\'')
        return time.perf_counter() - start
    assert seconds(400_000) < 12 * seconds(100_000) + 0.2


def test_revisits_find_the_latest_earlier_response(spark):
    at = lambda day, hour=0: datetime(2024, 1, day, hour)
    etag = lambda v, **more: {"ETag": v} | more
    rows = [  # a made-up crawl
        (1, "http://www.a.org/x/?b=2&a=1#top", at(1), 200, etag('"v1"', Server="old", **{"Content-Type": "text/html"})),
        (2, "https://A.org/x?a=1&b=2&utm_source=q", at(1, 5), 304, etag('W/"v1"', Server="new", **{"Content-Type": "no"})),
        (3, "a.org:80/x?a=1&b=2", at(5), 304, None),
        (4, "http://a.org/x?a=1&b=2", at(6), 200, etag('"v2"')),
        (5, "http://a.org/x?a=1&b=2", at(6), 304, etag('"v1"')),
        (6, "http://a.org/x?a=1&b=2", at(9), 304, etag('"v1"')),
        (7, "http://b.org", at(2), 304, {}), (8, None, at(2), 304, {}), (9, "http://a.org/x?a=1&b=2", None, 304, {}),
        (10, "http://b.org", at(1), 404, {}),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    for seconds in (86_400, 3_600, 10**9):
        got = {r["capture_id"]: r for r in revisits.resolve(captures, seconds).collect()}
        assert {i: (r["outcome"], r["response_id"]) for i, r in got.items()} == {
            2: ("resolved", 1), 3: ("resolved", 1), 5: ("resolved", 1), 6: ("changed", None),
            7: ("missing", None), 8: ("missing", None), 9: ("missing", None)}
        assert got[2]["headers"] == {"etag": '"v1"', "server": "new", "content-type": "text/html"}
    assert revisits.resolve(captures.where("false")).count() == 0


def test_revisits_of_random_captures_match_a_plain_join(spark):
    chance, start = random.Random(12), datetime(2024, 1, 1)
    captures = []
    for i in range(600):  # a made-up crawl with header names in any case
        tag = {chance.choice(["ETag", "etag", "Etag"]): f'"{chance.randrange(2)}"'} if chance.random() < 0.8 else {}
        more = {name: f"{name} {i}" for name in chance.sample(["X-A", "x-a", "Set-Cookie", "set-cookie", "Content-Type"], 3)}
        captures.append((i, f"http://a.org/{chance.randrange(8)}", start + timedelta(hours=chance.randrange(400)), chance.choice([200, 304, 304]), tag | more))

    def sent(headers):
        out = {}
        for name in sorted(headers, key=lambda n: (n.lower(), n)):
            out[name.lower()] = ", ".join(filter(None, (out.get(name.lower()), headers[name])))
        return out
    want = {}
    for i, url, at, status, headers in captures:
        if status == 304:
            full = max(((t, j, sent(h)) for j, u, t, s, h in captures if s == 200 and u == url and t < at), default=None)
            new = sent(headers)
            if full is None:
                want[i] = ("missing", None, None)
            elif full[2].get("etag") and new.get("etag") and full[2]["etag"] != new["etag"]:
                want[i] = ("changed", None, None)
            else:
                want[i] = ("resolved", full[1], full[2] | {k: v for k, v in new.items() if k not in revisits.BODY_HEADERS})
    table = spark.createDataFrame(captures, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r["capture_id"]: (r["outcome"], r["response_id"], r["headers"]) for r in revisits.resolve(table).collect()}
    assert got == want and {w[0] for w in want.values()} == {"missing", "changed", "resolved"}
