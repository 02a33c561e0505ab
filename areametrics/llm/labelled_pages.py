"""Labelled pages to train extraction on: layouts of common kinds of sites, filled with random words.

The pages are made up.  A layout lists its blocks as (path, words, label); a path names the elements
around the block from the outside in, with a class or id after a dot, and label 1 marks main text.
"""

from __future__ import annotations

import random

BEFORE = (
    [("nav ul li a", 2, 0)] * 5,
    [("header.site-header div.logo a", 2, 0), ("header.site-header nav.menu ul li a", 1, 0), ("header.site-header nav.menu ul li a", 2, 0)],
    [("div.navbar ul.menu li a", 1, 0)] * 4 + [("div.breadcrumbs a", 3, 0)],
    [("header p", 6, 0), ("nav a", 1, 0)],
    [("div.top.header h2", 3, 0), ("div.menu a", 2, 0)],
    [("ul li a", 1, 0), ("ul li a", 2, 0), ("ul li a", 1, 0)],
)
NOISE = (
    [("div.ad", 9, 0)], [("div.advert p", 14, 0)], [("div.cookie-notice p", 18, 0), ("div.cookie-notice button", 1, 0)],
    [("div.banner.promo p", 12, 0)], [("aside.sidebar h3", 2, 0), ("aside.sidebar ul li a", 5, 0), ("aside.sidebar p", 20, 0)],
    [("form.newsletter p", 9, 0), ("form.newsletter button", 1, 0)], [("div.sponsored.ads p", 22, 0)],
    [("div.sidebar.widget p", 16, 0)], [("aside p", 25, 0)], [("div.related ul li a", 6, 0)] * 3,
    [("div.notice.alert p", 15, 0)], [("div.share.social a", 1, 0)] * 3, [("form p", 8, 0)], [],
)
MAIN = ("article", "main article", "div.content", "main", "div.post.entry-content", "div.article-body", "article.post",
        "div.main-content", "section.story", "article section")
#: Containers that tell nothing; an empty one puts the blocks straight into the page.
PLAIN = ("", "", "div", "div div", "center")
COMMENTS = (
    [("div.comments h3", 2, 0), ("div.comments div.comment p", 20, 0), ("div.comments div.comment p", 8, 0)],
    [("section.comments p", 30, 0)], [("ol.commentlist li.comment p", 15, 0)] * 2, [], [], [],
)
AFTER = (
    [("footer", 6, 0)], [("footer.site-footer p", 9, 0), ("footer.site-footer a", 1, 0)], [("div.footer p", 12, 0)],
    [("footer ul li a", 2, 0)] * 3 + [("footer small", 7, 0)], [],
)
INSIDE = ("p", "p", "p", "p", "p", "ul li", "blockquote p", "h2", "pre", "table tr td", "div")


def layout(rng: random.Random) -> list[tuple[str, int, int]]:
    if rng.random() < 0.08:
        return [(rng.choice(("", "p")), rng.choice((3, 6, 12, 80)), 1)]  # text with hardly any markup
    main = rng.choice(MAIN if rng.random() < 0.7 else PLAIN)
    body = [(f"{main} h1", rng.randint(2, 12), 1)] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 5, 12))):
        body.append((f"{main} {rng.choice(INSIDE)}", rng.choice((1, 2, 5, 12, 30, 80)), 1))
        if rng.random() < 0.1:
            body += [(f"{main} {path}", n, 0) for path, n, _ in rng.choice(NOISE)]
    comments = rng.choice(COMMENTS)
    if rng.random() < 0.5:
        comments = [(f"{main} {path}", n, 0) for path, n, _ in comments]
    return rng.choice(BEFORE) + rng.choice(NOISE) + body + comments + rng.choice(NOISE) + rng.choice(AFTER)


def labelled_page(seed: int) -> tuple[str, list[int]]:
    """A page and the label of each of its blocks."""
    rng = random.Random(seed)
    blocks = layout(rng)
    out = []
    for path, n, label in blocks:
        words = ["".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 9))) for _ in range(n)]
        if label and n > 4 and rng.random() < 0.3:  # links within a sentence
            for at in rng.sample(range(n - 2), rng.randint(1, 2)):
                words[at], words[at + 2] = "<a href='#'>" + words[at], words[at + 2] + "</a>"
        text = " ".join(words) + (rng.choice("..?") if n > 3 else rng.choice(("", ".")))
        elements = [e.split(".") for e in path.split()]
        start = "".join(f"<{e[0]}" + (f' class="{" ".join(e[1:])}"' if e[1:] else "") + ">" for e in elements)
        out.append(start + ("&copy; " if "footer" in path and rng.random() < 0.5 else "") + text
                   + "".join(f"</{e[0]}>" for e in reversed(elements)))
    page = "\n".join(out)
    return page if rng.random() < 0.2 else f"<html><body>{page}</body></html>", [label for *_, label in blocks]
