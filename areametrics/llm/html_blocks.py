"""Web pages as a sequence of leaf blocks, each with its text and what is known about its place."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Tags that don't end a block of text.
INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr").split())
#: Tags without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open one of these if that is innermost and can't contain it.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements whose content is never text of the page.  The first kind hides all that follows if it isn't closed.
RAW = frozenset("script style title textarea iframe".split())
HIDDEN = RAW | frozenset("noscript template svg object".split())

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][^\s/>]*))", re.I)
_CLOSING = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in HIDDEN}
_QUOTE_OR_END = re.compile("[>\"']")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    features: frozenset[str]


def _place(tag: str, attributes: str) -> set[str]:
    """Features of an element: its tag, and the words in its class, id and role."""
    found = {f"<{tag}>"}
    if attributes:
        for value in _NAMED.findall(attributes):
            found.update(f".{word}" for word in _NAME.findall(value.lower()))
    return found


def _of_text(text: str, in_links: int) -> set[str]:
    words = text.count(" ") + 1
    found = {"words " + ("1-3" if words < 4 else "4-9" if words < 10 else "10-24" if words < 25 else "25-")}
    if 2 * in_links > len(text):
        found.add("mostly links")
    if text[-1] in ".!?…\"”":
        found.add("closed sentence")
    if "©" in text:
        found.add("copyright")
    return found


class _Reader:
    """Finds where markup ends.  What is missing in the rest of the page is searched for only once."""

    def __init__(self, page: str):
        self.page, self.missing = page, set()

    def after(self, what: str | re.Pattern[str], start: int) -> int | None:
        """The place behind the next ``what``, or None."""
        if what in self.missing:
            return None
        if isinstance(what, str):
            at = self.page.find(what, start)
            end = at + len(what) if at >= 0 else None
        else:
            found = what.search(self.page, start)
            end = found.end() if found else None
        if end is None:
            self.missing.add(what)
        return end

    def tag_end(self, start: int) -> int | None:
        """The place behind a tag, whose quoted values may hold ``>``; a quote that is never closed is none."""
        at = start
        while found := _QUOTE_OR_END.search(self.page, at):
            if found[0] == ">":
                return found.end()
            closed = self.after(found[0], found.end())
            if closed is None:
                at = found.end()
            elif self.after(">", closed) is None:
                return self.after(">", start)
            else:
                at = closed
        return None


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, white space turned into single spaces; blank ones are left out.

    Takes time in proportion to the page, however broken its markup is.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    links, link_start, size = 0, None, 0
    reader = _Reader(page)

    def close() -> None:
        nonlocal parts, links, link_start, size
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            linked = links + (size - link_start if link_start is not None else 0)
            blocks.append(Block(text, stack[-1][1] | _of_text(text, linked)))
        parts, links, size = [], 0, 0
        link_start = 0 if link_start is not None else None

    end = 0
    while m := _MARKUP.search(page, end):
        comment, closing, tag = m[1], m[2], (m[3] or "").lower()
        after = (reader.after("-->", m.start() + 2) or len(page)) if comment else reader.tag_end(m.end()) if tag else reader.after(">", m.end())
        if after is None:
            break
        parts.append(page[end:m.start()])
        size += m.start() - end
        end = after
        if not tag:
            continue
        attributes = page[m.end():after - 1]
        if tag in HIDDEN and not closing:
            if not (tag == "svg" and attributes.endswith("/")):
                end = reader.after(_CLOSING[tag], after) or (len(page) if tag in RAW else after)
            continue
        if tag in INLINE or tag in HIDDEN:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                if link_start is not None:
                    links += size - link_start
                link_start = None if closing else size
            continue
        close()
        if closing:
            if open_tags[tag]:
                while stack[-1][0] != tag:
                    open_tags[stack.pop()[0]] -= 1
                open_tags[stack.pop()[0]] -= 1
                link_start = None
        elif tag not in VOID:
            inner = stack[-1][0]
            if inner in CLOSED_BY and (CLOSED_BY[inner] is None or tag in CLOSED_BY[inner]):
                open_tags[stack.pop()[0]] -= 1
            stack.append((tag, stack[-1][1] | _place(tag, attributes)))
            open_tags[tag] += 1
    parts.append(page[end:])
    close()
    return blocks
