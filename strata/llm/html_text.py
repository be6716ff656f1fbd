"""Extract the main text of web pages with a minimum cut.

A page is a row of text blocks.  A classifier says how far each block looks like
content, which sets its capacity to the source or the sink; blocks that are
neighbours on the page or children of one element are tied to each other.  The
cheapest cut separates the content from everything around it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style noscript template head svg iframe object canvas textarea select button".split())
#: Elements that hold no text and have no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements around a page's main text, and those that never belong to it.
MAIN = frozenset(("article", "main"))
MAIN_WORDS = frozenset(("article", "content", "main"))
ASIDE = frozenset(("nav", "aside", "footer", "form", "dialog", "menu"))
#: Words in class, id and role attributes of parts that aren't main text.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promotion related replies reply search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that make a class name say how a part is laid out, as in ``has-sidebar``, and not what it is.
LAYOUT_WORDS = frozenset("can disabled enabled grid has hide is layout no not show supports template theme with without".split())

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[a-zA-Z/][^<>]*\Z|[^<]+|<",
    re.DOTALL,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSEEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.IGNORECASE)


class Element(NamedTuple):
    """An open element: whether it or one around it is main text, aside or hidden, and its depth.

    It is in ``doubt`` if it is aside only for the class names of elements around the main text.
    """

    tag: str
    main: bool
    aside: bool
    doubt: bool
    hidden: bool
    depth: int
    number: int


class Block(NamedTuple):
    """A run of text between block elements, with the element it stands in."""

    text: str
    linked: int
    inside: Element


def _opened(tag: str, attributes: str, around: Element, number: int) -> Element:
    marked = attributes and tag not in ("html", "body")
    names = [name for m in _MARKS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()] if marked else []
    parts = [{word.lower() for word in _WORD.findall(name)} for name in names]
    words = set().union(*(part for part in parts if part.isdisjoint(LAYOUT_WORDS)))
    named = (tag not in MAIN or "comment" in words) and not ASIDE_WORDS.isdisjoint(words)
    part = tag in ASIDE or tag == "header" and not around.main
    hidden = tag in HIDDEN or bool(marked and _UNSEEN.search(attributes))
    main = tag in MAIN or not MAIN_WORDS.isdisjoint(words)
    doubt = (around.doubt if around.aside else named) and not part and not (named and (main or around.main))
    return Element(
        tag, around.main or main, around.aside or named or part, doubt, around.hidden or hidden, around.depth + 1, number
    )


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space closed up."""
    stack = [Element("", False, False, False, False, 0, 0)]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = links = number = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, stack[-1]))
        parts.clear()
        linked = 0

    at, end = 0, len(page)
    while at < end:
        piece = _PIECE.match(page, at)
        at = piece.end()
        tag = piece[2]
        if tag is None:
            text = piece[0]
            if (text[0] != "<" or text == "<") and not stack[-1].hidden:
                parts.append(text)
                linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if piece[1] else 1
            continue
        if tag in VOID:
            continue
        close()
        if piece[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack[-1].tag == tag or stack[-1].tag == "p":
            stack.pop()  # its end tag may be left out
        number += 1
        stack.append(_opened(tag, piece[3], stack[-1], number))
        if tag in ("script", "style", "textarea"):
            found = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = found.start() if found else end
        elif tag == "body":
            stack[-1] = stack[-1]._replace(hidden=False)
    close()
    return blocks


def content_odds(block: Block, has_main: bool) -> float:
    """The classifier: how far a block looks like content (above 0) or not."""
    odds = 3.0 if block.inside.main else -2.0 if has_main else 0.0
    odds -= 9.0 * block.inside.aside
    odds += min(len(block.text), 300) / 150
    odds -= (2.0 if block.inside.main else 4.0) * min(1.0, block.linked / len(block.text))
    return odds + 0.5 * (block.text[-1] in ".!?:…。")


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Pairs of blocks that should be labelled alike, and what it costs to part them.

    Neighbours on the page are tied, the less the further apart their elements
    are in depth; so are blocks with the next one in the same element.
    """
    found, latest = [], {}
    for k, block in enumerate(blocks):
        if k:
            before = blocks[k - 1].inside
            found.append((k - 1, k, 1.0 / (1 + abs(before.depth - block.inside.depth))))
        if latest.get(block.inside.number, k - 1) != k - 1:
            found.append((latest[block.inside.number], k, 0.5))
        latest[block.inside.number] = k
    return found


def source_side(odds: list[float], tied: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node is joined to the source by its odds if they are positive and to the
    sink if they are negative.  Flow is pushed along shortest paths until none is
    left; what the source still reaches is its side.
    """
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, cost in tied:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    left = list(odds)
    settled: set[int] = set()

    def reached(start: int) -> tuple[dict[int, int], int | None]:
        """Nodes that flow can still reach, with the node before each, and the first one with room to the sink."""
        came, queue = {start: start}, deque([start])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in came and b not in settled:
                    came[b] = a
                    if left[b] < -1e-9:
                        return came, b
                    queue.append(b)
        return came, None

    for start in [k for k, value in enumerate(odds) if value > 0]:
        while left[start] > 1e-9 and start not in settled:
            came, end = reached(start)
            if end is None:
                # Nothing leads out of these nodes any more, so no later search has to enter them.
                settled.update(came)
                break
            steps, b = [], end
            while b != start:
                steps.append((came[b], b))
                b = came[b]
            flow = min(left[start], -left[end], *(room[x][y] for x, y in steps))
            for x, y in steps:
                room[x][y] -= flow
                room[y][x] += flow
            left[start] -= flow
            left[end] += flow
    return [k in settled for k in range(len(odds))]


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty for NULL and for pages without content."""
    blocks = page_blocks(page or "")
    has_main = any(block.inside.main and not block.inside.aside for block in blocks)
    doubtful = [block for block in blocks if block.inside.main and block.inside.doubt]
    if not has_main and 2 * sum(len(b.text) for b in doubtful) > sum(len(b.text) for b in blocks):
        # A class name around it must not hide the main text, which is most of the page.
        has_main = True
        blocks = [b._replace(inside=b.inside._replace(aside=False)) if b.inside.main and b.inside.doubt else b for b in blocks]
    kept = source_side([content_odds(block, has_main) for block in blocks], ties(blocks))
    return "\n\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_text(page: str = "html") -> Column:
    """The main text of each whole page."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extracted(page)
