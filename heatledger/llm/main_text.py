"""The main text of a web page, by classifying its flat text blocks.

A page is read as a flat list of blocks.  Where it marks its article, the article is its text.
Elsewhere a block is described by its own word count and link density, those of its
neighbours, and whether it lies between prose; a decision tree learnt from a small labelled
table tells main text from menus, notes and closing lines.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from heatledger.llm.byte_bpe import on_text

#: Comments, declarations, elements without text, and tags.  A slash closes svg and math at once, but no other element.
#: A tag without end goes on to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|select|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)

#: Elements that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())

#: Elements whose text frames the article.
FRAMES = set("nav header footer aside form menu dialog button".split())

#: Words in a class, id or role that mark such elements: those of the first line anywhere in a name (``reader-comments``,
#: ``ad-unit``), those of the second only at its end (``site-header``, but not ``header-fixed``).
FRAME_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent notice popup modal "
                  "newsletter subscribe breadcrumb breadcrumbs related recommended share sharing social comment comments disqus replies sidebar".split())
LAST_WORDS = set("nav navbar navigation menu header footer banner widget complementary contentinfo".split())

#: A name with one of these tells what the page around it has or lacks (``has-comments``, ``no-sidebar``).
ABOUT_PAGE = set("no not has with without hide show is".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements around the whole page.  Their end tags may be missing, and text in them frames nothing.
PAGE = {"html", "head", "body"}

#: A form around one of these is wrapped around the page.
PAGE_PARTS = {"h1", "header", "nav", "footer"}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: What a void element opens is closed at once.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

FEATURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "between_prose"]

#: Words of a block that counts as prose: not framed, and mostly outside links.
PROSE_WORDS = 10

#: What separates the links of a menu; a block of nothing else counts as linked.
SEPARATORS = re.compile(r"[\s!-/:-@\[-`{-~\u00ab\u00b7\u00bb\u2013\u2014\u2022\u2039\u203a]+")

#: Pages labelled by hand: the words of each block in page order, with an l where they are linked.  The main text
#: stands between the bars.
LABELLED_PAGES = """
l1 l1 l2 | 4 60 45 80 | l1 l2 l1
l1 l2 | 6 2 70 3 55 2 40 | 4 l1 l2
l2 l1 l1 l3 | 3 12 30 5 25 1 2 1 35 | l2 3 l1
l1 | 8 90 l3 l2 l4 65 20 2 | l1 l1 5
2 l1 l2 | 5 3 15 l2 18 11 | l12 l9 l15 3 l2
l1 l1 | 2 2 16 1 3 2 3 2 l2 l2 l1 16 2 | l1 l1
l3 l2 | 1 45 60 70 4 | l1 4 l3 6
| 7 30 22 5 |
| 5 |
| 2 3 |
l1 l1 l1 | 12 | l2 l1 3
l1 2 l2 | 3 8 50 l1 35 l15 l12 3 28 9 | l2 2
l4 l5 l3 | 9 14 | l1 l2 l1 5 l1
l1 l2 | 3 14 14 | l1 l2 3 l1 l2
l2 l2 l2 l2 | 2 5 25 40 6 | 3
l1 l1 | 11 2 33 | 2 l1
"""


@dataclass(slots=True, eq=False)
class Element:
    """An element and the one around it: whether it frames the article, lies in one, and how many words it holds."""

    tag: str
    around: Element | None
    frames: bool = False
    by_tag: bool = False
    in_article: bool = False
    words: int = 0


def frame_name(names: str) -> str | None:
    """The word by which one of some class names marks a frame."""
    for name in names.split():
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        if ABOUT_PAGE.isdisjoint(words):
            for word in words:
                if word in FRAME_WORDS or word in LAST_WORDS and word == words[-1]:
                    return word
    return None


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text, words, linked words, framed and in_article of every block that has text.

    No element around an article or main frames anything, unless it stands in an article
    itself, as comments do.  Nor does a form that is wrapped around the page and so holds half
    of its words; without an article, the same goes for elements that only their names mark.
    The time taken grows with the length of the page, however deep its elements lie.
    """
    found: list[tuple[str, int, int, Element]] = []
    root = inner = Element("", None)
    elements, depth = [root], Counter()
    framing: list[Element] = []  # open elements that frame, outermost first
    forms: list[Element] = []
    texts: list[str] = []
    words = linked = at = 0
    in_link = False

    def text(end: int) -> None:
        nonlocal words, linked
        if end > at:
            piece = html.unescape(page[at:end])
            count = len(piece.split())
            words, linked = words + count, linked + count * in_link
            texts.append(piece)

    def close() -> None:
        nonlocal words, linked
        if words:
            inner.words += words
            found.append((" ".join("".join(texts).split()), words, linked, inner))
        texts.clear()
        words = linked = 0

    for mark in MARKUP.finditer(page):
        text(mark.start())
        at = mark.end()
        ending, tag, attributes = mark[2], (mark[3] or "").lower(), mark[4] or ""
        if not tag:
            continue
        if tag == "a":
            in_link = not ending
        if tag == "br":
            texts.append(" ")
        if tag in INLINE:
            continue
        close()
        if ending:
            while depth[tag]:
                closed, inner = inner, inner.around
                depth[closed.tag] -= 1
                for open_ones in (framing, forms):
                    if open_ones and open_ones[-1] is closed:
                        open_ones.pop()
                if closed.tag == tag:
                    break
        elif tag not in VOID and tag not in PAGE and tag != "p" and not attributes.endswith("/"):
            inside, article = inner.in_article, tag in ("article", "main")
            for wrappers in [framing] * (article and not inside) + [forms] * (tag in PAGE_PARTS):
                for wrapper in wrappers:
                    wrapper.frames = False
                wrappers.clear()
            named = frame_name(" ".join(a or b or c for a, b, c in NAMED.findall(attributes)))
            # the header of an article holds its title
            by_tag = tag in FRAMES and not (tag == "header" and inside)
            inner = Element(tag, inner, by_tag or named is not None, by_tag, inside or article)
            elements.append(inner)
            depth[tag] += 1
            if inner.frames:
                framing.append(inner)
                if tag == "form":
                    forms.append(inner)
    text(len(page))
    close()
    for element in reversed(elements[1:]):
        element.around.words += element.words
    article = any(element.in_article for element in elements)
    for element in elements[1:]:  # those around it come first
        may_wrap = element.tag == "form" or not element.by_tag and not article
        element.frames = element.around.frames or element.frames and not (may_wrap and 2 * element.words >= root.words)
    return [(*block[:3], block[3].frames, block[3].in_article) for block in found]


def described(found: list[tuple[str, int, int, bool, bool]]) -> list[tuple]:
    """The features of each block, in the order of ``FEATURES``."""
    own = [(0, 0.0), *((words, 1.0 if SEPARATORS.fullmatch(text) else linked / words) for text, words, linked, _, _ in found),
           (0, 0.0)]
    prose = [i for i, (_, words, linked, framed, _) in enumerate(found)
             if words >= PROSE_WORDS and 2 * linked < words and not framed]
    first, last = (prose[0], prose[-1]) if prose else (len(found), -1)
    return [(*own[i + 1], *own[i], *own[i + 2], int(first < i < last)) for i in range(len(found))]


def labelled_blocks() -> list[tuple]:
    """Features and label, 1 for main text, of the blocks of ``LABELLED_PAGES``."""
    rows = []
    for page in LABELLED_PAGES.strip().split("\n"):
        parts = [part.split() for part in page.split("|")]
        read = [(int(b.strip("l")), b[0] == "l", part == 1) for part in range(3) for b in parts[part]]
        found = [("text", words, words * is_linked, False, False) for words, is_linked, _ in read]
        rows += [(*features, int(main)) for features, (_, _, main) in zip(described(found), read)]
    return rows


def grow(rows: list[tuple], depth: int = 6) -> tuple | int:
    """A decision tree: (feature, limit, tree up to the limit, tree above it), or a label."""
    labels = [r[-1] for r in rows]
    if depth == 0 or len(set(labels)) == 1:
        return int(2 * sum(labels) >= len(labels))

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(FEATURES)):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            under, over = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            splits.append((impurity(under) + impurity(over), -feature, limit, under, over))
    if not splits:
        return int(2 * sum(labels) >= len(labels))
    _, feature, limit, under, over = min(splits, key=lambda s: s[:3])
    return -feature, limit, grow(under, depth - 1), grow(over, depth - 1)


@cache
def tree() -> tuple | int:
    return grow(labelled_blocks())


def decided(node: tuple | int, features: tuple) -> int:
    """The label that a tree gives a block."""
    while isinstance(node, tuple):
        node = node[2] if features[node[0]] <= node[1] else node[3]
    return node


def main_text(page: str) -> str:
    """The blocks of main text in page order, joined by line breaks; empty if there are none.

    A page that marks its article has its text there, frames left out.  On other pages the
    tree decides about every block outside of frames.
    """
    found = blocks(page)
    marked = any(in_article for *_, in_article in found)
    return "\n".join(text for (text, _, _, framed, in_article), features in zip(found, described(found))
                     if not framed and (in_article if marked else decided(tree(), features)))


def extracted(df: DataFrame, page: str = "html") -> DataFrame:
    """Replace the page by ``text`` and ``n_chars``; a NULL page has no text."""
    def extract(value: str) -> tuple[str, int]:
        text = main_text(value)
        return text, len(text)

    return on_text(df, extract, [("text", pa.string(), "string"), ("n_chars", pa.int64(), "long")], page)
