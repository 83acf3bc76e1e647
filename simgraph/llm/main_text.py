"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes a line.  Lines inside elements
that are never part of an article (menus, adverts, forms, comments and the like) count
as empty, and text inside links counts for nothing.  Summing the lengths over a sliding
window of lines gives a curve: the main text begins where it surges and ends where it
dives.  All text between the two is kept, short lines and links included.  Several such
stretches belong together if they have paragraphs in the same element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from simgraph.llm.words import slices

WINDOW = 5
"""Lines whose lengths are summed; a gap of fewer empty lines does not end the main text."""
SURGE = 60
"""Characters outside links in a window that begin the main text of a page without an article element."""

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = set("head script style noscript template svg math iframe object canvas audio video map title".split())
BESIDE = set("nav footer aside form button select textarea dialog menu fieldset".split())
NESTED = set("p h1 h2 h3 h4 h5 h6 hgroup section blockquote pre ul ol li dl dt dd figure figcaption details summary".split())
TEXTS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
ARTICLES = {"article": 1, "main": 2}
CLOSED_BY_NEXT = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|pager|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
"""Words in a class or id that mark an element beside the main text, unless it wraps that text."""
TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
"""Those of elements that are often longer than the main text."""
STATES = re.compile(r"(?:^|(?<=[\s_-]))(?:no|has|with|without)[_-]\S*|[^\s_-]+[_-](?:open|closed)(?![^\s_-])", re.IGNORECASE)
"""Parts of a class or id that tell what else is on the page, such as ``no-sidebar`` or ``comments-open``."""

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?:!|\?)[^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.DOTALL)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")


@dataclass
class Line:
    """One block of text: its pieces, the characters outside links, and whether it may be main text."""

    text: str
    plain: int
    beside: bool
    article: int
    """1 inside an article element, 2 inside the main element."""
    label: int
    parents: tuple[int, int]
    """The element that the text stands in and the one around it; paragraphs, lists and sections count as text."""


@dataclass
class Label:
    """An element marked by its class or id; the first one of a page stands for the page itself."""

    within: int = 0
    in_article: bool = False
    talk: bool = False
    plain: int = 0
    article: int = 0
    own_article: int = 0
    beside: bool = False
    has_article: bool = False


def _beside(tag: str, attributes: str, in_article: int) -> tuple[bool, str]:
    """Whether an element stands beside the main text, and the class and id if they mark it as such."""
    if tag in BESIDE or tag == "header" and not in_article:
        return True, ""
    if not attributes.strip() or tag in ("html", "body", "article", "main"):
        return False, ""
    values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    names = STATES.sub(" ", f"{values.get('class', '')} {values.get('id', '')}")
    beside = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or values.get("role", "").lower() in ROLES
        or bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")))
    )
    # A paragraph or heading is marked by a whole name only: 'ad', but not 'share-price'.
    marked = any(LABELS.fullmatch(n) for n in names.split()) if tag in TEXTS else LABELS.search(names)
    return beside, names if marked else ""


def lines_of(html: str) -> list[Line]:
    """Strip markup; every block element starts and ends a line.

    Elements marked by their class or id stand beside the main text, except those that
    wrap it: that hold most of the page's text, or an article where there is none outside.
    """
    labels = [Label()]
    lines = list(_blocks(html, labels))
    for line in lines:
        if not line.beside:
            labels[line.label].plain += line.plain
            labels[line.label].own_article += line.plain * (line.article > 0)
    for label in reversed(labels):
        label.article += label.own_article
        if label is not labels[0]:
            labels[label.within].plain += label.plain
            labels[label.within].article += label.article
    whole = labels[0].plain
    labels[0].has_article = labels[0].own_article > 0
    for label in labels[1:]:
        outer = labels[label.within]
        most = label.plain == whole or not label.talk and 2 * label.plain > whole
        label.beside = outer.beside or not (most or label.article and not label.in_article and not outer.has_article)
        label.has_article = outer.has_article or label.own_article > 0
    for line in lines:
        line.beside = line.beside or labels[line.label].beside
    return lines


def _blocks(html: str, labels: list[Label]) -> Iterator[Line]:
    """The lines of a page; marked elements are added to ``labels``."""
    pieces: list[str] = []
    plain = place = 0
    # Tag, beside and label, link, article, parents.
    open_tags: list[tuple[str, tuple[bool, int], bool, int, tuple[int, int]]] = [("", (False, 0), False, 0, (0, 0))]
    elements = 0

    def flush() -> Line | None:
        nonlocal plain
        text = " ".join(unescape("".join(pieces)).split())
        line = Line(text, plain, open_tags[-1][1][0], open_tags[-1][3], open_tags[-1][1][1], open_tags[-1][4]) if text else None
        pieces.clear()
        plain = 0
        return line

    def add(text: str) -> None:
        nonlocal plain
        pieces.append(text)
        plain += 0 if open_tags[-1][2] else len(text.strip())

    while m := TOKEN.search(html, place):
        add(html[place : m.start()])
        place = m.end()
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if not closing and tag in DROPPED:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, place)
            place = end.end() if end else len(html)
            continue
        if tag not in INLINE and (line := flush()):
            yield line
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            changes = depth and open_tags[depth - 1][1] != open_tags[-1][1]
            if changes and (line := flush()):
                yield line
            if depth:
                del open_tags[depth:]
        elif tag not in VOID and not m[3].endswith("/"):
            if open_tags[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
                open_tags.pop()
            _, (beside, label), link, article, parents = open_tags[-1]
            inner, names = (True, "") if beside else _beside(tag, m[3], article)
            if (names or inner != beside) and (line := flush()):
                yield line
            if names:
                labels.append(Label(label, article > 0, bool(TALK.search(names))))
                label = len(labels) - 1
            if tag not in INLINE:
                elements += 1
                parents = (parents[0] if tag in NESTED else elements, parents[0])
            open_tags.append((tag, (inner, label), link or tag == "a", max(article, ARTICLES.get(tag, 0)), parents))
    add(html[place:])
    if line := flush():
        yield line


def main_text(html: str | None) -> str:
    """The text between the surge and the dive of the page's line blocks, joined by spaces."""
    lines = [line for line in lines_of(html or "") if not line.beside]
    # With text in the main element, articles outside it are teasers of other pages.
    marked = max((line.article for line in lines if line.plain), default=0)
    size = np.array([0 if line.article < marked else line.plain for line in lines], dtype=np.int64)
    if not size.any():
        return ""
    total = np.convolve(size, np.ones(WINDOW, dtype=np.int64))  # total[i]: lines i - WINDOW + 1 to i
    # Inside an article element any text counts; elsewhere a surge takes more than a few short lines.
    surges = total >= (1 if marked else min(SURGE, total.max()))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], surges.astype(np.int8), [0]])))
    runs = [(max(0, first - WINDOW + 1), min(dive, len(lines))) for first, dive in edges.reshape(-1, 2).tolist()]
    if marked:
        return " ".join(line.text for line in lines[runs[0][0] : runs[-1][1]] if line.article >= marked)
    # An element with a single line is a paragraph of the one around it.
    held = Counter(p for line in lines for p in set(line.parents))
    parents = [{line.parents[held[line.parents[0]] == 1] for line, n in zip(lines[a:b], size[a:b], strict=True) if n} for a, b in runs]
    largest = max(range(len(runs)), key=lambda i: size[slice(*runs[i])].sum())
    joined = [run for run, p in zip(runs, parents, strict=True) if p & parents[largest]]
    # All that stands in the same element as a paragraph of the stretch belongs to it, however short.
    inside = {line.parents[0] for a, b in joined for line, n in zip(lines[a:b], size[a:b], strict=True) if n and held[line.parents[0]] > 1}
    texts = [i for i, line in enumerate(lines) if size[i] and (joined[0][0] <= i < joined[-1][1] or line.parents[0] in inside)]
    return " ".join(line.text for line in lines[texts[0] : texts[-1] + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``id`` and the main ``text`` of every row with ``html``; pages without any, null and empty ones have empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(map(main_text, part["html"].to_pylist()), pa.string())], ["id", "text"])

    return pages.select("id", "html").mapInArrow(run, f"id {pages.schema['id'].dataType.simpleString()}, text string")
