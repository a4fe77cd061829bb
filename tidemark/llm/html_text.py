"""Main text of web pages by line-block distribution.

Markup is stripped so that each block of a page becomes a line, and elements
that are boilerplate by tag or name are left out. The lengths of the lines are
summed over a sliding window. Main text begins where the sum surges and ends
where it dives, by thresholds from the page's own sums.

Marks and names are further signals. Where a page marks articles, only their
lines count, and an article with main text in it stays whole, links and all.
Elsewhere text in links has no length, and short lines stay if they are headings
or prose that adjoins main text.

Null and empty pages, and pages without text, give an empty text. Each page is
read on its own and whole, in memory that grows with it; equal pages give equal
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr br".split()
)
HIDDEN = frozenset("head script style noscript template svg iframe button select textarea".split())
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements beside the text, whatever they are called; forms wrap whole pages at times.
ASIDE = frozenset("nav header footer aside dialog".split())
# A class, id or role tells boilerplate if it has one of these words and no words but these and the neutral ones.
TELLING = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos promotion banner cookie cookies"
    " consent notice popup modal menu nav navbar navigation breadcrumb breadcrumbs sidebar footer comment comments disqus"
    " share sharing social related newsletter subscribe login".split()
)
NEUTRAL = frozenset(
    "area articles bar block box btn buttons container content items left links list main news page post posts primary right"
    " secondary section side site slot stories top bottom unit widget widgets wrap wrapper".split()
)
# Elements that hold a piece of running text, and those that only group such pieces.
PROSE = HEADINGS | frozenset("p li dd dt td th pre blockquote figcaption caption summary".split())
GROUPS = PROSE | INLINE | frozenset("ul ol dl table thead tbody tfoot tr figure section details hgroup".split())
COMMENTS = frozenset("comment comments disqus".split())
WINDOW = 3


def _telling_words(tag: str, attrs: list) -> set[str]:
    """Words by which an element names itself boilerplate. The ids of headings and sections name their subject."""
    told = set()
    for key, value in attrs:
        if value and (key in ("class", "role") or key == "id" and tag != "section" and tag not in HEADINGS):
            for name in value.lower().split():
                words = {w.rstrip("0123456789") for w in name.replace("_", "-").split("-")} - {""}
                if words <= TELLING | NEUTRAL:
                    told |= words & TELLING
    return told


class _Line(NamedTuple):
    """A line, its length outside links, the outermost article around it (0: none), and where it stands."""

    text: str
    free: int
    inside: int
    tag: str
    container: int


class _Suspect:
    """An element that looks like boilerplate, with the text it holds."""

    def __init__(self, strict: bool) -> None:
        self.strict = strict
        self.has_article = False
        self.size = self.marked_size = 0


class _Lines(HTMLParser):
    """Collects the lines of a page as pieces of text, each with its suspects and whether it is linked."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[list[tuple[str, bool, tuple[_Suspect, ...]]]] = []
        self.places: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.blocks: list[tuple[str, int, int]] = [("body", 0, 0)]
        self.n_blocks = 0
        self.suspects: tuple[_Suspect, ...] = ()
        self.page = _Suspect(False)
        self.hidden = 0
        self.articles = 0
        self.article = 0
        self.links = 0
        self.parts: list[tuple[str, bool, tuple[_Suspect, ...]]] = []

    def end_line(self) -> None:
        if self.parts:
            self.pieces.append(self.parts)
            self.places.append((self.article if self.articles else 0, *self.blocks[-1][:2]))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append((" ", True, self.suspects))
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        told = _telling_words(tag, attrs) if attrs and tag not in ("html", "body", *ARTICLE) else set()
        # An article's own header holds its title.
        beside = tag in ASIDE and not (tag == "header" and self.articles)
        suspect = beside or tag == "form" or bool(told)
        if suspect:
            self.suspects += (_Suspect(beside or bool(told & COMMENTS)),)
        if tag in ARTICLE:
            self.article += not self.articles
            for around in self.suspects:
                around.has_article = True
        self.open.append((tag, tag in HIDDEN, suspect))
        if tag not in INLINE:
            around, container, number = self.blocks[-1]
            self.n_blocks += 1
            self.blocks.append((tag, container if around in GROUPS else number, self.n_blocks))
        self.hidden += tag in HIDDEN
        self.articles += tag in ARTICLE
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID or not any(name == tag for name, *_ in self.open):
            return
        while self.open:
            name, hidden, suspect = self.open.pop()
            self.hidden -= hidden
            self.articles -= name in ARTICLE
            self.links -= name == "a"
            if name not in INLINE:
                self.blocks.pop()
            if suspect:
                self.suspects = self.suspects[:-1]
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append((data, self.links > 0, self.suspects))
            size = len(data.strip())
            for around in (self.page, *self.suspects):
                around.size += size
                around.marked_size += size if self.articles else 0

    def is_boilerplate(self, suspect: _Suspect) -> bool:
        """Whether a suspect goes. One that holds most of the article, or of a page that marks none, stays."""
        if self.page.marked_size:
            most = 2 * suspect.marked_size > self.page.marked_size
        else:
            most = 2 * suspect.size > self.page.size
        return not most or (suspect.strict and not suspect.has_article)

    def lines(self) -> list[_Line]:
        """The lines that hold text when boilerplate is gone."""
        found = []
        for parts, place in zip(self.pieces, self.places):
            kept = [(data, linked) for data, linked, around in parts if not any(map(self.is_boilerplate, around))]
            text = " ".join("".join(data for data, _ in kept).split())
            if text:
                found.append(_Line(text, sum(len(data.strip()) for data, linked in kept if not linked), *place))
        return found


def _flowing(lengths: np.ndarray) -> np.ndarray:
    """Which lines are long enough in surroundings dense enough to be main text.

    ``typical`` is the window sum that half of the page's text reaches. Text
    begins where the sum surges to half of it and ends where it dives below a
    quarter. A line counts there if three like it would make a surge. Single
    huge blocks are clipped, so that they do not lift the thresholds above all else.
    """
    lengths = np.minimum(lengths, 4 * np.quantile(lengths[lengths > 0], 0.75))
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1 :]
    order = np.argsort(-sums, kind="stable")
    typical = sums[order[np.searchsorted(np.cumsum(lengths[order]), lengths.sum() / 2)]]
    flowing, inside = np.zeros(len(sums), dtype=bool), False
    for i, total in enumerate(sums):
        inside = total >= typical / (4 if inside else 2)
        flowing[i] = inside
    return flowing & (lengths > 0) & (lengths * WINDOW >= typical / 2)


def _adjoins(line: _Line, containers: set[int]) -> bool:
    """Whether a short line beside main text belongs to it: a heading, or prose of the same container but no list of links."""
    return line.tag in HEADINGS or (line.tag in PROSE and line.container in containers and (line.free > 0 or line.tag == "p"))


def _main_lines(lines: list[_Line]) -> list[_Line]:
    """Lines of main text with the short ones that belong to it."""
    marked = any(line.inside for line in lines)
    lengths = [len(line.text) * (line.inside > 0) if marked else line.free for line in lines]
    core = np.flatnonzero(_flowing(np.array(lengths))) if any(lengths) else []
    if marked or not len(core):
        articles = {lines[i].inside for i in core}
        return [line for line in lines if line.inside in articles]
    containers = {lines[i].container for i in core}
    places = {(lines[i].container, lines[i].tag) for i in core}
    first, last = int(core[0]), int(core[-1])
    start, end = first, last
    while start > 0 and _adjoins(lines[start - 1], containers):
        start -= 1
    while end + 1 < len(lines) and _adjoins(lines[end + 1], containers):
        end += 1
    # A heading with nothing below it belongs to what was left out.
    while end > last and lines[end].tag in HEADINGS:
        end -= 1
    full = set(core.tolist())

    def between(i: int) -> bool:
        line = lines[i]
        near = i - 1 in full or i + 1 in full
        return (
            line.tag in HEADINGS
            or (line.tag in PROSE and (line.container in containers or (near and line.free > 0)))
            or (line.free > 0 and (line.container, line.tag) in places)
        )

    return [lines[i] for i in range(start, end + 1) if i in full or not first < i < last or between(i)]


def main_text(html: str | None) -> str:
    """Main text of one page, one line per block; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    return "\n".join(line.text for line in _main_lines(page.lines()))


def extract_main_text(html: Column) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(h) for h in pages], dtype=object)

    return of_batches(html.cast("string"))
