"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by
the share of link text. The element whose children's densities sum highest
holds the article; the least density on its path up to the body separates
text from furniture beside that path.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tr ul".split()
)
# blocks that hold other blocks; an article is one of them, never a paragraph
CONTAINERS = frozenset("#page html body main article section div center form fieldset details".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header".split())
# never part of an article's text
DROPPED = frozenset("head script style noscript template iframe object svg canvas nav footer aside button select textarea input dialog menu".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# start tags that end an open element, and what keeps that element open
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr"))}


class _Page(HTMLParser):
    """The page's elements in order of their start, and its text with the
    element that holds each part (None where a block begins or ends)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.open = ["#page"], [-1], [False], [0]
        self.doubtful = [False]  # furniture by name, unless the text is in it
        self.parts: list[tuple[int, str | None]] = []
        self.depths: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag

    def _deepest(self, names: Iterable[str]) -> int:
        return max((d[-1] for n in names if (d := self.depths.get(n))), default=0)

    def _close(self, names: tuple[str, ...], barriers: frozenset[str] | tuple[str, ...] = ()) -> None:
        """End the innermost open element of ``names``, and all inside it, unless
        a barrier lies between."""
        depth = self._deepest(names)
        if depth > self._deepest(barriers):
            for i in self.open[depth:]:
                self.depths[self.tags[i]].pop()
            del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close(("p",), ("table", "td", "button"))
            self.parts.append((self.open[-1], None))
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag == "br" or tag == "td" or tag == "th":
            self.parts.append((self.open[-1], " "))
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or self._furniture(tag, attrs))
        self.doubtful.append(tag == "form" or (tag not in ("html", "body", "main", "article") and self._named(attrs)))
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def _furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        if tag == "header" and not self._deepest(("article", "main")):
            return True
        for name, value in attrs:
            if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in DROPPED_ROLES):
                return True
        return False

    @staticmethod
    def _named(attrs: list[tuple[str, str | None]]) -> bool:
        return any(name in ("class", "id") and value and not DROPPED_NAMES.isdisjoint(re.split(r"[^a-z]+", value.lower())) for name, value in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.parts.append((self.open[-1], None))
        self._close((tag,), () if tag in BLOCKS or tag in ("html", "table") else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.parts.append((self.open[-1], data))


def _drop_doubtful(page: _Page) -> None:
    """Drop what is furniture by name, but not what holds most of the page's
    unlinked text or wraps its article. Text in an article tag counts more,
    so that long comments beside an article do not pass for it."""
    n = len(page.tags)
    linked, tagged = [False] * n, [False] * n
    for i in range(1, n):
        linked[i] = linked[page.parents[i]] or page.tags[i] == "a"
        tagged[i] = tagged[page.parents[i]] or page.tags[i] in ("article", "main")
    weight, article = [0] * n, [0] * n
    for node, text in page.parts:
        if text and not linked[node]:
            chars = len("".join(text.split()))
            weight[node] += 4 * chars if tagged[node] else chars
            article[node] += chars if tagged[node] else 0
    for i in range(n - 1, 0, -1):
        weight[page.parents[i]] += weight[i]
        article[page.parents[i]] += article[i]
    for i in range(1, n):
        most = weight[i] and 2 * weight[i] >= weight[0]
        wraps = article[i] and not tagged[i] and 2 * article[i] >= article[0]
        page.dropped[i] = page.dropped[i] or page.dropped[page.parents[i]] or (page.doubtful[i] and not most and not wraps)


def _densities(page: _Page) -> tuple[list[float], list[float]]:
    """Composite density of every element, and the sum over its children."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.parts:
        if text:
            chars[node] += len(text) - text.count(" ")
    for i in range(n - 1, 0, -1):
        if page.dropped[i]:
            continue
        up = page.parents[i]
        if page.tags[i] == "a":
            link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
        chars[up] += chars[i]
        tags[up] += tags[i] + 1
        link_chars[up] += link_chars[i]
        link_tags[up] += link_tags[i]
    density, total = [0.0] * n, [0.0] * n
    linked = link_chars[0] / max(chars[0], 1)
    for i in range(n - 1, -1, -1):
        if chars[i] and not page.dropped[i]:
            c, t, lc, lt = chars[i], max(tags[i], 1), link_chars[i], max(link_tags[i], 1)
            base = math.log(c / max(c - lc, 1) * lc + linked * c + math.e)
            density[i] = c / t * max(math.log(max(c * t / (max(lc, 1) * lt), 1)) / max(math.log(base), 1), 0)
            if i:
                total[page.parents[i]] += density[i]
    return density, total


def _unlinked(page: _Page) -> list[bool]:
    """Which elements hold text, and none of it in a link."""
    n = len(page.tags)
    text, link = [False] * n, [tag == "a" for tag in page.tags]
    for node, part in page.parts:
        text[node] = text[node] or bool(part and part.strip())
    for i in range(n - 1, 0, -1):
        if not page.dropped[i]:
            text[page.parents[i]] |= text[i]
            link[page.parents[i]] |= link[i]
    return [t and not k for t, k in zip(text, link)]


def _chosen(page: _Page) -> set[int]:
    """The elements whose text is the article: the container of the greatest
    density sum, and blocks beside it. These pass the threshold, or they hold
    no link and lie in the tagged article, if there is one, like its title."""
    density, total = _densities(page)
    best = max((i for i, tag in enumerate(page.tags) if tag in CONTAINERS), key=total.__getitem__)
    path = [best]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    tagged = max((k for k, i in enumerate(path) if page.tags[i] in ("article", "main")), default=-1)
    if tagged < 0 and not {"article", "main"}.intersection(page.tags):
        tagged = len(path)
    above, own, plain = set(path[1:]), set(path[1 : tagged + 1]), _unlinked(page)
    chosen = {best}
    for i, parent in enumerate(page.parents):
        if parent in above and i not in above and i != best and page.tags[i] in BLOCKS:
            if density[i] >= threshold or (parent in own and (plain[i] or page.tags[i] in HEADINGS)):
                chosen.add(i)
    return chosen


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, white space inside a
    block made one space, blocks joined by an empty line."""
    page = _Page()
    page.feed(html)
    page.close()
    _drop_doubtful(page)
    chosen = _chosen(page)
    inside = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):
        inside[i] = not page.dropped[i] and (i in chosen or (parent >= 0 and inside[parent]))
    blocks: list[list[str]] = [[]]
    for node, text in page.parts:
        if text is None:
            blocks.append([])
        elif inside[node]:
            blocks[-1].append(text)
    return "\n\n".join(x for b in blocks if (x := " ".join("".join(b).split())))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` as struct ``row``, with the ``text`` of their article.

    The whole page is read, however broken its markup. A null or empty page
    and one without an article have an empty text. Columns of any name pass
    through in ``row``; only ``html_col`` is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    others = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    rows = pages.select(F.struct(*others).alias("row") if others else F.struct(F.lit(None).alias("none")).alias("row"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
