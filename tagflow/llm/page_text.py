"""Main text of web pages, by comparing each page with its neighbours on the site.

Pages of one host are ordered by URL path. Each is paired with the adjacent page
whose path shares the longer beginning, the two pages' lines are aligned by their
longest common subsequence, and the lines they share go: what a site repeats from
page to page is its template. Two things that text alone cannot tell come from
the markup. Lines within an article are its own even if the neighbour quotes
them, and lines in elements that never hold the article (menus, notices,
adverts, forms, comments) go even if they differ on every page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not text to read.
_RAW = "script|style|noscript|template|svg|iframe|object|canvas|textarea|title"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
#: Elements that stay within a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_ARTICLE = {"article", "main"}
_ASIDE = set("nav footer aside form dialog menu button select fieldset".split())
#: Names that sites give to elements outside the article.
_ASIDE_NAME = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?(?:[^"'>]*[\s_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice"""
    r"""|alert|sidebar|side-bar|comments?|replies|menu|nav\w*|breadcrumbs?|footer|share|sharing|social|newsletter"""
    r"""|subscribe|related|popup|modal|search|login|complementary|contentinfo)(?:[\s_"'>-]|$)""",
    re.I,
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
OPEN, ARTICLE, ASIDE = 0, 1, 2


class Page(NamedTuple):
    page_id: object
    url: str | None
    host: str
    path: str


def page_lines(source: str | None) -> tuple[tuple[str, int], ...]:
    """The page's lines of text in order, each with where it stands: in an
    article, aside from it, or in the open. White space is one space, character
    references are decoded and empty lines left out."""
    lines: list[tuple[str, int]] = []
    text: list[str] = []
    stack: list[tuple[str, int]] = []
    source = source or ""

    def close() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, stack[-1][1] if stack else OPEN))
        text.clear()

    at = 0
    for m in _MARKUP.finditer(source):
        text.append(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE and not (tag not in _VOID and _ASIDE_NAME.search(m["rest"])) and not any(t == tag for t, _ in stack):
            if tag == "br":
                text.append(" ")
            continue
        close()
        if m["end"]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID and not m["rest"].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == tag:
                stack.pop()  # the end tag may be left out
            now = stack[-1][1] if stack else OPEN
            if now != ASIDE:
                if tag in _ASIDE or tag == "header" and now == OPEN or _ASIDE_NAME.search(m["rest"]) and tag not in ("html", "body"):
                    now = ASIDE
                elif tag in _ARTICLE:
                    now = ARTICLE
            stack.append((tag, now))
    text.append(source[at:])
    close()
    return tuple(lines)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Indices in ``a`` of a longest common subsequence of the two lists.

    A row of the usual table is one integer with a bit for each line of ``a``.
    """
    where: dict[str, int] = {}
    for i, line in enumerate(a):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows, row = [], full
    for line in b:
        hit = row & where.get(line, 0)
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    found, i, j = set(), len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def main_text(lines: tuple[tuple[str, int], ...], neighbour: tuple[tuple[str, int], ...] | None) -> str:
    """The page's lines without those shared with ``neighbour`` outside articles and those aside."""
    shared = shared_lines([x for x, _ in lines], [x for x, _ in neighbour]) if neighbour else set()
    own = (line for i, line in enumerate(lines) if i not in shared or line[1] == ARTICLE)
    return "\n".join(text for text, place in own if place != ASIDE)


def _texts(rows: Iterator[tuple[Page, str | None]]) -> Iterator[tuple[Page, str]]:
    """Each page with its main text, from pages ordered by host and path.

    Pages in a row with the same lines form a run; a run's neighbours are the
    runs beside it, as a copy of a page says nothing about its template.
    """
    before = run = None  # (pages, lines)

    def finish(after) -> Iterator[tuple[Page, str]]:
        first, last = run[0][0], run[0][-1]
        near = [
            (len(commonprefix([own.path, other.path])), lines)
            for own, other, lines in ((first, before and before[0][-1], before and before[1]), (last, after and after[0][0], after and after[1]))
            if other and other.host == own.host
        ]
        text = main_text(run[1], max(near, key=lambda x: x[0])[1] if near else None)
        return ((page, text) for page in run[0])

    for page, source in rows:
        lines = page_lines(source)
        if run and run[1] == lines and run[0][0].host == page.host:
            run[0].append(page)
            continue
        new = ([page], lines)
        if run:
            yield from finish(new)
        before, run = run, new
    if run:
        yield from finish(None)


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page, blocks joined by line breaks.

    A null or empty page has an empty text. Pages are dealt over tasks in ranges
    of host, path and page_id, so a host of any size is spread; a page at the
    edge of a range is compared with its neighbour inside it.
    """
    url = F.coalesce("url", F.lit(""))
    ordered = (
        pages.select(
            "page_id", "url", "html",
            F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)).alias("host"),
            F.regexp_extract(url, r"^(?:\w+://[^/?#]*)?([^?#]*)", 1).alias("path"),
        )
        .repartitionByRange("host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            (Page(*row[:4]), row[4])
            for batch in batches
            for row in zip(*(batch[c].tolist() for c in ("page_id", "url", "host", "path", "html")))
        )
        out: list[tuple[object, str | None, str]] = []
        size = 0
        for page, text in _texts(rows):
            out.append((page.page_id, page.url, text))
            size += len(text)
            if size > 4_000_000 or len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["page_id", "url", "text"])
                out, size = [], 0
        yield pd.DataFrame(out, columns=["page_id", "url", "text"])

    return ordered.mapInPandas(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
