"""Main text of web pages by differencing them against their nearest neighbour.

Pages of one host share menus, notices and footers but not articles. Pages are ordered by host and
URL path, each is aligned with the nearest page before it whose text differs in substance (or, without
one, with the nearest such page after it), and the lines of their longest common subsequence are
deleted. A page that has no such neighbour, or would lose every line, keeps its lines.

Differencing alone would also delete an article that a mirror page repeats, and keep a footer that
only one page has. So where a page marks its article (``<article>`` or ``<main>``), the lines
outside it go and shared lines inside it stay.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never article text.
HIDDEN = frozenset("aside button dialog footer form head iframe nav noscript object script select style svg template textarea".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role that mark such content too.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "footer menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget".split()
)
#: Elements that hold the page or its article, whatever their class says.
WHOLE = frozenset("html body main article".split())
#: Lines from this length on count as prose when two pages are compared.
PROSE = 80
SPACE = " \t\n\r\f\v "


class _Lines(HTMLParser):
    """Collects ``(line, in_article)`` for the visible lines of a page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self._open: list[tuple[str, bool, bool]] = []
        self._text: list[str] = []

    def _break(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append((line, bool(self._open) and self._open[-1][2]))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._break()
            if tag != "div" and any(name == "p" for name, _, _ in self._open[-3:]):
                self._close("p")
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        words = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        marked = tag not in WHOLE and not MARKS.isdisjoint(words.replace("-", " ").replace("_", " ").split())
        _, hidden, article = self._open[-1] if self._open else ("", False, False)
        own_header = tag == "header" and not article
        self._open.append((tag, hidden or tag in HIDDEN or own_header or marked, article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._break()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][1]):
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._break()


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """Visible lines of a page, with white space made single, and whether each is in its article."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return parser.lines


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``. The n-th copy of a
    repeated line can only match the n-th copy there, which keeps the work near linear."""

    def numbered(items: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        return [(line, seen.update((line,)) or seen[line]) for line in items]

    places = {line: i for i, line in enumerate(numbered(other))}
    ends, tails, links = [], [], {}
    for i, line in enumerate(numbered(lines)):
        place = places.get(line)
        if place is None:
            continue
        at = bisect_left(ends, place)
        links[i] = tails[at - 1] if at else None
        ends[at : at + 1], tails[at : at + 1] = [place], [i]
    found, at = set(), tails[-1] if tails else None
    while at is not None:
        found.add(at)
        at = links[at]
    return found


def is_copy(lines: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> bool:
    """Whether most of a page's prose, or all of a page without prose, stands in the other page too."""
    own = [line for line, _ in lines]
    shared = shared_lines(own, [line for line, _ in other])
    prose = sum(len(line) for line in own if len(line) >= PROSE)
    if not prose:
        return len(shared) == len(own)
    return 2 * sum(len(own[i]) for i in shared if len(own[i]) >= PROSE) > prose


def main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The page's lines that stay, joined by line breaks."""
    if any(inside for _, inside in lines):
        return "\n".join(line for line, inside in lines if inside)
    shared = shared_lines([line for line, _ in lines], [line for line, _ in neighbour or ()])
    return "\n".join(line for i, (line, _) in enumerate(lines) if i not in shared or len(shared) == len(lines))


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs over pages sorted by host and path, holding back the first pages of a host, copies of one
    another, until one that differs from them is known."""
    before = differing = host_before = None
    waiting: list[tuple] = []

    def result(number: int, url: str, lines: list, neighbour: list | None) -> dict:
        text = main_text(lines, neighbour)
        return {"page_id": number, "url": url, "text": text, "n_chars": len(text)}

    for frame in frames:
        out = []
        for number, url, host, html in zip(frame["page_id"], frame["url"], frame["host"], frame["html"], strict=True):
            lines = page_lines(html)
            if host != host_before:
                out += [result(*page, None) for page in waiting]
                before, differing, host_before, waiting = None, None, host, []
            if not lines:
                out.append(result(number, url, lines, None))
                continue
            if lines == before:
                lines = before
            elif before is not None and not is_copy(lines, before):
                out += [result(*page, lines) for page in waiting]
                differing, waiting = before, []
            before = lines
            if differing is None:
                waiting.append((number, url, lines))
            else:
                out.append(result(number, url, lines, differing))
        yield pd.DataFrame(out, columns=["page_id", "url", "text", "n_chars"])
    if waiting:
        yield pd.DataFrame([result(*page, None) for page in waiting])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    Character references are decoded, white space within a block becomes one space, blocks are joined
    by one line break in page order. Null and empty pages give an empty text. A missing URL counts as
    a host of its own. Repeated rows come back as often as they came.

    A host may hold any share of the pages: hosts are cut into runs of neighbouring paths, and a page
    at a cut takes its partner from its own run.
    """
    bare = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    keyed = pages.select(
        F.col("page_id").cast("long"), "url", "html",
        F.lower(F.substring_index(bare, "/", 1)).alias("host"), F.regexp_replace(bare, "^[^/]*", "").alias("path"),
    )
    spread = keyed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return spread.select("page_id", "url", "host", "html").mapInPandas(_extract, "page_id long, url string, text string, n_chars long")
