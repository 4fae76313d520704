"""The main text of web pages, found by comparing each page with its neighbour.

Pages of a host whose URLs are close share their menus, notices and adverts, but
not their articles.  Each page is paired with the page of its host that has the
nearest URL path and another article; the text lines of both are aligned by a
longest common subsequence, and shared lines are deleted.

The markup has the last word where it is clear.  Lines that a page itself marks
as its article stay, as articles too quote the same passages, and then nothing
else does.  Lines marked as menus, forms, adverts or comments go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialcart.llm.urls import host_of, path_of

# Elements that do not end the line they stand in.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and names (in ``class``, ``id`` or ``role``) of what is not the article.
ASIDE = frozenset("aside footer form menu nav".split())
HIDDEN = frozenset("button head iframe noscript object script select style svg template textarea title".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer menu nav navbar navigation newsletter notice pagination popup promo related share sharing "
                        "sidebar social sponsor sponsored subscribe widget".split())
ARTICLE = {"main": 1, "article": 2}


@dataclass
class Page:
    """The text lines of a page with their marks: above 0 for a part of the article, -1 for what is beside it, else 0."""
    host: str
    path: str
    lines: list[str]
    marks: list[int]
    # The nearest page before this one that has another article.
    before: Page | None = None
    known: frozenset[str] = field(init=False)
    longest: str = field(init=False)

    def __post_init__(self) -> None:
        self.known = frozenset(self.lines)
        self.longest = max(self.lines, key=len, default="")


class _Lines(HTMLParser):
    """Collects the lines of a page; end tags that are missing are made up for by those of outer elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.marks: list[int] = []
        self.open: list[tuple[str, int | None]] = []
        self.text: list[str] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        mark = self.open[-1][1] if self.open else 0
        if line and mark is not None:
            self.lines.append(line)
            self.marks.append(mark)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        mark = self.open[-1][1] if self.open else 0
        if mark is not None and mark >= 0:
            names = {part for key, value in attrs if key in ("class", "id", "role") for part in re.split(r"[\s_-]+", (value or "").lower())}
            if tag in HIDDEN:
                mark = None
            elif tag in ASIDE or names & ASIDE_NAMES and tag not in ("html", "body") or tag == "header" and mark == 0:
                mark = -1
            elif tag in ARTICLE:
                mark = ARTICLE[tag]
        elif mark is not None and tag in HIDDEN:
            mark = None
        if tag in INLINE and mark != (self.open[-1][1] if self.open else 0):
            self.end_line()
        self.open.append((tag, mark))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if any(name not in INLINE for name, _ in self.open[at:]) or self.open[at][1] != (self.open[at - 1][1] if at else 0):
                    self.end_line()
                del self.open[at:]
                return
        if tag not in INLINE:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][1] is not None:
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """The text lines of a page in order, with their marks; white space within a line is one blank.  A null page has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines, parser.marks


def shared_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence.

    A row of the usual table is one number whose zero bits mark the columns in which
    the length grows.  Lines that only one side has cannot be in it and are left out.
    """
    common = set(ours) & set(theirs)
    mine, other = [i for i, x in enumerate(ours) if x in common], [x for x in theirs if x in common]
    where: dict[str, int] = {}
    for j, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for i in mine:
        row, hits = rows[-1], rows[-1] & where[ours[i]]
        rows.append((row + hits | row - hits) & full)

    def length(i: int, j: int) -> int:
        return j - (rows[i] & (1 << j) - 1).bit_count()

    found, i, j = set(), len(mine), len(other)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif length(i - 1, j) == length(i, j):
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(mine[i])
    return found


def main_text(page: Page, other: Page | None) -> str:
    """The lines of ``page`` that ``other`` does not share, unless the markup says otherwise."""
    shared = shared_lines(page.lines, other.lines) if other else set()
    article = max(page.marks, default=0)
    if article > 0:
        kept = (line for line, mark in zip(page.lines, page.marks) if mark == article)
    else:
        kept = (line for i, (line, mark) in enumerate(zip(page.lines, page.marks)) if i not in shared and mark == 0)
    return " ".join(kept)


def _other_article(page: Page, near: Page | None, beyond: Page | None) -> Page | None:
    """``near``, or ``beyond`` if ``near`` holds the longest line of ``page`` and so the same article; only on the same host."""
    for other in (near, beyond):
        if other is not None and page.host and other.host == page.host and page.longest not in other.known:
            return other
    return None


def extract_sorted(pages: list[Page], last: Page | None) -> tuple[list[str], Page | None]:
    """Main texts of ``pages``, which are sorted by host and path; ``last`` is the page before them.

    Returns the page to hand on as well, which keeps at most one earlier page.
    """
    after: list[Page | None] = [None] * (len(pages) + 1)
    for i in range(len(pages) - 2, -1, -1):
        after[i] = _other_article(pages[i], pages[i + 1], after[i + 1])
    texts = []
    for page, behind in zip(pages, after):
        page.before = _other_article(page, last, last.before if last else None)
        if page.before is not None:
            page.before.before = None
        choices = [p for p in (page.before, behind) if p is not None]
        texts.append(main_text(page, max(choices, key=lambda p: len(commonprefix([p.path, page.path])), default=None)))
        last = page
    return texts, last


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each page, instead of ``html``; a column ``text`` is replaced.

    Pages are sorted by host and path over all tasks, so a large host is spread over
    many.  At the edge of a task, a page is compared with its neighbour on the other
    side.  Pages without a URL or without a neighbour are judged by their
    markup alone.  Null and empty pages have an empty text; an empty table gives an
    empty one.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    schema = pages.select(*kept).withColumn("text", F.lit("")).schema
    keyed = pages.select(F.struct(*kept).alias("_row"), host_of(F.col("url")).alias("_host"), path_of(F.col("url")).alias("_path"),
                         F.xxhash64("html").alias("_tie"), F.col("html").alias("_html"))
    order = ["_host", "_path", "_tie"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            read = [Page(host, path, *page_lines(html)) for host, path, html in zip(
                *(batch.column(c).to_pylist() for c in ("_host", "_path", "_html")))]
            texts, last = extract_sorted(read, last)
            yield pa.RecordBatch.from_arrays([*batch.column("_row").flatten(), pa.array(texts, pa.string())], names=[*kept, "text"])

    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)
