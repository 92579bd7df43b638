"""Main text of web pages by wrapper induction.

Parts that their markup names as menus, notices, comments and the like are left out.
What remains is aligned, as a tree of blocks, with other pages of the same host.  Text
that most of them hold at the same place belongs to the host's template; the places
whose text varies hold the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.session import work_dir
from crashlake.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header"
    " hgroup html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold main text.
LEFT_OUT = set(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object script select"
    " style svg template textarea title video".split()
)
# A class, id or role that consists of these words names such an element.
NAMES_LEFT_OUT = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter"
    " notice overlay pagination popup promo related replies respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them.  Others, as in no-sidebar or comments-open, say something else.
PLACES = set(
    "area article bar block blog bottom box container entry global group inner item items left links list main outer"
    " page panel post primary right secondary section site slot top unit user wrap wrapper".split()
)
# An element ends when one of the second kind starts inside it.
ENDED_BY = {
    "p": BLOCKS | {"aside", "footer", "form", "menu", "nav"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
# Elements nested deeper are taken as part of the one at this depth.
MAX_DEPTH = 150
# More pairs of children than this are scored many at once, which gives the same alignment and is faster for long lists.
MAX_PAIRS = 40_000
REFERENCES = 4
# A page that shares so much of its text with another is a copy of it, which says nothing about the template.
COPY_SHARE = 0.8


class Block:
    """An element with its blocks and pieces of text, in page order."""

    def __init__(self, tag: str):
        self.tag, self.parts = tag, []
        self.named = False  # as one that holds no main text

    def holds(self, tag: str) -> bool:
        """Whether the block has such an element somewhere inside."""
        return any(not isinstance(p, str) and (p.tag == tag or p.holds(tag)) for p in self.parts)

    def finish(self) -> None:
        """Join and trim the text between blocks; a signature tells equal blocks."""
        parts, text = [], []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                text.append(part)
                continue
            if words := "".join(text).split():
                parts.append(" ".join(words))
            text = []
            # A wrapper of the main text is kept whatever its name.
            if part is not None and part.parts and (not part.named or part.holds("main")):
                parts.append(part)
        self.parts = parts
        self.signature = hash((self.tag, *(p if isinstance(p, str) else p.signature for p in parts)))

    def texts(self) -> list[str]:
        return [t for p in self.parts for t in ([p] if isinstance(p, str) else p.texts())]


def is_named(attrs: list[tuple[str, str | None]], names: set[str]) -> bool:
    """Whether one of an element's classes, its id or its role is made of ``names``, with their place at most."""
    for key, value in attrs:
        for name in value.lower().split() if value and key in ("class", "id", "role") else ():
            words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
            if words & names and words <= names | PLACES:
                return True
    return False


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Block("root")
        # Open elements: tag, block that takes their text, whether they are left out.
        self.open: list[tuple[str, Block, bool]] = [("root", self.root, False)]
        self.articles: list[Block] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        for at in range(len(self.open) - 1, 0, -1):
            above = self.open[at][0]
            if tag in ENDED_BY.get(above, ()):
                self._close(at)
                break
            if above in BLOCKS or above in LEFT_OUT:
                break
        _, block, out = self.open[-1]
        if not out:
            in_article = any(t in ("article", "main") for t, _, _ in self.open)
            page_header = not in_article and (tag == "header" or is_named(attrs, {"header"}))
            whole_page = tag in ("html", "body", "main", "article")
            named = not whole_page and (page_header or is_named(attrs, NAMES_LEFT_OUT))
            in_block = tag in BLOCKS and len(self.open) < MAX_DEPTH
            out = tag in LEFT_OUT or named and not in_block
        if not out and tag in BLOCKS and len(self.open) < MAX_DEPTH:
            inner = Block(tag)
            inner.named = named
            block.parts.append(inner)
            if tag in ("article", "main") and not any(b.named for _, b, _ in self.open) and not any(t == tag for t, _, _ in self.open):
                self.articles.append(inner)
            block = inner
        self.open.append((tag, block, out))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _close(self, at: int) -> None:
        for _, block, out in reversed(self.open[at:]):
            if not out and block is not self.open[at - 1][1] and not hasattr(block, "signature"):
                block.finish()
        del self.open[at:]

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                return self._close(at)

    def handle_data(self, data):
        _, block, out = self.open[-1]
        if not out:
            block.parts.append(data)


def read_page(html: str) -> Block:
    """The tree of a page's blocks that may hold main text: its articles, or the whole page if it has none."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._close(1)
    reader.root.finish()
    if any(a.parts for a in reader.articles):
        outer = [a for a in reader.articles if not any(a in b.parts for b in reader.articles)]
        reader.root.parts = [a for a in outer if a.parts]
    return reader.root


def _same(a, b) -> bool:
    return a == b if isinstance(a, str) or isinstance(b, str) else a.signature == b.signature


def align(page: Block, other: Block, path: tuple = ()) -> tuple[int, list[tuple]]:
    """Simple tree matching: the most pairs of nodes that two trees can have in common, order kept.

    Returns their number, equal texts counted twice, and the paths in ``page`` of the
    texts that are equal in both.
    """
    a, b = page.parts, other.parts
    if len(a) * len(b) > MAX_PAIRS:
        return _align_long(page, other, path)
    pairs = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            if isinstance(x, str) and isinstance(y, str):
                pairs[i, j] = (2, [(*path, i)]) if x == y else (1, [])
            elif not isinstance(x, str) and not isinstance(y, str) and x.tag == y.tag:
                inner, equal = align(x, y, (*path, i))
                pairs[i, j] = (inner + 1, equal)
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            here = pairs.get((i - 1, j - 1), (0,))[0]
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + here)
    equal, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            equal += pairs[i, j][1]
    return best[-1][-1], equal


class _Alike:
    """Parts of one shape: the same blocks in the same places, whatever their texts."""

    def __init__(self, parts: list, numbers: dict[str, int]):
        self.parts, self.numbers = parts, numbers
        self.texts = np.array([numbers.setdefault(p, len(numbers)) for p in parts]) if isinstance(parts[0], str) else None

    @cached_property
    def places(self) -> list[_Alike]:
        return [_Alike(list(place), self.numbers) for place in zip(*(p.parts for p in self.parts))]

    def scores(self, x) -> np.ndarray | int:
        """What ``align`` counts for the pair of ``x`` with each of the parts; 0 if they can't be one."""
        if isinstance(x, str) or self.texts is not None:
            return 1 + (self.texts == self.numbers.get(x, -1)) if isinstance(x, str) and self.texts is not None else 0
        if x.tag != self.parts[0].tag:
            return 0
        if len(self.parts[0].parts) > 2 * len(self.parts):  # few blocks with many parts
            return np.array([1 + align(x, y)[0] for y in self.parts])
        above = [0] * (len(self.places) + 1)
        for part in x.parts:
            row = [0]
            for j, place in enumerate(self.places):
                row.append(np.maximum(np.maximum(above[j + 1], row[j]), above[j] + place.scores(part)))
            above = row
        return above[-1] + 1


def _shape(part) -> tuple | None:
    return None if isinstance(part, str) else (part.tag, *map(_shape, part.parts))


def _align_long(page: Block, other: Block, path: tuple) -> tuple[int, list[tuple]]:
    """``align`` for long lists of children: a row of the table at a time, of which only every so many are kept."""
    a, b = page.parts, other.parts
    shapes: dict = {}
    for j, y in enumerate(b):
        shapes.setdefault(_shape(y), []).append(j)
    numbers: dict[str, int] = {}
    alike = [(np.array(at), _Alike([b[j] for j in at], numbers)) for at in shapes.values()]

    def rows(i: int, best: np.ndarray, end: int) -> Iterator[np.ndarray]:
        for x in a[i:end]:
            here = np.zeros(len(b), np.int64)
            for at, parts in alike:
                here[at] = parts.scores(x)
            best = np.append(0, np.maximum.accumulate(np.maximum(best[1:], best[:-1] + here)))
            yield best

    step = isqrt(len(a)) + 1
    kept = [np.zeros(len(b) + 1, np.int64)]
    for i, best in enumerate(rows(0, kept[0], len(a)), 1):
        if i % step == 0:
            kept.append(best)
    equal, j = [], len(b)
    for start in reversed(range(0, len(a), step)):
        stretch = [kept[start // step], *rows(start, kept[start // step], min(start + step, len(a)))]
        i = len(stretch) - 1
        while i and j:
            if stretch[i][j] == stretch[i - 1][j]:
                i -= 1
            elif stretch[i][j] == stretch[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                x, y, at = a[start + i], b[j], (*path, start + i)
                equal += ([at] if x == y else []) if isinstance(x, str) else align(x, y, at)[1]
    return int(best[-1]), equal


def _paths(part, path: tuple) -> list[tuple]:
    if isinstance(part, str):
        return [path]
    return [p for i, inner in enumerate(part.parts) for p in _paths(inner, (*path, i))]


@lru_cache(2000)
def _reference(html: str) -> Block:
    return read_page(html)


def main_text(html: str | None, references: list[str] | None) -> str:
    """Blocks of main text joined by empty lines; ``references`` are pages of the same host."""
    if not html:
        return ""
    page = read_page(html)
    texts = dict(zip(_paths(page, ()), page.texts()))
    chars = sum(map(len, texts.values()))
    votes, voters = {}, 0
    for other in references if references is not None else ():
        if other == html:
            continue
        _, equal = align(page, _reference(other))
        if sum(len(texts[p]) for p in equal) > COPY_SHARE * chars:
            continue
        voters += 1
        for p in equal:
            votes[p] = votes.get(p, 0) + 1
    return "\n\n".join(t for p, t in texts.items() if votes.get(p, 0) < max(2, voters / 2 + 0.5))


def _texts(pages: pd.Series, references: pd.Series) -> pd.Series:
    return pd.Series([main_text(p, r) for p, r in zip(pages, references)], dtype=object)


def host_references(pages: DataFrame) -> DataFrame:
    """A few different pages of each host, drawn by hash: host and references."""
    number = F.xxhash64("html")
    drawn = (
        pages.dropna(subset=["html"])
        .groupBy("host", F.pmod(number, F.lit(REFERENCES)).alias("slot"))
        .agg(F.min(number).alias("number"))
        .select(F.col("host").alias("drawn_host"), "number")
    )
    chosen = pages.join(drawn, (F.col("host") == F.col("drawn_host")) & (number == F.col("number")))
    return chosen.groupBy("host", "number").agg(F.min("html").alias("html")).groupBy("host").agg(
        F.array_sort(F.collect_list("html")).alias("references")
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html; others are ignored): page_id, url, text, n_chars.

    A null page has an empty text.  Pages without a host, and hosts with too few pages to
    tell a template, are judged by their markup alone.
    """
    spark = pages.sparkSession
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)), F.lit("")).alias("host")
    pages = pages.select("page_id", "url", "html", host)
    # Written, so that its size is known when it is joined.
    path = work_dir(spark, "page-references")
    host_references(pages).write.parquet(path)
    text = F.pandas_udf(_texts, "string")("html", "references").alias("text")
    found = pages.join(spark.read.parquet(path), "host", "left").select("page_id", "url", text)
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text(read_table(spark, data_dir, "pages"))
