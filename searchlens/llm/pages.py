"""Main text of web pages, from what neighbouring pages share and from markup.

A page is read into lines of text, one per block element. Every page is compared
with the page of its host that has the nearest URL: the two are aligned by their
longest common subsequence of lines, and lines that both have, being the site's
and not the page's, are deleted. Markup then corrects this. Lines in menus,
headers, footers, sidebars, forms, adverts, notices and comments go, though only
this page may have them. Where the page marks its article, only the article's
lines are its text, and they stay together, since articles quote each other; but
a shorter article that the neighbour has too, such as a teaser, is deleted.
"""

from __future__ import annotations

import html
import os.path
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import ROWS, checkpointed, each_value, read_table, without

# A comment or declaration, an element whose content is no text, a tag, or a tag cut off by the end of the page.
# Quotes count only where a value begins.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|textarea|select|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^<>]*+(?=<|\Z)",
    re.IGNORECASE | re.DOTALL,
)
# Elements that do not end a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
# Elements that hold the content whatever they are named.
WHOLE = frozenset(["html", "body", "main"])
SITE = frozenset("nav header footer aside form menu dialog button iframe object".split())
# Words in class, id or role that name the site's own parts.
SITE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?"""
    r"""|header|footer|sidebar|aside|comments?|replies|respond|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"""
    r"""|signup|login|share|sharing|social|related|recommended|widget|complementary|contentinfo|search)(?![a-z])""",
    re.IGNORECASE,
)
# The same inside an article, where headings and their ids have names of their own: a whole class or role, or its first word.
# Of ids, which are often made from titles, only those of reader comments count.
ARTICLE_SITE_NAMES = re.compile(
    r"""\b(?:class|role)\s*=\s*["']?(?:[^"'>]*\s)?(?:ads?|advert|advertisement|banner|sponsor|sponsored|promo|nav|navbar|navigation"""
    r"""|menu|breadcrumbs?|header|footer|sidebar|aside|comments?|replies|respond|cookies?|consent|notice|alert|popup|modal"""
    r"""|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|complementary|contentinfo|search)"""
    r"""(?:[_-][^\s"'>]*)?(?=[\s"'>/]|\Z)"""
    r"""|\bid\s*=\s*["']?(?:comments?|replies|respond)(?=[\s"'>/]|\Z)""",
    re.IGNORECASE,
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# The part of a page that a line is in: the site's own, outside any article, the main article, or (from 1) another article.
SITE_PART, LOOSE, MAIN = -2, -1, 0

# What a page is compared by, and the partition it is in.
PLACE = {"_part": "bigint", "_host": "string", "_path": "string", "_key": "bigint", "_lines": "array<bigint>", "_parts": "array<bigint>"}

# Deleted lines up to this many bytes are held by every task; more are joined as a table.
HELD_BYTES = 8_000_000


def site_named(name: str, attributes: str, outer: Element | None) -> bool:
    """Whether an element inside ``outer`` is named as a part of the site."""
    if outer is None or not outer.article:
        return name not in WHOLE and bool(SITE_NAMES.search(attributes))
    return name not in WHOLE and name not in HEADINGS and bool(ARTICLE_SITE_NAMES.search(attributes))


class Element:
    """An element of a page, and what it is inside of."""

    __slots__ = ("name", "outer", "named", "marks", "site", "article", "barred", "home", "root")

    def __init__(self, name: str, attributes: str, outer: Element | None) -> None:
        self.name, self.outer = name, outer
        self.named = site_named(name, attributes, outer)
        self.marks = name in ARTICLE and not self.named
        self.place()

    def place(self) -> None:
        outer, part = self.outer, self.named or self.name in SITE
        self.site = part or outer is not None and outer.site
        self.article = self.marks or outer is not None and outer.article
        # No article starts inside a site element or another article.
        self.barred = self.name in SITE or outer is not None and (outer.barred or outer.marks and outer.name == "article")
        # The article that this element belongs to, whatever is around that article.
        self.home = self if self.marks and not self.barred else None if part or outer is None else outer.home
        # The outermost site part around.
        self.root = outer.root if outer is not None and outer.root else self if part else None


def wrapped(lines: list[tuple[str, Element]], kept: list[str]) -> Element | None:
    """What shows that site names stand on an element around the page's content: the content's element, if any.

    That is an article inside such an element and longer than all that is kept,
    or, where nothing is kept, the one named element that holds all lines.
    """
    sizes: Counter = Counter()
    for text, element in lines:
        if element.site and element.home:
            sizes[element.home] += len(text)
    if sizes:
        article, size = sizes.most_common(1)[0]
        if size > sum(map(len, kept)):
            return article
    roots = {element.root for _, element in lines if element.root and element.root.name not in SITE}
    return roots.pop() if not kept and len(roots) == 1 else None


def read_page(source: str) -> list[tuple[str, Element]]:
    """Every line of a page with the element it is in.

    Character references are decoded, and white space inside a line becomes one
    space. Unclosed elements end with the element around them. Site names on an
    element around the page's content, such as a layout class, count for nothing.
    """
    found: list[tuple[str, Element]] = []
    texts: list[str] = []
    stack = [Element("", "", None)]
    elements, at = [], 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            found.append((text, stack[-1]))

    for tag in MARKUP.finditer(source):
        if tag.start() > at:
            texts.append(source[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE and not site_named(name, tag[4], stack[-1]) and stack[-1].name != name:
            continue
        end_line()
        if tag[2]:
            if any(name == element.name for element in stack):
                while stack.pop().name != name:
                    pass
        elif name not in EMPTY and not tag[4].endswith("/"):
            if name in ("p", "li", "td", "tr", "option") and stack[-1].name == name:
                stack.pop()
            stack.append(Element(name, tag[4], stack[-1]))
            elements.append(stack[-1])
    texts.append(source[at:])
    end_line()

    while True:
        lines: dict[bool, list[str]] = {True: [], False: []}
        for text, element in found:
            if not element.site:
                lines[element.article].append(text)
        marked = bool(lines[True])
        around = wrapped(found, lines[marked])
        if around is None:
            return found
        while around is not None:
            around.named, around = False, around.outer
        for element in elements:
            element.place()


def parts_of(lines: list[tuple[str, Element]]) -> list[int]:
    """The part of the page that each line is in. The longest article and what is around articles in ``main`` are the main one."""
    sizes: Counter = Counter()
    for text, element in lines:
        if not element.site and element.home and element.home.name == "article":
            sizes[element.home] += len(text)
    longest = max(sizes.values(), default=0)
    others = {article: i for i, article in enumerate((a for a in sizes if sizes[a] < longest), MAIN + 1)}
    return [SITE_PART if e.site else others.get(e.home, MAIN) if e.article else LOOSE for _, e in lines]


def text_places(parts: list[int]) -> list[int]:
    """Places of the lines outside the site's own parts; only the articles' if one is marked and has lines."""
    least = MAIN if max(parts, default=LOOSE) >= MAIN else LOOSE
    return [i for i, part in enumerate(parts) if part >= least]


def page_lines(source: str) -> dict:
    """The lines of a page that are its text as far as markup tells."""
    lines = read_page(source)
    return {"lines": [lines[i][0] for i in text_places(parts_of(lines))]}


def compared_lines(source: str) -> dict:
    """Hashes of all lines of a page, and their parts."""
    lines = read_page(source)
    hashes = [int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True) for text, _ in lines]
    return {"lines": hashes, "parts": parts_of(lines)}


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``; the n-th copy of a line only matches the n-th."""

    def numbered(lines: list[int]) -> list[tuple[int, int]]:
        seen: Counter = Counter()
        return [(line, seen.update([line]) or seen[line]) for line in lines]

    where = {line: i for i, line in enumerate(numbered(other))}
    ends, tails, before = [], [], {}
    for i, line in enumerate(numbered(own)):
        j = where.get(line)
        if j is not None:
            k = bisect_left(ends, j)
            ends[k : k + 1], tails[k : k + 1] = [j], [i]
            before[i] = tails[k - 1] if k else None
    found, i = set(), tails[-1] if tails else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def deleted_lines(page: dict, neighbours: list[dict | None]) -> list[bool]:
    """For each of the :func:`page_lines` of ``page``, whether it is the site's, judged by the nearest of its neighbours.

    What the neighbour has in its own main article is not the site's.
    """
    places, parts = text_places(page["_parts"]), page["_parts"]
    others = [o for o in neighbours if o is not None]
    if not others:
        return [False] * len(places)
    near = max(others, key=lambda o: len(os.path.commonprefix([o["_path"], page["_path"]])))
    shared = shared_lines(page["_lines"], [line for line, part in zip(near["_lines"], near["_parts"]) if part != MAIN])
    own = {parts[i] for i in places if i not in shared}
    return [i in shared if parts[i] == LOOSE else parts[i] != MAIN and parts[i] not in own for i in places]


def alike(a: dict, b: dict) -> bool:
    """Whether two pages are copies, whatever the site puts around them."""
    return a["_host"] == b["_host"] and a["_text"] == b["_text"]


def _pages_of(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, ROWS):
        for page in batch.select(list(PLACE)).slice(start, ROWS).to_pylist():
            yield {**page, "_text": [page["_lines"][i] for i in text_places(page["_parts"])]}


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last page of a partition, each with the next one inwards that differs from it."""
    first, last = [], []
    for page in chain.from_iterable(map(_pages_of, batches)):
        if not first or len(first) < 2 and not alike(first[0], page):
            first.append(page)
        last = [page, *(last[1:] if last and alike(last[0], page) else last[:1])]
    for at_end, pages in ((False, first), (True, last)):
        if pages:
            yield pa.RecordBatch.from_pylist([{**page, "at_end": at_end} for page in pages])


def _beyond(page: dict, others: Iterable[dict]) -> dict | None:
    """The first of ``others`` that is on the host of ``page`` and differs from it."""
    for other in others:
        if other["_host"] != page["_host"]:
            return None
        if not alike(other, page):
            return other
    return None


def _neighbours_outside(ordered: DataFrame) -> dict[int, tuple[dict | None, dict | None]]:
    """Per partition, the neighbours of its first and last page in other partitions."""
    columns = {**PLACE, "_text": "array<bigint>", "at_end": "boolean"}
    edges = ordered.mapInArrow(_edges, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    ends: dict[bool, dict[int, list[dict]]] = {False: defaultdict(list), True: defaultdict(list)}
    for row in edges.collect():  # four pages per partition at most
        ends[row["at_end"]][row["_part"]].append(row.asDict())
    first, last, parts = ends[False], ends[True], sorted(ends[False])
    return {
        part: (
            _beyond(first[part][0], (page for p in reversed(parts[:i]) for page in last[p])),
            _beyond(last[part][0], (page for p in parts[i + 1 :] for page in first[p])),
        )
        for i, part in enumerate(parts)
    }


def compare_neighbours(pages: DataFrame, order: list[str]) -> DataFrame:
    """The :func:`deleted_lines` (``_deleted``) of all ``pages`` that have any, by ``_path`` and ``_key``.

    Pages are neighbours in the given ``order``. Pages of equal path and key are
    equal and have one row.
    """
    ordered = pages.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = checkpointed(ordered.withColumn("_part", F.spark_partition_id().cast("bigint")).select(*PLACE))
    outside = _neighbours_outside(ordered)

    def deleted(run: list[dict], before: dict | None, after: dict | None) -> Iterator[dict]:
        last = None
        for page in run:
            key = {"_path": page["_path"], "_key": page["_key"]}
            if key != last:
                lines = deleted_lines(page, [before, after])
                if any(lines):
                    yield {**key, "_deleted": lines}
            last = key

    def compare(pages: Iterator[dict]) -> Iterator[dict]:
        run: list[dict] = []  # neighbouring copies
        before = after = None
        for page in pages:
            if not run:
                before, after = outside[page["_part"]]
            elif not alike(run[-1], page):
                same_host = run[-1]["_host"] == page["_host"]
                yield from deleted(run, before, page if same_host else None)
                before, run = run[-1] if same_host else None, []
            run.append(page)
        yield from deleted(run, before, after)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(compare(chain.from_iterable(map(_pages_of, batches))), ROWS):
            yield pa.RecordBatch.from_pylist(list(rows))

    return checkpointed(ordered.mapInArrow(compare_batches, "_path string, _key bigint, _deleted array<boolean>"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html, ...) with ``main_text`` in the place of ``html``.

    A null or empty page, or one without an article and without lines of its own,
    has an empty text. Pages without a URL are neighbours of each other. Pages
    are sorted by URL and compared with the page before or after them on their
    host, whichever URL is nearer; copies of a page are passed over. Only hashes
    of lines are sorted, not texts. An input column ``main_text`` is replaced.
    """
    rows = without(pages, "main_text", "_texts", "_deleted", *PLACE)
    names = [f"`{c}`" for c in rows.columns if c.lower() != "html"]
    ids = [c for c in names if c.lower() == "`page_id`"]
    source = F.coalesce("html", F.lit(""))
    place = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://|[?#].*$", "").alias("_path")
    key = F.xxhash64(*ids, source).alias("_key")

    kind = pa.struct({"lines": pa.list_(pa.int64()), "parts": pa.list_(pa.int64())})
    hashed = each_value(lambda: compared_lines, "lines array<bigint>, parts array<bigint>", kind)
    compared = rows.select(*ids, place, key, hashed(source).alias("_page")).select(
        *ids,
        F.substring_index("_path", "/", 1).alias("_host"),
        "_path",
        "_key",
        F.col("_page.lines").alias("_lines"),
        F.col("_page.parts").alias("_parts"),
    )
    compared = checkpointed(compared).where(F.array_max("_parts") > SITE_PART)
    deleted = compare_neighbours(compared, ["_host", "_path", *ids, "_key"])
    size = deleted.agg(F.sum(F.octet_length("_path") + F.size("_deleted") + 40)).first()[0] or 0
    deleted = F.broadcast(deleted) if size <= HELD_BYTES else deleted.hint("merge")

    lines = each_value(lambda: lambda html: page_lines(html)["lines"], "array<string>", pa.list_(pa.string()))
    own = F.filter("_texts", lambda _, i: ~F.coalesce(F.get("_deleted", i), F.lit(False)))
    joined = rows.select(*names, place, key, lines(source).alias("_texts")).join(deleted, ["_path", "_key"], "left")
    return joined.select(*names, F.array_join(own, " ").alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the main text of its whole html, and how many code points that has."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
