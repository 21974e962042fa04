"""Extract the article of a web page by comparing it with its nearest neighbours.

Pages of a site share their menus, notices and footers. Sorted by host and
path, each page stands beside the pages with the nearest URLs. The lines of
the two are aligned by their longest common subsequence, and lines they share
are deleted. Markup settles what one comparison cannot: elements that are
never part of an article go even when their text is unique, and text inside
an ``article`` element stays even when another page repeats it. A copy of the
page says nothing about its site, so the nearest different pages count.

Pages are parsed where they are read, and only their lines are shuffled, once.
Parsing twice, first for a small index of URLs, costs less than storing the
lines. Pages are dealt to parts by ranges of the URL, so a site with a third of all
pages spreads over many tasks. Each part is lent the nearest pages beyond its
edges, so results do not depend on where the edges lie.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.ordering import materialize
from salesmart.llm.columns import bring_back

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol option p pre search section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that are never part of an article.
NEVER = frozenset(
    "aside button dialog footer head iframe label legend menu nav noscript object script search "
    "select style svg template textarea".split()
)
#: Words in a class, id or role that mark the same.
MARKS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo related respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: A name that starts with one of these tells how a page is laid out, as in ``no-sidebar``.
LAYOUT = frozenset("has no not with without".split())
#: Elements that an opening tag of the same kind closes when it was left open.
REOPENED = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "body": {"head"}}


class _Doubtful:
    """An element that looks like a part beside the article: a header, a form,
    or one whose names say so. What it holds may speak for it."""

    def __init__(self, tag: str, marked: bool) -> None:
        self.tag, self.marked, self.size = tag, marked, 0
        self.holds: set[str] = set()

    def stays(self, size: int) -> bool:
        """Whether it belongs to a page with ``size`` characters of text."""
        if self.tag == "header":  # of the article if it has the headline, of the site if it has the menu
            return "nav" not in self.holds and not self.holds.isdisjoint(("h1", "h2"))
        if self.tag == "form" and not self.marked:  # some sites put a form around the whole page
            return 2 * self.size > size
        return not self.holds.isdisjoint(("main", "h1"))


def _marked(names: list[str], whole: bool) -> bool:
    """Whether a class, id or role names a part beside the article."""
    if whole:
        return not MARKS.isdisjoint(names)
    words = [re.split(r"[^a-z]+", name) for name in names]
    return any(w[0] not in LAYOUT and not MARKS.isdisjoint(w) for w in words)


class _Lines(HTMLParser):
    """Collects the blocks of a page as (text, inside an article, the doubtful
    elements around it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # tag, dropped, inside main text, inside an article, doubtful elements around
        self.stack: list[tuple[str, bool, bool, bool, tuple[_Doubtful, ...]]] = []
        self.lines: list[tuple[str, bool, tuple[_Doubtful, ...]]] = []
        self.parts: list[str] = []
        self._settle()

    def flush(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append((text, self.article, self.around))
                for element in self.around:
                    element.size += len(text)
            self.parts = []

    def _settle(self) -> None:
        top = self.stack[-1] if self.stack else ("", False, False, False, ())
        _, self.dropped, self.main, self.article, self.around = top

    def _pop(self, tags: set[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                return self._settle()
            if self.stack[i][0] in BLOCKS and tags.isdisjoint(BLOCKS - {"p", "li"}):
                return None  # a stray end tag does not close what lies around its block

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if tag in REOPENED:
                self._pop(REOPENED[tag])
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        for element in self.around:
            element.holds.add(tag)
        names = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role")).lower().split()
        marked = tag not in ("body", "html") and _marked(names, whole=tag in ("article", "main"))
        around = self.around
        if marked or tag == "form" or (tag == "header" and not self.main):
            around = (*around, _Doubtful(tag, marked))
        inside = self.main or tag in ("article", "main") or "role" in dict(attributes) and "main" in names
        self.stack.append((tag, self.dropped or tag in NEVER, inside, self.article or tag == "article", around))
        self._settle()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._pop({tag})

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The page's blocks of text that may belong to an article, white space
    folded, each with whether it stands in an ``article``."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    size = sum(len(text) for text, _, _ in parser.lines)
    return [(t, article) for t, article, around in parser.lines if all(element.stays(size) for element in around)]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    # Longest increasing run of matching places; of equal lines the last goes first.
    ends: list[int] = []
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            at = bisect_left(ends, j)
            link = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[at], links[at] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[tuple[str, bool]], others: list[list[tuple[str, bool]]]) -> str:
    """The article: lines that no neighbour shares, and all in an article element.

    ``others`` are neighbours, nearest first. The first that shares lines but
    not all of them counts. One that shares nine tenths of the text may be
    another version of the page and is tried last.
    """
    texts = [t for t, _ in lines]
    size = sum(map(len, texts))
    found = [shared_lines(texts, [t for t, _ in other]) for other in others]
    for shared in sorted(found, key=lambda x: sum(len(texts[i]) for i in x) >= 0.9 * size):
        kept = [t for i, (t, article) in enumerate(lines) if article or i not in shared]
        if shared and kept:
            return "\n\n".join(kept)
    return "\n\n".join(texts)


def _lend(edges: list[tuple[int, str, str, int]]) -> list[tuple[int, str, int, int]]:
    """Which edge pages (``_part``, ``_edge``) other partitions need, and their
    place there: the nearest page of the host before and after the partition,
    and the nearest one that is no copy of it."""
    parts: dict[int, dict[str, tuple[str, int]]] = defaultdict(dict)
    for part, edge, host, kind in edges:
        parts[part][edge] = (host, kind)
    lent = []
    for step, names, facing, places in (
        (1, ("last", "before last"), "first", (-1, -2)),
        (-1, ("first", "second"), "last", (2**62, 2**62 + 1)),
    ):
        near: list[tuple[int, str, str, int]] = []
        for part in sorted(parts)[::step]:
            own = parts[part]
            lent += [(x[0], x[1], part, at) for x, at in zip(near, places) if x[2] == own[facing][0]]
            there = [(part, name, *own[name]) for name in names if name in own]
            if len(there) == 1 and own["first"][0] == own["last"][0]:  # nothing but copies
                there += [x for x in near if x[2] == there[0][2] and x[3] != there[0][3]][:1]
            near = there
    return lent


#: Pages in the order of their URLs. Equal keys stand for equal pages.
ORDER = ["host", "path", "id", "kind"]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page instead of its html, and their digest as its ``kind``."""
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            lines = [page_lines(html.as_py() or "") for html in batch.column("html")]
            digests = (blake2b(repr(x).encode("utf-8", "surrogatepass"), digest_size=8).digest() for x in lines)
            added = {
                "kind": pa.array([int.from_bytes(d, "big", signed=True) for d in digests], pa.int64()),
                "texts": pa.array([[t for t, _ in x] for x in lines], pa.list_(pa.string())),
                "inside": pa.array([[a for _, a in x] for x in lines], pa.list_(pa.bool_())),
            }
            names = [name for name in batch.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *added.values()], [*names, *added])


def _parsed(pages: DataFrame) -> DataFrame:
    """``pages`` with ``kind``, ``texts`` and ``inside`` instead of ``html``."""
    schema = T.StructType([f for f in pages.schema.fields if f.name != "html"]).add("kind", "long")
    schema = schema.add("texts", T.ArrayType(T.StringType())).add("inside", T.ArrayType(T.BooleanType()))
    return pages.mapInArrow(_parse, schema)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last page of a sorted partition, and the nearest page of
    the same host to each that is no copy of it."""
    edges: dict[str, dict] = {}
    for batch in batches:
        for page in batch.to_pylist():
            first, last = edges.setdefault("first", page), edges.get("last", page)
            if page["host"] == first["host"] and page["kind"] != first["kind"]:
                edges.setdefault("second", page)
            if page["host"] != last["host"]:
                edges.pop("before last", None)
            elif page["kind"] != last["kind"]:
                edges["before last"] = last
            edges["last"] = page
        types = batch.schema
    if edges:
        found = pa.RecordBatch.from_pylist(list(edges.values()), types)
        part = pa.array([TaskContext.get().partitionId()] * len(edges), pa.int32())
        yield pa.RecordBatch.from_arrays([part, pa.array(list(edges)), *found.columns], ["part", "edge", *ORDER])


def _key(page: tuple) -> tuple:
    """Sorts like Spark, NULL first."""
    return tuple((value is not None, value) for value in page)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The pages with ``text``: the article's blocks joined by two line feeds,
    white space inside a block folded to one space, empty if there is none.

    NULL html is empty. Pages without a host, or alone on theirs, are judged
    by their markup only. ``html`` is left out, a ``text`` column replaced;
    other columns stay, whatever their names. Repeated rows are copies of one
    page and give the same text; an empty table gives an empty result. A task
    holds one page at a time and the lines of its neighbours.
    """
    spark = pages.sparkSession
    given = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("html", "text")])
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    placed = pages.select(
        given.alias("given"),
        F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)$", 1).alias("path"),
        (F.col("page_id") if "page_id" in pages.columns else F.lit(None).cast("long")).alias("id"),
        "html",
    )
    parsed = _parsed(placed)

    # Small parts, as several of them may meet in one task.
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = materialize(parsed.select(*ORDER))
    keys = index.schema
    found = T.StructType().add("part", "integer").add("edge", "string")
    index = index.repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER)
    edges = [tuple(r) for r in index.mapInArrow(_edges, T.StructType([*found.fields, *keys.fields])).collect()]
    firsts = sorted((_key(page), part) for part, edge, *page in edges if edge == "first")
    starts, numbers = [key for key, _ in firsts], [part for _, part in firsts]

    @F.pandas_udf("int")
    def part_of(host: pd.Series, path: pd.Series, page: pd.Series, missing: pd.Series, kind: pd.Series) -> pd.Series:
        ids = (None if gone else i for i, gone in zip(page, missing))
        return pd.Series([numbers[bisect_right(starts, _key(k)) - 1] for k in zip(host, path, ids, kind)], dtype="int32")

    where = {(part, edge): page for part, edge, *page in edges}
    lent = [(to, at, *where[part, edge]) for part, edge, to, at in _lend([(p, e, k[0], k[3]) for (p, e), k in where.items()])]
    lent = spark.createDataFrame(lent, T.StructType([*T.StructType().add("part", "integer").add("place", "long").fields, *keys.fields]))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ORDER[:3]]
    lent = placed.alias("p").join(F.broadcast(lent).alias("l"), same).select("part", "place", F.col("l.kind").alias("lent"), "p.*")
    lent = _parsed(lent).filter("kind = lent").drop("lent").dropDuplicates(["part", "place"])
    known = F.coalesce("id", F.lit(0).cast(keys["id"].dataType))
    own = parsed.select(
        part_of("host", "path", known, F.isnull("id"), "kind").alias("part"), F.lit(None).cast("long").alias("place"), "*"
    )
    shared = own.unionByName(lent).withColumn("at", F.coalesce("place", F.lit(0)))
    columns = ["given", "place", "part", "host", "kind", "path", "texts", "inside"]
    schema = T.StructType([placed.schema["given"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()
        texts: list[str] = []

        def pages() -> Iterator[tuple]:
            for batch in batches:
                waiting.append(batch.select(["given", "place"]))
                for part, host, kind, path, found, inside in zip(*map(batch.column, columns[2:])):
                    yield (part.as_py(), host.as_py(), kind.as_py()), path.as_py(), found, inside

        def copies() -> Iterator[tuple]:
            """Pages in a row that are copies: host and kind, paths, lines."""
            for key, group in groupby(pages(), lambda page: page[0]):
                _, path, found, inside = next(group)
                lines = list(zip(found.as_py(), inside.as_py()))
                yield key, [path, *(page[1] for page in group)], lines

        before, same = None, None
        for after in _with_end(copies()):
            if same:
                key, paths, lines = same
                near = [(x[1][i], x[2]) for x, i in ((before, -1), (after, 0)) if x and key[1] and x[0][:2] == key[:2]]
                known: dict[bool, str] = {}
                for path in paths:
                    close = [len(commonprefix([x[0], path])) for x in near]
                    turned = len(near) == 2 and close[1] > close[0]
                    if turned not in known:
                        known[turned] = main_text(lines, [x[1] for x in (near[::-1] if turned else near)])
                    texts.append(known[turned])
                while waiting and len(texts) >= waiting[0].num_rows:
                    batch = waiting.popleft()
                    n = batch.num_rows
                    whole = [batch.column("given"), pa.array(texts[:n], pa.string())]
                    yield pa.RecordBatch.from_arrays(whole, schema.names).filter(batch.column("place").is_null())
                    texts = texts[n:]
            before, same = same, after

    dealt = shared.repartition(parts, "part").sortWithinPartitions("part", "at", *ORDER)
    return bring_back(dealt.select(*columns).mapInArrow(run, schema), "text")


def _with_end(rows: Iterator[tuple]) -> Iterator[tuple | None]:
    yield from rows
    yield None
