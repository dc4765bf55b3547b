"""Main text of web pages, by wrappers learnt from the pages of each host.

Pages of a host come from the same templates. A wrapper is a regular
expression over their elements, without alternatives: children in order, each
perhaps optional or repeated, with texts at the leaves. Texts that most pages
of the host repeat in the same kind of place, outside article elements, are
constant parts of the expression; all others are slots. It starts as the first page and is aligned
with one page after another; what one side lacks becomes optional, and what
follows itself becomes a repeated group.

Each page is then matched against its host's expression, and keeps the texts
in slots that hold article text. Names of elements are only a hint: one that
says "sidebar" doesn't count where the element holds most of its pages' text.

Every task builds wrappers from its own pages; the partial wrappers of a host,
one per task at most, are aligned in groups, and the results in groups again.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.workspace import checkpoint_root, new_run_dir

#: The attributes of a tag: a quote counts only where a value begins. Nothing is tried twice, so that long tags take no longer than their length.
ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+>"""
PIECE = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<(?P<raw>script|style|template|noscript|title|textarea|svg|iframe|select|object)\b{ATTRIBUTES}.*?(?:</(?P=raw)\s*>|$)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>{ATTRIBUTES})"
    r"|</?[a-z].*+"  # a tag that never ends holds the rest of the page
    r"|<[!?][^>]*+>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
#: Elements that run within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
BLOCKS_IN_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: Elements and parts of class, id and role names that mark what isn't article text.
FURNITURE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
PAGE_HEADER = frozenset("header masthead".split())
ARTICLE_TAGS = frozenset("article main".split())
#: Outside article elements, slots with more of their text in links than this are menus.
MOST_LINKED = 0.5
#: A text is constant if more than this share of the pages with text in the same kind of place have it, and so many pages at least.
CONSTANT_SHARE, LEAST_PAGES = 0.5, 3
#: An element that holds more than this share of its pages' text is no furniture, whatever its name.
MOST_HELD = 0.5
#: So many page shapes are kept before they are aligned.
HELD_SHAPES = 500
#: Elements nested deeper are taken as part of the one around them, as browsers do at some depth. No text is lost.
MOST_DEPTH = 90
#: So many partial wrappers of a host are aligned in one task.
FAN_IN = 32


def _signature(tag: str, rest: str) -> str:
    """The element's tag and its class, id and role words, numbers left out."""
    if "=" not in rest:
        return tag
    words = {w for m in NAMES.finditer(rest) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w}
    return ".".join([tag, *sorted(words)])


def parse(page: str | None) -> tuple[list[str], list[tuple[str, str, int]]]:
    """(events, blocks) of a page: opening, closing and text events, and (path, text, linked characters) of every text block."""
    events: list[str] = []
    blocks: list[tuple[str, str, int]] = []
    stack: list[str] = []
    open_tags: Counter[str] = Counter()
    held: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            events.append("#")
            blocks.append((">".join(stack[:MOST_DEPTH]), text, linked))
        held.clear()
        linked = 0

    def close(n: int) -> None:
        while len(stack) > n:
            if len(stack) <= MOST_DEPTH:
                events.append("/")
            open_tags[stack.pop().split(".")[0]] -= 1

    for piece in PIECE.finditer(page or ""):
        if (text := piece["text"]) is not None:
            text = html.unescape(text)
            held.append(text)
            linked += len(text) if links > 0 else 0
        elif (tag := piece["tag"]) is None:
            continue
        elif (tag := tag.lower()) in INLINE:
            links = max(0, links + (-1 if piece["end"] else 1)) if tag == "a" else links
        elif tag == "br":
            held.append(" ")
        elif piece["end"]:
            flush()
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == tag))
                links = 0
        else:
            flush()
            if tag in VOID:
                continue
            top = stack[-1].split(".")[0] if stack else ""
            if (top == tag and tag in ENDS_ITSELF) or (top == "p" and tag in BLOCKS_IN_P):
                close(len(stack) - 1)
            stack.append(_signature(tag, piece["rest"]))
            open_tags[tag] += 1
            if len(stack) <= MOST_DEPTH:
                events.append(stack[-1])
    flush()
    close(0)
    return events, blocks


def _mark(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\0{text}".encode("utf-8", "replace")) >> 1


def _with_constants(events: list[str], blocks: list[tuple[str, str, int]], constants: frozenset[int]) -> tuple[tuple[str, ...], list[int]]:
    """The events with constant texts named by their marks, and the places in ``blocks`` of all other texts."""
    marks = [_mark(path, text) for path, text, _ in blocks]
    names = iter(f"={m}" if m in constants else "#" for m in marks)
    return tuple(next(names) if e == "#" else e for e in events), [i for i, m in enumerate(marks) if m not in constants]


# A wrapper is a list of nodes [name, optional, repeated, children]; a text slot is named "#", a constant text "=" and its mark,
# a repeated group "()". The children of a slot are what it holds, which is added up where slots are joined.


def _tree(events: tuple[str, ...], held: Iterator[list]) -> list:
    root: list = []
    stack = [root]
    for event in events:
        if event == "/":
            done = stack.pop()
            done[:] = fold(done)
        elif event == "#":
            stack[-1].append(["#", False, False, next(held)])
        elif event[0] == "=":
            stack[-1].append([event, False, False, []])
        else:
            node = [event, False, False, []]
            stack[-1].append(node)
            stack.append(node[3])
    return fold(root)


def _shape(node: list) -> str:
    """What tells a node from others beside it: its name, and the constant texts right in it."""
    name, _, _, children = node
    if name == "#":
        return name
    return name + "".join(x[0] for x in children if x[0][0] == "=") if name != "()" else "(" + " ".join(map(_shape, children)) + ")"


def fold(nodes: list) -> list:
    """Turn runs of the same node, or of the same two or three nodes, into one that is repeated."""
    for width in (1, 2, 3):
        out: list = []
        for node in nodes:
            out.append(node)
            last, before = out[-width:], out[-2 * width : -width]
            if len(before) == width and [*map(_shape, last)] == [*map(_shape, before)]:
                del out[-2 * width :]
                merged = [_join(a, b) for a, b in zip(before, last, strict=True)]
                if width == 1:
                    merged[0][2] = True
                    out.append(merged[0])
                else:
                    out.append(["()", False, True, merged])
            elif width > 1 and len(out) > width and out[-width - 1][0] == "()" and [*map(_shape, last)] == [*map(_shape, out[-width - 1][3])]:
                group = out[-width - 1]
                group[3] = [_join(a, b) for a, b in zip(group[3], last, strict=True)]
                del out[-width:]
        nodes = out
    return nodes


def _join(a: list, b: list) -> list:
    held = [x + y for x, y in zip(a[3], b[3], strict=True)] if a[0] == "#" else align(a[3], b[3])
    return [a[0], a[1] or b[1], a[2] or b[2], held]


def align(a: list, b: list) -> list:
    """One list of nodes that describes both: common nodes are joined, the others become optional."""
    shapes = [*map(_shape, a)], [*map(_shape, b)]
    if shapes[0] == shapes[1]:
        return [_join(x, y) for x, y in zip(a, b, strict=True)]
    out: list = []
    for kind, i, j, k, m in SequenceMatcher(None, *shapes, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_join(x, y) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            out += [[x[0], True, *x[2:]] for x in (*a[i:j], *b[k:m])]
    return fold(out)


def match(nodes: list, page: list) -> Iterator[tuple[list, list]]:
    """(slot of the expression, slot of the page) for all texts of a page that have a place in the expression."""
    shapes = [*map(_shape, nodes)], [*map(_shape, page)]
    runs = [(0, 0, len(page))] if shapes[0] == shapes[1] else SequenceMatcher(None, *shapes, autojunk=False).get_matching_blocks()
    for i, j, n in runs:
        for x, y in zip(nodes[i : i + n], page[j : j + n], strict=True):
            if y[0] == "#":
                yield x, y
            else:
                yield from match(x[3], y[3])


class Wrapper:
    """The wrapper of a host so far, with how much text its slots hold: characters, and those in links."""

    def __init__(self, nodes: list | None = None, named: dict | None = None) -> None:
        self.nodes = nodes
        #: By path of elements whose names hint at furniture: pages with the element, and the sum of its shares of their text.
        self.named: dict[str, list] = named or {}
        self._shapes: dict[tuple[str, ...], list[list[int]]] = {}

    def add(self, page: str | None, constants: frozenset[int] = frozenset()) -> None:
        events, blocks = parse(page)
        if not blocks:
            return
        events, varying = _with_constants(events, blocks, constants)
        held = self._shapes.setdefault(events, [[0, 0] for _ in varying])
        for sums, i in zip(held, varying, strict=True):
            sums[0] += len(blocks[i][1])
            sums[1] += blocks[i][2]
        self._count({path: [1, share] for path, share in _named_shares(blocks, varying).items()})
        if len(self._shapes) >= HELD_SHAPES:
            self._settle()

    def _settle(self) -> None:
        for events, held in self._shapes.items():
            tree = _tree(events, iter(held))
            self.nodes = tree if self.nodes is None else align(self.nodes, tree)
        self._shapes.clear()

    def _count(self, named: dict[str, list]) -> None:
        for path, sums in named.items():
            self.named[path] = [x + y for x, y in zip(self.named.get(path, (0, 0)), sums, strict=True)]

    def merge(self, other: Wrapper) -> None:
        self.nodes = align(self.nodes, other.nodes) if self.nodes is not None else other.nodes
        self._count(other.named)

    def chosen(self) -> list:
        """The expression with 1 in all slots that hold article text, and 0 in the others."""
        furniture = {path for path, (pages, shares) in self.named.items() if shares <= MOST_HELD * pages}

        def walk(nodes: list, above: tuple) -> list:
            out = []
            for name, optional, repeated, held in nodes:
                if name == "#":
                    path = ">".join(above)
                    is_menu = held[1] > MOST_LINKED * held[0] and not in_article(path)
                    held = [int(not is_menu and furniture.isdisjoint(named_elements(path)))]
                else:
                    held = walk(held, above if name == "()" else (*above, name))
                out.append([name, optional, repeated, held])
            return out

        return walk(self.nodes or [], ())

    def dump(self) -> str:
        self._settle()
        return json.dumps([self.nodes, self.named])

    @classmethod
    def load(cls, text: str) -> Wrapper:
        return cls(*json.loads(text))


@lru_cache(maxsize=10_000)
def in_article(path: str) -> bool:
    return any(x.split(".")[0] in ARTICLE_TAGS for x in path.split(">"))


@lru_cache(maxsize=10_000)
def named_elements(path: str) -> tuple[str, ...]:
    """Paths of the elements on the way to a text whose tag or names hint that it isn't article text."""
    found = []
    inside = False
    elements = path.split(">")
    for depth, element in enumerate(elements, 1):
        tag, *names = element.split(".")
        inside = inside or tag in ARTICLE_TAGS
        by_name = tag not in ("html", "body", *ARTICLE_TAGS) and FURNITURE_NAMES & set(names)
        if tag in FURNITURE_TAGS or by_name or (not inside and PAGE_HEADER & {tag, *names}):
            found.append(">".join(elements[:depth]))
    return tuple(found)


def _named_shares(blocks: list[tuple[str, str, int]], varying: list[int]) -> dict[str, float]:
    """For each element with a hint in its name, its share of the page's article elements, or else of all text that is neither constant nor linked."""
    shares = {element: 0.0 for path, _, _ in blocks for element in named_elements(path)}
    if not shares:
        return shares
    plain = [(path, len(text)) for path, text, linked in (blocks[i] for i in varying) if linked <= MOST_LINKED * len(text)]
    plain = [x for x in plain if in_article(x[0])] or plain
    total = sum(size for _, size in plain)
    for path, size in plain:
        for element in named_elements(path):
            shares[element] += size / total
    return shares


@lru_cache(maxsize=64)
def _expression(wrapper: bytes) -> tuple[list, frozenset[int], frozenset[str]]:
    """A host's expression, its constant texts, and the paths of its chosen slots."""
    nodes, constants = json.loads(zlib.decompress(wrapper))

    def paths(nodes: list, above: tuple) -> Iterator[str]:
        for name, _, _, held in nodes:
            if name != "#":
                yield from paths(held, above if name == "()" else (*above, name))
            elif held[0]:
                yield ">".join(above)

    return nodes, frozenset(constants), frozenset(paths(nodes, ()))


def article_text(page: str | None, wrapper: bytes | None) -> str:
    """The texts of a page in the chosen slots of its host's expression; of a page with text in an article element, only those in it."""
    events, blocks = parse(page)
    if not blocks or wrapper is None:
        return ""
    nodes, constants, paths = _expression(wrapper)
    events, varying = _with_constants(events, blocks, constants)
    # A text without a place of its own is judged by the slots below the same elements.
    taken = {i: blocks[i][0] in paths for i in varying}
    for slot, own in match(nodes, _tree(events, iter([(i,)] for i in varying))):
        taken.update(dict.fromkeys(own[3][0], bool(slot[3][0])))
    found = [blocks[i] for i in varying if taken[i]]
    found = [x for x in found if in_article(x[0])] or found
    return " ".join(text for _, text, _ in found)


def host_of(url: str = "url") -> Column:
    """The lower-case host of a URL without port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def constant_texts(pages: DataFrame) -> DataFrame:
    """(host, constants) of ``pages`` (host, html): marks of the texts that most pages of the host have in the same kind of place.

    Texts in article elements are never constant: the page itself says that
    they belong to the article. Pages of a host with the same texts count as
    one. Each kind of place has at most a few constant texts, so the lists stay short.
    """
    text = pa.struct([("path", pa.int64()), ("text", pa.int64())])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, texts = [], []
            for page in batch.column(1):
                blocks = parse(page.as_py())[1]
                marks = [(_mark(path), _mark(path, text)) for path, text, _ in blocks]
                copies.append(xxhash.xxh64_intdigest(repr(marks)) >> 1)
                # Without a text, the path itself is counted.
                outside = [m for m, (path, _, _) in zip(marks, blocks, strict=True) if not in_article(path)]
                texts.append([{"path": p, "text": t} for p, t in {*outside, *((p, None) for p, _ in outside)}])
            yield pa.record_batch([batch.column(0), pa.array(copies, pa.int64()), pa.array(texts, pa.list_(text))], ["host", "copy", "texts"])

    found = pages.mapInArrow(marked, "host string, copy bigint, texts array<struct<path bigint, text bigint>>").dropDuplicates(["host", "copy"])
    counted = found.select("host", F.explode("texts").alias("at")).groupBy("host", "at.path", "at.text").agg(F.count("*").alias("pages"))
    frequent = counted.where(F.col("pages") >= LEAST_PAGES)
    all_pages = frequent.where("text is null").select("host", "path", F.col("pages").alias("all_pages"))
    constant = frequent.where("text is not null").join(all_pages, ["host", "path"]).where(F.col("pages") > CONSTANT_SHARE * F.col("all_pages"))
    return constant.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("constants"))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) of ``pages`` (host, html, constants): the compressed expression of every host, with its chosen slots and constant texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, tuple[Wrapper, frozenset[int]]] = {}
        for batch in batches:
            for host, page, constants in zip(*batch.columns, strict=True):
                if (name := host.as_py()) not in wrappers:
                    wrappers[name] = Wrapper(), frozenset(constants.as_py() or ())
                wrapper, known = wrappers[name]
                wrapper.add(page.as_py(), known)
        part = TaskContext.get().partitionId()
        yield packed([(h, part, w.dump(), sorted(known)) for h, (w, known) in wrappers.items()])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.string(), pa.list_(pa.int64()))
        return pa.record_batch([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds)], ["host", "part", "wrapper", "constants"])

    def joined(table: pa.Table) -> pa.Table:
        wrapper = Wrapper()
        for dumped in sorted(table["wrapper"].to_pylist()):
            if (other := Wrapper.load(dumped)).nodes:
                wrapper.merge(other)
        return pa.Table.from_batches([packed([(table["host"][0].as_py(), table["part"][0].as_py(), wrapper.dump(), table["constants"][0].as_py())])])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [zlib.compress(json.dumps([Wrapper.load(w).chosen(), c]).encode()) for w, c in zip(batch["wrapper"].to_pylist(), batch["constants"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["host"], pa.array(found, pa.binary())], ["host", "wrapper"])

    checkpoint_root(pages.sparkSession)
    schema = "host string, part bigint, wrapper string, constants array<bigint>"
    parts = pages.select("host", "html", "constants").mapInArrow(partial, schema).checkpoint()
    while (parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = parts.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy("host", "part").applyInArrow(joined, schema).checkpoint()
    return parts.mapInArrow(whole, "host string, wrapper binary")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the html column, with a new column ``text``: the article, its blocks joined by single spaces.

    Null, empty and textless pages give an empty text; pages without a host
    share one wrapper. Repeated rows each get a row, and an empty table none.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*kept).alias("page"), F.col(html_col).cast("string").alias("html"), host_of(url_col).alias("host"))

    def stored(found: DataFrame, name: str) -> DataFrame:
        """Written first, so that Spark knows the size of the lists and broadcasts them only if they are small."""
        path = new_run_dir(pages.sparkSession, name)
        found.write.parquet(path)
        return pages.sparkSession.read.parquet(path)

    sources = rows.select("host", "html")
    constants = stored(constant_texts(sources), "constant_texts")
    wrappers = stored(learn_wrappers(sources.join(constants, "host", "left")), "wrappers")

    @F.pandas_udf("string")
    def main_text(page: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([article_text(*x) for x in zip(page, wrapper, strict=True)], dtype=object)

    return rows.join(wrappers, "host", "left").select("page", main_text("html", "wrapper").alias("text")).select("page.*", "text")
