"""The main text of web pages, by wrapper induction.

A page's elements form a tree, in which siblings that look alike (paragraphs, list items)
count as one repeated node. The trees of a host's pages are aligned by simple tree matching:
nodes match if their names do, and of all ways to match children in their order, the one with
the most matching nodes counts. The merged tree is the host's wrapper. A node whose text is
the same on all its pages is template; the others are slots for content.

Menus or adverts can change from page to page as well, so elements made for these
(``OUTSIDE``, ``PARTS``) are left out, and where an article element has text, only it counts.
Pages are never gathered: hashes of their nodes' texts are, merged per task, then per host.

Edge cases: a null or empty page has no text; pages with the same title count as versions of
one page, so that copies don't turn an article into template; a host with a single page (or
no host) has no template; where everything on a page is template, all of it stays.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import stored
from eventpulse.llm.words import in_parts

# Elements that never hold the main text.
OUTSIDE = frozenset("head nav aside footer form script style noscript template button select textarea "
                    "iframe svg canvas object audio video dialog menu".split())
# Words in a class, id or role that name parts around the main text.
PARTS = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu "
                  "modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
                  "replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
                  "widget".split())
# The header of a page is left out, that of an article holds its title.
HEADERS = frozenset(["header", "banner", "masthead"])
UNSAID = frozenset(["no", "has", "with", "without"])  # "no-sidebar" names no sidebar
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol option p "
                   "pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when one of the given kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# Elements that such an ending doesn't reach beyond.
SCOPES = frozenset("html body main article section div aside nav header footer form ul ol dl table".split())
DEEPEST = 200  # elements further down count as siblings, as browsers have it too

WRAPPER = "host string, tree string, low array<long>, high array<long>, title_low array<long>, title_high array<long>"
_LONGS = pa.list_(pa.int64())
_WRAPPER = pa.schema([("host", pa.string()), ("tree", pa.string()), ("low", _LONGS), ("high", _LONGS),
                      ("title_low", _LONGS), ("title_high", _LONGS)])


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def names_part(marks: str, parts: frozenset[str]) -> bool:
    """Whether a class, id or role begins or ends with the name of such a part."""
    for mark in marks.lower().split():
        words = mark.replace("_", "-").split("-")
        if (words[0] in parts or words[-1] in parts) and not UNSAID.intersection(words):
            return True
    return False


class Element:
    """An open or closed element; ``block`` is the nearest element that holds blocks of text."""

    __slots__ = ("tag", "name", "parent", "block", "children", "left_out", "article", "in_link", "depth")

    def __init__(self, tag: str, name: str, parent: Element | None):
        self.tag, self.name, self.parent = tag, name, parent
        self.children: list[Element] = []
        self.block = self if parent is None or tag in BLOCKS else parent.block
        self.left_out = self.article = self.in_link = False
        self.depth = 0 if parent is None else parent.depth + 1


class Page(HTMLParser):
    """The text blocks of a page outside of ``OUTSIDE`` and ``PARTS``, in page order:
    ``(element, text, whether all of it lies in links)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", "", None)
        self.blocks: list[tuple[Element, str, bool]] = []
        self.title = ""
        self._text: list[str] = []
        self._linked = True
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self.at.block, text, self._linked))
        self._text.clear()
        self._linked = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
            return
        if tag in BLOCKS:
            self._end_block()
            self._end({"p"})
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag])
        given = dict(attrs)
        kind = " ".join((given.get("class") or "").split())
        parent = self.at
        new = Element(tag, f"{tag}.{kind}" if kind else tag, parent)
        new.article = parent.article or tag in ("article", "main") or given.get("role") == "main"
        parts = PARTS - HEADERS if new.article else PARTS
        marks = f"{kind} {given.get('id') or ''} {given.get('role') or ''}"
        new.left_out = (
            parent.left_out or tag in OUTSIDE or "hidden" in given or (tag == "header" and not new.article)
            or (tag not in ("html", "body", "main") and names_part(marks, parts)))
        new.in_link = parent.in_link or tag == "a"
        if tag in BLOCKS and not new.left_out:
            parent.block.children.append(new)
        self.at = new

    def _end(self, tags: set[str]) -> None:
        element = self.at
        while element.parent is not None and element.tag not in tags:
            if element.tag in SCOPES:
                return
            element = element.parent
        if element.parent is not None:
            self._leave(element)

    def _leave(self, element: Element) -> None:
        if self.at.block.depth >= element.depth:  # a block ends with it
            self._end_block()
        self.at = element.parent

    def handle_endtag(self, tag: str) -> None:
        element = self.at
        while element.parent is not None and element.tag != tag:
            element = element.parent
        if element.parent is not None:
            self._leave(element)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "title" and not self.title:
            self.title = " ".join(data.split())
        elif not self.at.left_out:
            self._text.append(data)
            self._linked &= self.at.in_link or data.isspace()


Tree = list  # [name, [child trees]]


def folded(page: Page) -> tuple[Tree, list[str], dict[int, int]]:
    """The page's tree with repeated siblings as one node, the text of each node in the order
    of the tree, and the node's number for each element (by ``id``)."""
    texts: dict[int, list[str]] = {}
    for element, text, _ in page.blocks:
        texts.setdefault(id(element), []).append(text)
    joined: list[str] = []
    number: dict[int, int] = {}

    def fold(alike: list[Element], depth: int) -> Tree:
        for element in alike:
            number[id(element)] = len(joined)
        joined.append("\n".join(t for e in alike for t in texts.get(id(e), ())))
        kinds: dict[tuple, list[Element]] = {}
        waiting = [c for e in alike for c in e.children]
        while waiting:
            inner = []
            for child in waiting:
                kinds.setdefault((child.name, *sorted({c.name for c in child.children})), []).append(child)
                if depth >= DEEPEST:
                    inner += child.children
            waiting = inner
        if depth >= DEEPEST:
            for same in kinds.values():
                for element in same:
                    element.children = []
        return [alike[0].name, [fold(same, depth + 1) for same in kinds.values()]]

    return fold([page.root], 0), joined, number


def matched(a: Tree, b: Tree) -> tuple[int, list]:
    """How many nodes of two trees match in order, and which children do, in turn, as
    ``(child of a, child of b, their matches)``. Nodes with different names don't match."""
    if a[0] != b[0]:
        return 0, []
    left, right = a[1], b[1]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    inner: dict[tuple[int, int], tuple[int, list]] = {}
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            count = 0
            if x[0] == y[0]:
                inner[i, j] = matched(x, y)
                count = inner[i, j][0]
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + count)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j, inner[i, j][1]))
    return 1 + best[-1][-1], pairs[::-1]


def _size(tree: Tree) -> int:
    return 1 + sum(map(_size, tree[1]))


def _starts(tree: Tree, at: int) -> list[int]:
    """The numbers of a node's children; ``at`` is the node's own."""
    starts, at = [], at + 1
    for child in tree[1]:
        starts.append(at)
        at += _size(child)
    return starts


def merged(a: Tree, b: Tree) -> tuple[Tree, list[tuple[int | None, int | None]]]:
    """Both trees as one: nodes that match are one node, the others stay beside them. With the
    numbers that each of its nodes has in ``a`` and ``b``."""
    origin: list[tuple[int | None, int | None]] = []

    def copy(tree: Tree, at: int, side: int) -> Tree:
        origin.extend((at + k, None) if side == 0 else (None, at + k) for k in range(_size(tree)))
        return tree

    def join(x: Tree, at_x: int, y: Tree, at_y: int, pairs: list) -> Tree:
        origin.append((at_x, at_y))
        of_x, of_y, children = _starts(x, at_x), _starts(y, at_y), []
        i = j = 0
        for next_i, next_j, inner in [*pairs, (len(x[1]), len(y[1]), None)]:
            children += [copy(x[1][k], of_x[k], 0) for k in range(i, next_i)]
            children += [copy(y[1][k], of_y[k], 1) for k in range(j, next_j)]
            if inner is not None:
                children.append(join(x[1][next_i], of_x[next_i], y[1][next_j], of_y[next_j], inner))
            i, j = next_i + 1, next_j + 1
        return [x[0], children]

    return join(a, 0, b, 0, matched(a, b)[1]), origin


SPANS = ("low", "high", "title_low", "title_high")


def _joined(a: dict, b: dict) -> dict:
    """Two wrappers as one: the least and greatest hash of each node's texts and titles."""
    if a["tree"] == b["tree"]:
        tree, origin = a["tree"], [(k, k) for k in range(len(a["low"]))]
    else:
        both, origin = merged(json.loads(a["tree"]), json.loads(b["tree"]))
        tree = json.dumps(both)
    spans = {}
    for name in SPANS:
        pick = max if name.endswith("high") else min
        spans[name] = [pick(s[name][k] for s, k in ((a, i), (b, j)) if k is not None) for i, j in origin]
    return {"host": a["host"], "tree": tree, **spans}


def _join_host(rows: pa.Table) -> pa.Table:
    layouts: dict[str, dict] = {}
    for row in rows.select(_WRAPPER.names).to_pylist():
        tree = row["tree"]
        layouts[tree] = _joined(layouts[tree], row) if tree in layouts else row
    whole = reduce(_joined, [layouts[t] for t in sorted(layouts, key=lambda t: (-len(t), t))])
    return pa.Table.from_pylist([whole], schema=_WRAPPER)


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host and layout of a batch of pages."""
    for batch in in_parts(batches, "html"):
        found: dict[tuple[str, str], dict] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = Page(html)
            tree, texts, _ = folded(page)
            hashes = [text_hash(t) for t in texts]
            title = [text_hash(page.title or "\n".join(texts))] * len(texts)
            row = {"host": host, "tree": json.dumps(tree), "low": hashes, "high": hashes,
                   "title_low": title, "title_high": title}
            key = host, row["tree"]
            found[key] = _joined(found[key], row) if key in found else row
        yield pa.RecordBatch.from_pylist(list(found.values()), schema=_WRAPPER)


def host_of(url: Column) -> Column:
    """The host of a web address in lower case; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def induce(pages: DataFrame) -> DataFrame:
    """``host, tree, constant``: for each host with template text its wrapper, and per node the
    hash of its text where that is the same on all pages (of two titles or more), else null."""
    located = pages.select(host_of(F.col("url")).alias("host"), "html").where("host IS NOT NULL AND html IS NOT NULL")
    layouts = located.mapInArrow(_layouts, WRAPPER)
    # A large host's layouts are merged in parts first.
    parts = layouts.groupBy("host", F.pmod(F.xxhash64("tree"), F.lit(32)).alias("part")).applyInArrow(_join_host, WRAPPER)
    wrappers = parts.groupBy("host").applyInArrow(_join_host, WRAPPER)
    nodes = F.arrays_zip(*SPANS)
    same = F.transform(nodes, lambda n: F.when(
        (n["low"] == n["high"]) & (n["title_low"] != n["title_high"]) & (n["low"] != text_hash("")), n["low"]))
    return wrappers.select("host", "tree", same.alias("constant")).where(
        F.exists("constant", lambda c: c.isNotNull()))


def content(html: str | None, tree: Tree | None = None, constant: list[int | None] = ()) -> str:
    """The main text of a page, given its host's wrapper if there is one."""
    page = Page(html or "")
    blocks = page.blocks
    if any(e.article for e, _, _ in blocks):
        blocks = [b for b in blocks if b[0].article]
    else:  # lists of links are menus
        blocks = [b for b in blocks if not b[2] or b[0].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")]
    if tree is not None:
        own, texts, number = folded(page)
        of_wrapper = {j: i for i, j in merged(tree, own)[1] if i is not None and j is not None}
        fixed = {j for j, i in of_wrapper.items() if constant[i] is not None and constant[i] == text_hash(texts[j])}
        blocks = [b for b in blocks if number.get(id(b[0])) not in fixed] or blocks
    return "\n".join(text for _, text, _ in blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees: dict[str, Tree] = {}
    for batch in in_parts(batches, "html"):
        texts = []
        for html, tree, constant in zip(*(batch[c].to_pylist() for c in ("html", "tree", "constant"))):
            if tree is not None and tree not in trees:
                trees = {tree: json.loads(tree)}
            texts.append(content(html, trees.get(tree), constant))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page (``page_id, url, html``)."""
    pages = pages.select("page_id", "url", "html")
    wrappers = stored(induce(pages), "main_text/wrappers")
    joined = pages.withColumn("host", host_of(F.col("url"))).join(wrappers, "host", "left")
    kinds = dict(pages.dtypes)
    return joined.select("page_id", "url", "html", "tree", "constant").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url string, text string")
