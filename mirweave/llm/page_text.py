"""Main text of web pages, by removing what a site repeats on its pages.

Every element of a page outside running text gets a hash of its whole subtree. Spark counts
on how many pages of a host with different content each hash occurs. Subtrees that recur on
several of them are the site's template and are deleted, and so are elements that say themselves that
they are no part of the article. What is left is joined block by block.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirweave.llm.words import pieces, with_fields
from mirweave.session import materialise, run_dir, ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|iframe|svg|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a line of text. All others start a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold running text. Inside an article these are never taken for template.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dl dt dd table thead tbody tr td th figcaption".split())
#: Elements that are never part of an article.
ASIDE = set("head nav footer aside form button select dialog menu object canvas".split())
#: Words in class, id or role attributes that mark such an element.
ASIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
                  "complementary contentinfo cookie cookies consent disclaimer footer header menu nav navbar "
                  "navigation newsletter notice popup promo related search share sharing sidebar social "
                  "sponsor sponsored subscribe toolbar widget".split())
MARKS = re.compile(r"(?:\bclass|\bid|\brole)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements that an opening tag of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACE = re.compile(r"\s+")


class Node:
    """An element with its children, which are elements and pieces of text."""

    __slots__ = ("name", "marks", "children")

    def __init__(self, name: str, marks: str = ""):
        self.name, self.marks, self.children = name, marks, []


def parse(page: str) -> Node:
    """The element tree of a page. Unclosed elements end with the one around them."""
    root = Node("html")
    path, last = [root], 0
    for token in TOKEN.finditer(page):
        if token.start() > last:
            path[-1].children.append(html.unescape(page[last:token.start()]))
        last = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if token[2]:
            for i in range(len(path) - 1, 0, -1):
                if path[i].name == name:
                    del path[i:]
                    break
            continue
        if name not in INLINE:
            # A new block ends a paragraph, with whatever is left open inside it.
            for i in range(len(path) - 1, 0, -1):
                if path[i].name == "p" or path[i].name in CLOSES.get(name, ()):
                    del path[i:]
                    break
                if path[i].name not in INLINE:
                    break
        node = Node(name, " ".join(m[1] for m in MARKS.finditer(token[4] or "")))
        path[-1].children.append(node)
        if name not in VOID and not (token[4] or "").endswith("/"):
            path.append(node)
    # A tag that is cut off at the end of the page is no text.
    tail = re.sub(r"<[^<>]*\Z", "", page[last:])
    if tail:
        path[-1].children.append(html.unescape(tail))
    return root


def _aside(node: Node, inside: bool) -> bool:
    return node.name in ASIDE or node.name == "header" and not inside


def _marked(node: Node) -> bool:
    return bool(node.marks) and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", node.marks.lower()))


def content_holders(root: Node) -> set[int]:
    """Ids of the elements that hold the page's content, whatever their marks say.

    These are html, body, main and article, what is around them, and elements with more than
    half of the page's text outside links and side elements. If there is a main or article
    element, only the text inside counts.
    """
    nodes, above, inside = [root], [0], [False]
    for at, node in enumerate(nodes):
        for child in node.children:
            if not isinstance(child, str) and child.name != "a" and child.name not in ASIDE:
                nodes.append(child)
                above.append(at)
                inside.append(inside[at] or child.name in ("main", "article"))
    everywhere = not any(inside)
    length = [sum(len(c.strip()) for c in node.children if isinstance(c, str)) if everywhere or within else 0
              for node, within in zip(nodes, inside, strict=True)]
    holds = [node.name in ("html", "body", "main", "article") for node in nodes]
    for at in range(len(nodes) - 1, 0, -1):
        length[above[at]] += length[at]
        holds[above[at]] |= holds[at]
    return {id(node) for node, n, h in zip(nodes, length, holds, strict=True) if h or 2 * n > length[0]}


def subtrees(root: Node) -> Iterator[tuple[int, Node]]:
    """(hash, element) of every subtree that can be template, parents after their children."""
    path = [(root, iter(root.children), False, [root.name])]
    while path:
        node, children, inside, parts = path[-1]
        child = next(children, None)
        if isinstance(child, str):
            parts.append(SPACE.sub(" ", child).strip())
        elif child is not None:
            path.append((child, iter(child.children), inside or node.name in ("article", "main"), [child.name]))
        else:
            value = stable_hash("\x00".join(parts))
            path.pop()
            if path:
                path[-1][3].append(str(value))
            if node.name not in INLINE and not (inside and node.name in PROSE) and node.name not in ("article", "main"):
                yield value, node


def stable_hash(text: str) -> int:
    """A signed 64-bit hash that is equal in all processes."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def layout(page: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The blocks of text outside side elements, and which of them each subtree holds.

    A subtree is given as (hash, first block, block after the last one). Those that hold no
    block are left out, so what the fixed rules remove is neither counted nor looked up.
    """
    root = parse(page)
    blocks, spans = remaining_blocks(root)
    trees = []
    for value, node in subtrees(root) if blocks else ():
        first, end = spans.get(id(node), (0, 0))
        if first < end:
            trees.append((value, first, end))
    return blocks, trees


def main_text(page: str, template: set[int]) -> str:
    """Text of the blocks of one page that lie in no subtree of ``template``."""
    blocks, trees = layout(page)
    gone = {i for value, first, end in trees if value in template for i in range(first, end)}
    return "\n".join(text for i, text in enumerate(blocks) if i not in gone)


def remaining_blocks(root: Node) -> tuple[list[str], dict[int, tuple[int, int]]]:
    """Blocks outside side elements, and the range of blocks that each element's id stands for."""
    holders: set[int] | None = None
    blocks: list[str] = []
    spans: dict[int, tuple[int, int]] = {}
    line: list[str] = []

    def end_block() -> None:
        text = SPACE.sub(" ", "".join(line)).strip()
        if text:
            blocks.append(text)
        line.clear()

    # An explicit stack of iterators, as pages can be nested deeper than Python's calls.
    path = [(root, iter(root.children), False, 0)]
    while path:
        node, children, inside, first = path[-1]
        child = next(children, None)
        if child is None:
            if node.name not in INLINE:
                end_block()
                spans[id(node)] = first, len(blocks)
            path.pop()
            continue
        if isinstance(child, str):
            line.append(child)
            continue
        gone = _aside(child, inside)
        if not gone and _marked(child):
            holders = content_holders(root) if holders is None else holders
            gone = id(child) not in holders
        if child.name not in INLINE:
            end_block()
        elif child.name == "br" and not gone:
            line.append(" ")
        if not gone:
            path.append((child, iter(child.children), inside or child.name in ("article", "main"), len(blocks)))
    return blocks, spans


def host(url: Column) -> Column:
    """Host of a URL in lower case, or an empty string."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", fewest: int = 3) -> DataFrame:
    """Text and n_chars of every page, in place of its source; other columns stay.

    A subtree is template if it occurs on at least ``fewest`` pages of a host that differ in
    the text outside their side elements, however many pages the host has. Copies of one
    article count once, so they do not make its text a template. Pages without a URL count as
    one host. A null or empty page gives an empty text. Columns named text or n_chars are
    replaced.

    Pages are parsed once. Their blocks are written with the range of blocks of each subtree,
    so that templates are counted and removed without the page sources.
    """
    spark = pages.sparkSession
    ship_package(spark)
    kept = [c for c in pages.columns if c not in ("text", "n_chars", page)]

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_type = pa.list_(pa.string())
        tree_type = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))
        for batch in pieces(batches, "page"):
            found = [layout(content or "") for content in batch["page"].to_pylist()]
            trees = [[dict(zip(("subtree", "first", "end"), tree, strict=True)) for tree in t] for _, t in found]
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], batch["host"], batch["id"], pa.array([stable_hash("\n".join(b)) for b, _ in found], pa.int64()),
                 pa.array([b for b, _ in found], block_type), pa.array(trees, tree_type)],
                names=["rest", "host", "id", "content", "blocks", "trees"])

    folder = run_dir(spark, "page_text")
    source = pages.select(F.struct(*kept).alias("rest"), host(F.col(url)).alias("host"),
                          F.xxhash64(host(F.col(url)), F.col(page)).alias("id"), F.col(page).alias("page"))
    schema = with_fields(source.drop("page").schema, "content long, blocks array<string>, "
                         "trees array<struct<subtree: long, first: int, end: int>>")
    laid_out = materialise(source.mapInArrow(lay_out, schema), os.path.join(folder, "blocks"))
    found = laid_out.select("host", "id", "content", F.explode("trees").alias("tree")) \
        .select("host", "id", "content", "tree.*")
    repeated = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count() \
        .filter(F.col("count") >= fewest).select("host", "subtree")
    # Written and read back, so that Spark knows their sizes and broadcasts them only while small.
    repeated = materialise(repeated, os.path.join(folder, "repeated"))
    templates = found.join(repeated, ["host", "subtree"], "left_semi") \
        .groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("gone"))
    templates = materialise(templates, os.path.join(folder, "templates"))
    left = F.expr("filter(blocks, (b, i) -> not exists(gone, g -> g.first <= i and i < g.end))")
    text = F.array_join(F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(left), "\n")
    return laid_out.select("rest", "id", "blocks").join(templates, "id", "left") \
        .select("rest", text.alias("text")) \
        .select(*(F.col("rest")[c].alias(c) for c in kept), "text", F.length("text").cast("long").alias("n_chars"))
