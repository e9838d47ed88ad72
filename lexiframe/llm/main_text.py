"""Main text of web pages by wrapper induction.

Pages of one host are made from one template. Their DOM trees are aligned by
simple tree matching: a node whose text is the same on the aligned pages is part
of the template, one whose text differs is a slot for content. The host's content is the
innermost element that holds all of the varying text, without the blocks that never
vary. Where pages declare an article, it is taken whole. Trees are
compared in small groups of a host's pages, dealt by a hash, and what the groups
find is summed per host, so a host with very many pages needs no task of its own.

Parts that the markup names as menus, headers, footers, notices, adverts, forms
or comments never count. A page that can't be compared, or that lacks its host's
content element, is judged by its own markup and text alone.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that hold no text to read.
_RAW = frozenset("script style template noscript textarea title iframe svg".split())
#: Elements that stand beside the content.
_ASIDE = frozenset("nav header footer aside form menu button select dialog head".split())
#: Words of class, id and role attributes that name a part beside the content.
_BESIDE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal nav navbar "
    "navigation newsletter notice popup promo related replies respond share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that can hold a whole article.
_CONTAINERS = frozenset("html article main section div center td".split())
#: Start tags that end an open element of the listed kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# A quote opens a value only after "="; a tag that never ends is text, and stops at the next "<".
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[\"'=])*+)>|<[!?][^<>]*>", re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_DEEPEST = 150  # elements nested deeper count as part of the one above them
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


@dataclass(slots=True)
class Node:
    """An element; ``parts`` are its texts and child elements in page order.

    ``names`` are the words of its class, id and role, ``whole`` these names uncut.
    """

    tag: str
    names: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)
    whole: frozenset[str] = frozenset()

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    @property
    def label(self) -> str:
        return ".".join([self.tag, *sorted(n for n in self.names if n.isalpha())])

    @property
    def is_beside(self) -> bool:
        return self.tag in _ASIDE or not self.names.isdisjoint(_BESIDE)


def parse(html: str) -> Node:
    """The DOM tree of a page, with missing end tags supplied where HTML implies them."""
    root = Node("html")
    stack, tags, at = [root], ["html"], 0

    def close(depth: int) -> None:
        deep = len(stack) > _DEEPEST
        del stack[depth:], tags[depth:]
        if deep:
            stack[-1].parts.append(Node("div"))

    while match := _TOKEN.search(html, at):
        if match.start() > at:
            stack[-1].parts.append(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if depth := next((i for i in range(len(tags) - 1, 0, -1) if tags[i] == tag), 0):
                close(depth)
            continue
        if tag in ("html", "body"):
            continue
        if tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        closes = {"p"} if tag in _ENDS_P else _ENDS.get(tag, ())
        while closes:
            depth = next((i for i in range(len(tags) - 1, 0, -1) if tags[i] in closes or tags[i] not in _INLINE and tags[i] != "p"), 0)
            if not depth or tags[depth] not in closes:
                break
            close(depth)
        whole = {w for m in _ATTRIBUTE.finditer(match[3]) for w in (m[2] or m[3] or m[4] or "").lower().split()} if match[3] else set()
        node = Node(tag, frozenset(w for name in whole for w in re.split("[_-]+", name) if w), whole=frozenset(whole))
        stack[-1].parts.append(node)
        if tag not in _VOID and not match[3].endswith("/"):
            stack.append(node if len(stack) < _DEEPEST else stack[-1])
            tags.append(tag)
    stack[-1].parts.append(html[at:])
    _free_wrappers(root)
    return root


def _free_wrappers(root: Node) -> None:
    """Take the names of parts beside the content from elements that hold the content.

    These are articles themselves, what stands around the longest one, and what
    holds over nine tenths of the page's text. Comments are often articles too, so
    an article alone doesn't free the part around it. Within the longest article, only a
    whole name marks a part beside the content: a notice board is no notice.
    """
    sizes: dict[int, int] = {}
    longest: tuple[int, list[Node]] = (0, [])

    def weigh(node: Node, above: list[Node]) -> int:
        nonlocal longest
        way = [*above, node]
        sizes[id(node)] = size = sum(len(p.strip()) if isinstance(p, str) else weigh(p, way) for p in node.parts)
        if _is_declared(node) and size > longest[0]:
            longest = size, way
        return size

    def free(node: Node, inside: bool) -> None:
        if _is_declared(node) or id(node) in around or 10 * sizes[id(node)] > 9 * sizes[id(root)]:
            node.names -= _BESIDE
            node.tag = "div" if node.tag in _ASIDE else node.tag
        elif inside and node.whole.isdisjoint(_BESIDE):
            node.names -= _BESIDE
        inside = inside or bool(longest[1]) and node is longest[1][-1]
        for child in node.children:
            free(child, inside)

    weigh(root, [])
    around = set(map(id, longest[1]))
    free(root, False)


def blocks(node: Node) -> list[str]:
    """The blocks of text below a node, without the parts beside the content."""
    found, line = [], []

    def walk(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, str):
                line.append(part)
            elif part.tag in _INLINE and not part.is_beside:
                if part.tag == "br":
                    line.append(" ")
                walk(part)
            else:
                flush()
                if not part.is_beside:
                    walk(part)
                    flush()

    def flush() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            found.append(text)
        line.clear()

    walk(node)
    flush()
    return found


def _own_text(node: Node) -> str:
    return " ".join(unescape("".join(p for p in node.parts if isinstance(p, str))).split())


def _mark(text: str) -> str:
    """Length and checksum of a text."""
    return f"{len(text)}:{zlib.crc32(text.encode(errors='replace'))}" if text else ""


def match_trees(a: Node, b: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: the most nodes that two trees share in order; collects them in ``pairs``."""
    if a.label != b.label:
        return 0
    x, y = a.children, b.children
    sizes, inner = [[0] * (len(y) + 1) for _ in range(len(x) + 1)], {}
    for i, left in enumerate(x, 1):
        for j, right in enumerate(y, 1):
            inner[i, j] = own = []
            matched = match_trees(left, right, own)
            sizes[i][j] = max(sizes[i - 1][j], sizes[i][j - 1], sizes[i - 1][j - 1] + matched)
    if pairs is not None:
        pairs.append((a, b))
        i, j = len(x), len(y)
        while i and j:
            if sizes[i][j] == sizes[i - 1][j]:
                i -= 1
            elif sizes[i][j] == sizes[i][j - 1]:
                j -= 1
            else:
                pairs += inner[i, j]
                i, j = i - 1, j - 1
    return sizes[-1][-1] + 1


def _skeleton(node: Node) -> Node:
    """The tree of block elements, where a run of like siblings is one node with all their text."""
    slim = Node(node.tag, node.names, [])
    for part in node.parts:
        if isinstance(part, str) or part.tag in _INLINE:
            slim.parts.append(part if isinstance(part, str) else " ".join(blocks(part)))
        elif part.is_beside:
            continue
        elif (last := slim.children[-1:]) and last[0].label == part.label:
            last[0].parts += _skeleton(part).parts
        else:
            slim.parts.append(_skeleton(part))
    return slim


def _paths(node: Node, above: str = "") -> Iterator[tuple[str, Node]]:
    """Every element that isn't beside the content, with the labels that lead to it."""
    path = f"{above}/{node.label}"
    yield path, node
    for child in node.children:
        if not child.is_beside:
            yield from _paths(child, path)


def _is_declared(node: Node) -> bool:
    return node.tag in ("article", "main") or "articlebody" in node.names


def outline(node: Node) -> list:
    """A tree as nested lists, its texts replaced by checksum and length."""
    return [node.tag, sorted(node.names), _mark(_own_text(node)), [outline(c) for c in node.children]]


def _from_outline(parts: list) -> Node:
    tag, names, text, children = parts
    return Node(tag, frozenset(names), [text, *map(_from_outline, children)])


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outlines = [json.dumps(outline(_skeleton(parse(html)))) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("key"), pa.array(outlines, pa.string())], names=["host", "key", "outline"])


def compare_pages(pages: pd.DataFrame) -> pd.DataFrame:
    """Align a group's pages with its first one; how much text varies below each container.

    Texts that are the same on all of the group's different pages are returned as ``constant``.
    """
    trees = [_from_outline(json.loads(page)) for page in dict.fromkeys(pages["outline"])]
    nodes = list(_paths(trees[0]))
    varying = dict.fromkeys((id(node) for _, node in nodes), 0)
    same = Counter()
    for other in trees[1:]:
        pairs: list[tuple[Node, Node]] = []
        match_trees(trees[0], other, pairs)
        for a, b in pairs:
            if (text := _own_text(a)) != (there := _own_text(b)):
                varying[id(a)] += sum(int(t.partition(":")[0] or 0) for t in (text, there))
            else:
                same[id(a)] += 1
    constant = sorted({_own_text(node) for _, node in nodes if same[id(node)] == len(trees) - 1 > 0} - {""})
    for _, node in reversed(nodes):
        varying[id(node)] += sum(varying.get(id(child), 0) for child in node.children)
    rows = [(pages["host"].iloc[0], path, path.count("/"), _is_declared(node), varying[id(node)], constant if path.count("/") == 1 else None) for path, node in nodes if node.tag in _CONTAINERS and varying[id(node)]]
    return pd.DataFrame(rows, columns=["host", "path", "depth", "declared", "varying", "constant"])


def _weight(node: Node) -> int:
    return sum(map(len, blocks(node)))


def extract(html: str, content: str | None = None, constant: Container[str] = ()) -> str:
    """The main text of a page.

    ``content`` is the path of its host's content element and ``constant`` marks the blocks
    that all of the host's pages have; those count only where no article is declared.
    """
    nodes = list(_paths(parse(html)))
    found = [node for path, node in nodes if path == content]
    if not found and (declared := [path for path, node in nodes if _is_declared(node)]):
        top = min(declared, key=lambda path: path.count("/"))
        found = [node for path, node in nodes if path == top]
    if not found:
        found = [nodes[0][1]]
        while heavy := [c for c in found[0].children if c.tag in _CONTAINERS and not c.is_beside and 10 * _weight(c) > 9 * _weight(found[0])]:
            found = heavy
    template = () if any(map(_is_declared, found)) else constant
    return "\n\n".join(block for node in found for block in blocks(node) if _mark(block) not in template)


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", group: int = 16) -> DataFrame:
    """Replace the html of every page by ``text``, its main text.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by an empty line. Groups hold about ``group`` pages of a
    host. Its content element is the innermost container with all of the
    varying text, or the outermost article or main element with nine tenths of it. Null
    and empty pages have an empty text. Pages may be broken, nested to any depth or very
    long. Repeated rows all stay; copies of a page say nothing about its template.
    """
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    hosts = pages.where(F.col(html).isNotNull() & (host != "")).select(host.alias("host"), F.xxhash64("*").alias("key"), F.col(html).alias("html"))
    dealt = hosts.mapInArrow(_outlines, "host string, key bigint, outline string")
    sizes = hosts.groupBy("host").agg(F.ceil(F.count("*") / group).alias("groups"))
    compared = (
        dealt.join(sizes, "host")
        .withColumn("part", F.pmod("key", "groups"))
        .select("host", "part", "outline")
        .repartition("host", "part")
        .groupBy("host", "part")
        .applyInPandas(compare_pages, "host string, path string, depth int, declared boolean, varying bigint, constant array<string>")
    )
    compared = compared.checkpoint()
    paths = compared.groupBy("host", "path", "depth", "declared").agg(F.sum("varying").alias("varying"))
    whole = compared.where("constant is not null").groupBy("host").agg(F.sum("varying").alias("whole"), F.count("*").alias("groups"))
    inner = F.struct("declared", F.when(F.col("declared"), -F.col("depth")).otherwise(F.col("depth")), "path")
    holds = F.col("varying") >= F.when(F.col("declared"), 0.9 * F.col("whole")).otherwise(F.col("whole"))
    content = paths.join(whole, "host").where(holds).groupBy("host").agg(F.max(inner)["path"].alias("_content"))
    repeated = compared.select("host", F.explode("constant").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n")).join(whole, "host").where("n = groups")
    constant = repeated.groupBy("host").agg(F.collect_list("text").alias("_constant"))
    template = content.join(constant, "host", "left").checkpoint()

    pages = pages.drop("text")
    rest = [f for f in pages.schema.fields if f.name != html]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (html, "_content", "_constant")), strict=True)
            texts = [extract(page, content, constant or ()) if page else "" for page, content, constant in rows]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string())], names=[*(f.name for f in rest), "text"])

    joined = pages.withColumn("_host", host).join(template.withColumnRenamed("host", "_host"), "_host", "left").drop("_host")
    return joined.mapInArrow(run, schema)
