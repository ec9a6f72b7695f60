"""The main text of web pages by boosted trees over the nodes of the page.

A page is read into a tree of block elements.  Each node is described by its depth, the density of
text in its subtree, its share of link text, its place among its siblings and the words in its tag,
class and id.  Boosted trees give every node the log odds of being main text, and one pass over the
tree picks the best consistent choice: below a dropped node everything is dropped, and only inside
main text can single parts be cut out.

The trees learn from pages of the table itself.  Elements that name their role (``article``, ``nav``,
class ``ad`` and so on) are the examples; in half of the examples the name is hidden, so that the
trees also learn what main text looks like without it.  Each page is also learned from with line breaks
in place of its paragraphs, since many pages part their text that way.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.trees import BoostedTrees

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?/]?[a-zA-Z][^\s<>/\"']*(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>",
    re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s>/\"']*)")
NAMES = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PARAGRAPH = re.compile(r"</?p(?:\s[^>]*)?>", re.I)

# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
    "tfoot tr td th caption blockquote pre figure figcaption nav header footer aside form fieldset "
    "address details summary dialog menu hr button label title".split())
# A start tag of these closes an open element of the same kind.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "p": {"p"}}
VOID = frozenset({"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "col"})
# Words in tags, classes and ids that name page furniture or main text.
FURNITURE = frozenset(
    "head nav navbar navigation menu header footer aside sidebar form ad ads advert adverts "
    "advertisement banner promo promotion sponsor sponsored comment comments reply replies respond "
    "discussion cookie cookies consent notice notices alert popup modal newsletter subscribe share "
    "sharing social related recommended breadcrumb breadcrumbs pagination pager widget button dialog "
    "masthead toolbar login signup search copyright legal disclaimer tags label fieldset".split())
MAIN = frozenset("article main content post entry story articlebody text body-text".split())
# Tags that mean furniture whatever else the element is called.
NEVER = frozenset("head nav footer aside menu fieldset button label dialog".split())
# Names of what readers wrote, never main text either.
READERS = frozenset("comment comments reply replies respond discussion".split())
# Names such as no-sidebar or comments-open tell what stands beside an element, not what it is.
LAYOUT = re.compile(r"\b(?:no|has|with|without|hide)[-_]+[a-z]+|\b[a-z]+[-_]+(?:open|closed|enabled|off)\b")

FEATURES = ["furniture", "main", "depth", "chars", "density", "links", "place", "siblings", "stops",
            "words_per_block", "heading", "paragraphs"]


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    furniture: bool = False
    main: bool = False
    barred: bool = False  # nothing below can be main text
    place: int = 0
    children: int = 0
    parts: list[str | int] = field(default_factory=list)  # text, or the number of a child
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    blocks: int = 0
    nodes: int = 1
    paragraphs: int = 0
    mains: int = 0  # elements below that are named for main text


def _role(tag: str, named: str) -> tuple[bool, bool, bool]:
    """Whether an element's names mean furniture, main text, and something that is never main text.

    A name with any furniture word means furniture, such as related-content.  Where one name means
    furniture and another main text, the look decides.
    """
    names = [set(re.split(r"[^a-z]+", name)) for name in [tag, *LAYOUT.sub("", named).split()]]
    furniture = any(words & FURNITURE for words in names)
    main = any(words & MAIN and not words & FURNITURE for words in names)
    never = tag in NEVER or any(words & READERS for words in names)
    if furniture and main and not never:
        return False, False, False
    return furniture, main and not never, never


def parse(page: str | None) -> list[Node]:
    """Block elements of a page in page order; the first is a root above all others.

    Scripts, styles, comments and form fields hold no text.  Missing end tags are closed where the
    parent ends or a new block begins.
    """
    nodes = [Node("", -1, 0)]
    open_, at, in_link = [0], 0, 0
    page = page or ""

    def add(text: str) -> None:
        if text:
            node = nodes[open_[-1]]
            node.parts.append(text)
            if not text.isspace():
                node.chars += len(text)
                node.link_chars += len(text) * (in_link > 0)
                node.stops += text.count(". ") + text.count(", ") + text.rstrip().endswith(".")

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        found = TAG.match(m[0])
        if m[1] or not found:
            continue
        end, tag = found[1], found[2].lower()
        if tag == "a":
            in_link = 0 if end else 1
        if tag not in BLOCKS:
            if tag == "br":
                nodes[open_[-1]].parts.append(" ")
            continue
        if end:
            for k in range(len(open_) - 1, 0, -1):
                if nodes[open_[k]].tag == tag:
                    del open_[k:]
                    break
            continue
        top = nodes[open_[-1]].tag
        if top == "p" or top in SELF_CLOSING.get(tag, ()):
            open_.pop()
        parent = open_[-1]
        named = "" if tag in ("html", "body") else " ".join(NAMES.findall(m[0])).lower()
        furniture, main, barred = _role(tag, named)
        nodes.append(Node(tag, parent, len(open_), furniture, main, barred, nodes[parent].children))
        nodes[parent].children += 1
        nodes[parent].parts.append(len(nodes) - 1)
        if tag not in VOID:
            open_.append(len(nodes) - 1)
    add(page[at:])
    for k in range(len(nodes) - 1, 0, -1):  # sums over subtrees
        n, up = nodes[k], nodes[nodes[k].parent]
        n.blocks += n.chars > 0 and not n.blocks
        n.paragraphs += n.tag == "p"
        # A form or widget around the whole page is no furniture.
        n.barred |= n.furniture and not n.mains
        n.mains += n.main
        for name in ("chars", "link_chars", "stops", "blocks", "nodes", "paragraphs", "mains"):
            setattr(up, name, getattr(up, name) + getattr(n, name))
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node but the root, in the order of FEATURES."""
    return np.array([(
        n.furniture, n.main, n.depth, np.log1p(n.chars), n.chars / n.nodes,
        n.link_chars / max(1, n.chars), n.place / max(1, nodes[n.parent].children - 1),
        nodes[n.parent].children, 100 * n.stops / max(20, n.chars), n.chars / max(1, n.blocks),
        n.tag in ("h1", "h2", "h3"), n.paragraphs) for n in nodes[1:]],
        float).reshape(-1, len(FEATURES))


def choose(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Nodes whose own text is main text, by the choice with the largest sum of log odds.

    A node is main text, dropped, or a frame whose children decide for themselves; a barred one is always
    dropped.  Children of
    dropped nodes are dropped; children of main text are main text or dropped.  Only nodes with text
    of their own gain anything by their choice.
    """
    n = len(nodes)
    keep, drop, frame = np.zeros(n), np.zeros(n), np.zeros(n)
    for k in range(n - 1, -1, -1):
        own = odds[k - 1] if k else 0.0
        keep[k] += own
        drop[k] -= own
        frame[k] -= any(isinstance(p, str) and not p.isspace() for p in nodes[k].parts) * 1e3
        if nodes[k].barred:
            keep[k] = frame[k] = -np.inf
        if k:
            up = nodes[k].parent
            keep[up] += max(keep[k], drop[k])
            drop[up] += drop[k]
            frame[up] += max(keep[k], drop[k], frame[k])
    state = ["frame"] * n
    for k in range(n):
        above = state[nodes[k].parent] if k else "frame"
        options = {"drop": drop[k]}
        if above != "drop":
            options["keep"] = keep[k]
        if above == "frame":
            options["frame"] = frame[k]
        state[k] = max(options, key=options.get)
    return [s == "keep" for s in state]


def blocks_of(nodes: list[Node], chosen: list[bool]) -> list[str]:
    """Text of the chosen nodes in page order, one string per block, white space made even."""
    found: list[str] = []
    stack: list[tuple[int, int]] = [(0, 0)]
    text: list[str] = []

    def close() -> None:
        block = " ".join(entities.unescape("".join(text)).split())
        if block:
            found.append(block)
        text.clear()

    while stack:
        k, at = stack.pop()
        parts = nodes[k].parts
        while at < len(parts) and isinstance(parts[at], str):
            if chosen[k]:
                text.append(parts[at])
            at += 1
        close()
        if at < len(parts):
            stack += [(k, at + 1), (parts[at], 0)]
    return found


def examples(page: str | None) -> list[tuple[float, ...]]:
    """Features and label of the nodes whose role is named by themselves or an ancestor."""
    page = page or ""
    return _examples(page) + _examples(PARAGRAPH.sub("<br>", page))


def _examples(page: str) -> list[tuple[float, ...]]:
    nodes = parse(page)
    hidden = zlib.crc32(page.encode("utf-8", "replace"))
    role: list[int | None] = [None]
    for n in nodes[1:]:
        above = role[n.parent]
        role.append(0 if n.furniture or above == 0 else 1 if n.main or above == 1 else None)
    rows = []
    for k, x in enumerate(node_features(nodes), 1):
        if role[k] is not None and nodes[k].chars:
            if (hidden >> k % 32) % 2:
                x[:2] = 0
            rows.append((*x, role[k]))
    return rows


def train(pages: DataFrame, html_col: str = "html", fit_pages: int = 1500) -> BoostedTrees:
    """Fit the trees on about ``fit_pages`` pages, picked by a hash of the page; fewer are used whole."""
    share = min(1.0, fit_pages / max(1, pages.count()))
    picked = pages.select(F.col(html_col).alias("html")).where(
        F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([r for page in b["html"] for r in examples(page)],
                               columns=[*FEATURES, "label"])

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", label int"
    return BoostedTrees.fit(picked.mapInPandas(rows, schema).checkpoint(eager=True), FEATURES,
                            "label")


def main_text(page: str | None, trees: BoostedTrees) -> str:
    """Main text of one page: its blocks joined by an empty line, empty if there is none."""
    nodes = parse(page)
    if len(nodes) == 1:  # no block element at all: plain text
        return "\n\n".join(blocks_of(nodes, [True]))
    x = node_features(nodes)
    # Names that only mean furniture outweigh the look; where names disagree, the look decides.
    odds = np.clip(trees.log_odds(x), -4, 4) - 8 * x[:, 0]
    return "\n\n".join(blocks_of(nodes, choose(nodes, odds)))


def with_main_text(pages: DataFrame, trees: BoostedTrees, html_col: str = "html",
                   out_col: str = "text") -> DataFrame:
    """Add the main text of every page in ``out_col``.  A null page gives an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def text(page: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, shared.value) for p in page], dtype="object")

    return pages.withColumn(out_col, text(F.col(html_col).cast("string")))
