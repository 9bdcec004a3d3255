"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block element and every block of text is a node that belongs to the
article or not. Unary potentials weigh what a node looks like, parent-child
potentials how likely an element's label passes on to a child of its kind.
Sum-product messages run from the leaves to the root and back and give each
node's exact marginal. All pages of a batch are solved together, depth by depth.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.page_regions import labelled_pages

BLOCK_TAGS = frozenset(
    "html body article aside main section nav header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody "
    "tfoot tr td th form fieldset blockquote pre figure figcaption address details summary dialog hgroup center menu".split())
UNSEEN_TAGS = frozenset("script style noscript template head title svg math iframe object select textarea button canvas audio video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An element that opens closes an open one of these kinds first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table html body".split())
HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
FEATURES = 1 << 13
KINDS = 64
TEXT = "#text"
# Features of elements with longer names are not kept for the next element.
CACHED_CHARS = 200


class Page(NamedTuple):
    parent: list[int]  # -1 for the root
    kind: list[int]
    features: list[tuple[int, ...]]
    label: list[int]  # 1 article, 0 other, -1 not labelled
    blocks: list[tuple[int, str]]  # node and text of each block of text, in page order


def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


@lru_cache(maxsize=20_000)
def _element_features(tag: str, names: str) -> tuple[int, ...]:
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return tuple({_bucket(f"tag {tag}", FEATURES), *(_bucket(f"name {w.removesuffix('s')}", FEATURES) for w in words)})


@lru_cache(maxsize=1000)
def _text_features(size: int, link_tenths: int) -> tuple[int, ...]:
    return _bucket(f"size {size}", FEATURES), _bucket(f"links {link_tenths}", FEATURES)


class Unseen(NamedTuple):
    """An open element whose content is not shown."""

    tag: str
    # What the parser held before the first block element inside; None as long as there is none.
    before: tuple[list[tuple[str, int]], int, int, list[str], int, bool, int] | None


class PageParser(HTMLParser):
    """Builds the node tree of a page; inline elements belong to their block of text.

    An element that is not shown may lack its end tag, which only the rest of
    the page tells. A block element inside is therefore read as if the unseen
    one had ended before it, and taken back if the end tag comes after all.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([-1], [_bucket("root", KINDS)], [()], [-1], [])
        self.open: list[tuple[str, int]] = [("", 0)]  # tag and node of the open block elements
        self.unseen: list[Unseen] = []
        self.text: list[str] = []
        self.link, self.link_size = False, 0
        self.hidden: set[int] = set()  # nodes whose text is not shown

    def _node(self, kind: str, features: tuple[int, ...], label: int) -> int:
        parent = self.open[-1][1]
        self.page.parent.append(parent)
        self.page.kind.append(_bucket(kind, KINDS))
        self.page.features.append(features)
        self.page.label.append(self.page.label[parent] if label < 0 else label)
        return len(self.page.parent) - 1

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and self.open[-1][1] not in self.hidden:
            features = _text_features(len(text).bit_length(), min(10, 10 * self.link_size // len(text)))
            self.page.blocks.append((self._node(TEXT, features, -1), text))
        self.text, self.link_size = [], 0

    def _close(self, depth: int) -> None:
        self.end_block()
        del self.open[depth:]
        self.link = False

    def _hidden(self) -> bool:
        return bool(self.unseen) and self.unseen[-1].before is None

    def _assume_end(self) -> None:
        """Go on as if all unseen elements had ended."""
        nodes, blocks, text = len(self.page.parent), len(self.page.blocks), self.text
        before = list(self.open), nodes, blocks, text, len(text), self.link, self.link_size
        for i in range(len(self.unseen) - 1, -1, -1):
            if self.unseen[i].before:
                break
            self.unseen[i] = Unseen(self.unseen[i].tag, before)

    def _end_unseen(self, at: int) -> None:
        """Take back what was read since the unseen element `at` began."""
        before = self.unseen[at].before
        del self.unseen[at:]
        if before:
            self.open, nodes, blocks, self.text, pieces, self.link, self.link_size = before
            for values in self.page[:4]:
                del values[nodes:]
            del self.page.blocks[blocks:], self.text[pieces:]
            self.hidden = {node for node in self.hidden if node < nodes}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen and self.unseen[-1].tag == "head" and tag not in HEAD_TAGS:
            self.unseen.pop()
        if tag == "body":
            self.unseen.clear()
        if tag in UNSEEN_TAGS:
            if tag in ("button", "select") and self.unseen and self.unseen[-1].tag == tag:  # they can't hold their own kind
                self.unseen.pop()
            self.unseen.append(Unseen(tag, None))
            return
        if self._hidden():
            if tag not in BLOCK_TAGS:
                return
            self._assume_end()
        if tag == "br":
            self.text.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag == "a":
            self.link = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in CLOSES.get(tag, ()):
                    self._close(depth)
                elif self.open[depth][0] in SCOPES:
                    break
            found = dict(attrs)
            names = " ".join(found.get(k) or "" for k in ("class", "id", "role", "itemprop") if k in found)
            label = int(found["data-main"] or 0) if (found.get("data-main") or "") in ("0", "1") else -1
            features = _element_features if len(names) <= CACHED_CHARS else _element_features.__wrapped__
            out_of_sight = self.open[-1][1] in self.hidden or tag not in ("html", "body") and (
                "hidden" in found or HIDDEN_STYLE.search(found.get("style") or ""))
            self.open.append((tag, self._node(tag, features(tag, names), label)))
            if out_of_sight:
                self.hidden.add(self.open[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN_TAGS:
            for at in range(len(self.unseen) - 1, -1, -1):
                if self.unseen[at].tag == tag:
                    self._end_unseen(at)
                    return
        elif tag == "a":
            self.link = self.link and self._hidden()
        elif tag in BLOCK_TAGS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    # unseen elements inside the one that ends have ended, too
                    while self.unseen and (self._hidden() or self.unseen[-1].before[1] > self.open[depth][1]):
                        self.unseen.pop()
                    self._close(depth)
                    return

    def handle_data(self, data: str) -> None:
        if self.unseen and self.unseen[-1].tag == "head" and data.strip():
            self.unseen.pop()
        if not self._hidden():
            self.text.append(data)
            self.link_size += len(data) if self.link else 0


def parse_page(html: str) -> Page:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.page


class Forest(NamedTuple):
    """Nodes of many pages, parents before children."""

    parent: np.ndarray
    kind: np.ndarray
    features: np.ndarray  # of all nodes, one after another
    owner: np.ndarray  # node of each feature
    levels: list[np.ndarray]  # nodes by depth, roots first


def forest(pages: list[Page]) -> Forest:
    size = np.array([len(p.parent) for p in pages])
    base = np.repeat(np.cumsum(size) - size, size)
    parent = np.array([x for p in pages for x in p.parent])
    depth = []
    for page in pages:
        own = [0] * len(page.parent)
        for node in range(1, len(own)):
            own[node] = own[page.parent[node]] + 1
        depth += own
    count = [len(f) for p in pages for f in p.features]
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(np.array(depth)[order])) + 1)
    return Forest(np.where(parent < 0, -1, parent + base), np.array([k for p in pages for k in p.kind]),
                  np.array([x for p in pages for f in p.features for x in f], np.int64),
                  np.repeat(np.arange(len(count)), count), levels)


class Potentials(NamedTuple):
    unary: np.ndarray  # score for "article" by feature
    child: np.ndarray  # by kind of child, label of parent, label of child


def marginals(trees: Forest, model: Potentials) -> tuple[np.ndarray, np.ndarray]:
    """Exact probabilities: of each label for each node, and of each pair of labels for each node and its parent."""
    n = len(trees.parent)
    own = np.zeros((n, 2))
    own[:, 1] = np.bincount(trees.owner, model.unary[trees.features], n)
    link = model.child[trees.kind]
    up = np.zeros((n, 2))  # message of each node to its parent
    for nodes in trees.levels[:0:-1]:
        up[nodes] = np.logaddexp.reduce(link[nodes] + own[nodes][:, None, :], axis=2)
        np.add.at(own, trees.parent[nodes], up[nodes])
    pair = np.zeros((n, 2, 2))
    for nodes in trees.levels[1:]:
        rest = own[trees.parent[nodes]] - up[nodes]  # what the parent knows from elsewhere
        joint = link[nodes] + own[nodes][:, None, :] + rest[:, :, None]
        own[nodes] = np.logaddexp.reduce(joint, axis=1)
        pair[nodes] = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None])
    return np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None]), pair


def train(pages: list[Page], rounds: int = 100, rate: float = 0.5, decay: float = 1e-5) -> Potentials:
    """Maximum likelihood by gradient ascent: observed less expected counts of every potential."""
    trees = forest(pages)
    label = np.maximum(0, [x for p in pages for x in p.label])
    has_parent = trees.parent >= 0
    seen = np.zeros((KINDS, 2, 2))
    np.add.at(seen, (trees.kind[has_parent], label[trees.parent[has_parent]], label[has_parent]), 1)
    model = Potentials(np.zeros(FEATURES), np.zeros((KINDS, 2, 2)))
    squares = [np.full_like(x, 1e-8) for x in model]
    for _ in range(rounds):
        node, pair = marginals(trees, model)
        expected = np.zeros_like(seen)
        np.add.at(expected, trees.kind, pair)
        wrong = label - node[:, 1]
        for weights, square, grad in zip(model, squares, (
                np.bincount(trees.features, wrong[trees.owner], FEATURES), seen - expected), strict=True):
            grad = grad / len(pages) - decay * weights
            square += grad**2
            weights += rate * grad / np.sqrt(square)
    return model


def main_text(pages: list[Page], model: Potentials) -> list[str]:
    """Blocks of text that more likely than not belong to the article, one per line."""
    if not pages:
        return []
    node, _ = marginals(forest(pages), model)
    base, out = 0, []
    for page in pages:
        out.append("\n".join(text for at, text in page.blocks if node[base + at, 1] > 0.5))
        base += len(page.parent)
    return out


def page_text_extractor(spark: SparkSession, labelled: list[str] | None = None):
    """Column function (html -> main text) of a model trained on labelled pages.

    A labelled page marks elements with data-main=1 or 0, which also holds for what they contain.
    A null page has an empty text.
    """
    model = train([parse_page(html) for html in labelled or labelled_pages()])
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        out, pages, size = [], [], 0
        for value in html:
            text = value.as_py() or ""
            pages.append(parse_page(text))
            size += len(text)
            if size > 4_000_000:
                out += main_text(pages, shared.value)
                pages, size = [], 0
        return pa.array(out + main_text(pages, shared.value), pa.string())

    return extract
