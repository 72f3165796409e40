"""Main text of web pages from a tree-structured graphical model.

Every element of a page is content or not. Its own tag, names and text speak for one or the other,
and a potential on each parent-child edge makes neighbours in the tree agree. Messages passed once
up and once down the tree (sum-product) give each element's exact marginal probability. The weights
are those that make labelled pages most likely. All trees of a batch are handled level by level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.sample_pages import labelled_pages

NUMBERS = 4
STEPS = 150
PAGES_AT_ONCE = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg iframe object".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split()
)
#: An open element of the second kind ends where one of the first begins.
ENDS = (
    (frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()), frozenset(["p"])),
    (frozenset(["li"]), frozenset(["li"])),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"])),
    (frozenset(["tr"]), frozenset(["tr", "td", "th"])),
    (frozenset(["td", "th"]), frozenset(["td", "th"])),
    (frozenset(["option"]), frozenset(["option"])),
)
#: Elements inside which the search for one to end stops.
SCOPES = frozenset("ul ol dl table td th article section div nav aside main header footer form body html".split())

_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
_SPACE = re.compile(r"\s+")
_NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Elements in page order: tag, parent, attribute words, and the text pieces with their element.

    A piece None marks where a block begins or ends.
    """

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    labels: list[str | None] = field(default_factory=lambda: [None])
    pieces: list[tuple[int, str | None]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page, self.open = Page(), [0]
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        page = self.page
        for begins, ended in ENDS:
            if tag in begins:
                for depth in range(len(self.open) - 1, 0, -1):
                    name = page.tags[self.open[depth]]
                    if name in ended:
                        self._close(depth)
                        break
                    if name in SCOPES:
                        break
        if tag not in INLINE:
            page.pieces.append((self.open[-1], None))
        elif tag == "br":
            page.pieces.append((self.open[-1], " "))
        if tag in VOID:
            return
        own = dict(attrs)
        page.tags.append(tag)
        page.parents.append(self.open[-1])
        page.names.append(f"{own.get('class') or ''} {own.get('id') or ''} {own.get('role') or ''}".lower())
        page.labels.append(own.get("data-content"))
        self.open.append(len(page.tags) - 1)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.page.tags[self.open[depth]] == tag:
                self._close(depth)
                return

    def _close(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.hidden -= self.page.tags[node] in HIDDEN
        if any(self.page.tags[node] not in INLINE for node in self.open[depth:]):
            self.page.pieces.append((self.open[depth - 1], None))
        del self.open[depth:]

    def handle_data(self, data):
        if not self.hidden:
            self.page.pieces.append((self.open[-1], data))


def read_page(html: str) -> Page:
    """Parse whatever markup there is; a tag cut off at the end is dropped."""
    reader = _Reader()
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    return reader.page


@lru_cache(maxsize=100_000)
def _evidence(tag: str, names: str) -> tuple[str, ...]:
    """What an element's tag and the words in its class, id and role say, as names of features."""
    return (f"tag {tag}", *(f"name {w}" for w in sorted(set(_NAME_PARTS.findall(names)))))


@dataclass
class _Forest:
    """All elements of some pages, parents before children, with sparse and numeric features."""

    parent: np.ndarray
    levels: list[np.ndarray]
    node: np.ndarray
    feature: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray


def _forest(pages: list[Page], features: dict[str, int]) -> _Forest:
    """features numbers the known ones; others are ignored."""
    starts = np.cumsum([0] + [len(p.tags) for p in pages])
    parent = np.concatenate([np.array(p.parents) + np.where(np.array(p.parents) < 0, 0, s) for p, s in zip(pages, starts, strict=False)])
    depth = np.zeros(len(parent), int)
    text, linked = np.zeros(len(parent)), np.zeros(len(parent))
    node, feature = [], []
    for page, start in zip(pages, starts, strict=False):
        level, in_link = [0] * len(page.tags), [False] * len(page.tags)
        for i in range(len(page.tags)):
            if i:
                level[i] = level[page.parents[i]] + 1
                in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
            found = [features[w] for w in _evidence(page.tags[i], page.names[i]) if w in features]
            node += [start + i] * len(found)
            feature += found
        depth[start : start + len(level)] = level
        for i, piece in page.pieces:
            if piece:
                text[start + i] += len(piece)
                linked[start + i] += len(piece) * in_link[i]
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    for nodes in levels[:0:-1]:
        np.add.at(text, parent[nodes], text[nodes])
        np.add.at(linked, parent[nodes], linked[nodes])
    numbers = np.stack([np.ones(len(text)), np.log1p(text) / 5, linked / np.maximum(text, 1), (text > 0) * 1.0], 1)
    return _Forest(parent, levels, np.array(node, int), np.array(feature, int), numbers, starts)


@dataclass(frozen=True)
class ContentModel:
    """Weights of the evidence for content, and the log-potential of (parent state, child state).

    features has the place in words of each tag and name that the labelled pages have.
    """

    features: dict[str, int]
    words: np.ndarray
    numbers: np.ndarray
    edge: np.ndarray


def _marginals(forest: _Forest, model: ContentModel) -> tuple[np.ndarray, np.ndarray]:
    """Each element's log-probabilities of both states, and of its and its parent's states together."""
    n = len(forest.parent)
    own = np.zeros((n, 2))
    own[:, 1] = np.bincount(forest.node, model.words[forest.feature], n) + forest.numbers @ model.numbers
    up = np.zeros((n, 2))
    for nodes in forest.levels[:0:-1]:
        up[nodes] = np.logaddexp.reduce(own[nodes][:, None, :] + model.edge, axis=2)
        np.add.at(own, forest.parent[nodes], up[nodes])
    belief, pair = own, np.zeros((n, 2, 2))
    for nodes in forest.levels[1:]:
        above = belief[forest.parent[nodes]] - up[nodes]
        pair[nodes] = above[:, :, None] + model.edge + own[nodes][:, None, :]
        belief[nodes] = np.logaddexp.reduce(pair[nodes], axis=1)
    belief = belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)
    return belief, pair - np.logaddexp.reduce(pair.reshape(n, 4), axis=1)[:, None, None]


def train(pages: list[str], steps: int = STEPS) -> ContentModel:
    """Maximise the likelihood of labelled pages.

    An element is labelled by its attribute data-content, "1" or "0", or else like its parent.
    """
    read = [read_page(p) for p in pages]
    known = sorted({w for page in read for element in zip(page.tags, page.names, strict=True) for w in _evidence(*element)})
    features = {w: i for i, w in enumerate(known)}
    forest = _forest(read, features)
    truth = np.zeros(len(forest.parent), int)
    for page, start in zip(read, forest.starts, strict=False):
        for i, label in enumerate(page.labels):
            truth[start + i] = int(label) if label is not None else truth[start + page.parents[i]] if i else 0
    children = np.concatenate(forest.levels[1:])
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parent[children]], truth[children]), 1)
    weights = [np.zeros(len(features)), np.zeros(NUMBERS), np.zeros((2, 2))]
    squares = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(steps):
        belief, pair = _marginals(forest, ContentModel(features, *weights))
        error = truth - np.exp(belief[:, 1])
        gradients = (
            np.bincount(forest.feature, error[forest.node], len(features)) - 0.1 * weights[0],
            forest.numbers.T @ error - 0.1 * weights[1],
            seen - np.exp(pair[children]).sum(0) - 0.1 * weights[2],
        )
        for weight, square, gradient in zip(weights, squares, gradients, strict=True):
            square += gradient**2
            weight += 0.5 * gradient / np.sqrt(square)
    return ContentModel(features, *weights)


def main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """The text of each page's content elements: one line per block, white space as single spaces."""
    read = [read_page(p) for p in pages]
    forest = _forest(read, model.features)
    content = _marginals(forest, model)[0][:, 1] >= np.log(0.5)
    out = []
    for page, start in zip(read, forest.starts, strict=False):
        blocks, block = [], []
        for node, piece in [*page.pieces, (0, None)]:
            if piece is None:
                if line := _SPACE.sub(" ", "".join(block)).strip():
                    blocks.append(line)
                block = []
            elif content[start + node]:
                block.append(piece)
        out.append("\n".join(blocks))
    return out


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """page_id, url, text and n_chars for every row of pages, from its whole html.

    labelled: training pages, see train(); by default a built-in set of common layouts. Null html
    counts as empty and gives an empty text. Repeated rows are extracted each; other columns are
    ignored.
    """
    model = train(labelled or labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = main_texts([h or "" for h in part.column(2).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    chosen = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return chosen.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
