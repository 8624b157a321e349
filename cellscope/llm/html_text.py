"""Main text of web pages, by a graphical model on the document tree.

Every element, and every run of text in one, is a node that is either part of
the article or not.  A node's own features speak for one or the other, and each
pair of parent and child has a potential for every combination.  Messages go up
the tree and down again (sum-product), which gives each node's exact marginal.
The weights are trained on labelled pages by gradient ascent, where the
gradient is what the labels show less what the marginals expect.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellscope.llm.html_pages import labelled_pages

TRAINING_PAGES, FEATURES = 1200, 2048

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr br""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style head title noscript template iframe object svg canvas audio video".split())
#: Elements that end an open element of the set when they begin.
_ENDS_P = frozenset("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr main menu nav ol p pre section table ul""".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("ul ol dl table article section div main body select blockquote".split())
_NAME = re.compile(r"[A-Z]?[a-z]+")


@lru_cache(100_000)
def _feature(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


@dataclass
class Forest:
    """Nodes of some pages, parents before children."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    label: list[bool] = field(default_factory=list)
    node: list[int] = field(default_factory=list)  # with feature: what each node shows
    feature: list[int] = field(default_factory=list)

    def add(self, parent: int, label: bool, names: list[str], text: str | None = None) -> int:
        k = len(self.parent)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.text.append(text)
        self.label.append(label)
        self.node += [k] * len(names)
        self.feature += map(_feature, names)
        return k


class PageParser(HTMLParser):
    """Adds a page's nodes to a forest.  Elements left open are closed where a
    browser would."""

    def __init__(self, forest: Forest):
        super().__init__(convert_charrefs=True)
        self.forest = forest
        self.open = [("#root", forest.add(-1, True, ["root"]))]
        self.words: list[str] = []
        self.linked = self.hidden = 0
        self.in_link = False

    def end_text(self) -> None:
        text = " ".join("".join(self.words).split())
        if text and not self.hidden:
            tag, parent = self.open[-1]
            share = self.linked / len(text)
            self.forest.add(parent, self.forest.label[parent],
                            ["text", f"in {tag}", f"length {min(len(text), 2000).bit_length()}", f"linked {min(int(share * 4), 4)}"], text)
        self.words, self.linked = [], 0

    def pop_to(self, depth: int) -> None:
        self.end_text()
        self.hidden -= sum(tag in UNSEEN for tag, _ in self.open[depth:])
        del self.open[depth:]

    def close_open(self, tags, stop=frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                return self.pop_to(k)
            if self.open[k][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            self.in_link = self.in_link or tag == "a"
            return
        self.end_text()
        self.in_link = False
        if tag in _ENDS_P:
            self.close_open({"p"}, _SCOPE)
        if tag in _SIBLINGS:
            self.close_open(_SIBLINGS[tag], _SCOPE)
        if tag == "body":
            self.close_open({"head"})
        if tag in VOID:
            return
        given = dict(attrs)
        names = {w.lower() for k in ("class", "id", "role", "aria-label") for w in _NAME.findall(given.get(k) or "")}
        node = self.forest.add(self.open[-1][1], "data-main" in given or tag in ("html", "body"),
                               ["element", f"tag {tag}", *(f"name {w}" for w in sorted(names))])
        self.open.append((tag, node))
        self.hidden += tag in UNSEEN

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.close_open({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)
            self.linked += len(data) * self.in_link


def parse(pages: list[str | None]) -> tuple[Forest, list[int]]:
    """The pages' forest, and where each page's nodes begin."""
    forest, begin = Forest(), []
    for page in pages:
        begin.append(len(forest.parent))
        parser = PageParser(forest)
        parser.feed(page or "")
        parser.close()
        parser.end_text()
    return forest, begin


class TreeModel:
    """``weights`` of the features for being in the article, and ``pairs``:
    the potential of parent (first) and child (second), for elements and for
    text."""

    def __init__(self):
        self.weights, self.pairs = np.zeros(FEATURES), np.zeros((2, 2, 2))

    def beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Marginal of every node, and of every node with its parent."""
        parent, depth = np.array(forest.parent), np.array(forest.depth)
        kind = np.array([t is not None for t in forest.text], int)
        own = np.zeros((len(parent), 2))
        own[:, 1] = np.bincount(forest.node, self.weights[forest.feature], len(parent))
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        pair, up, to_parent = self.pairs[kind], own.copy(), np.zeros((len(parent), 2))
        for nodes in levels[:0:-1]:
            to_parent[nodes] = np.logaddexp.reduce(pair[nodes] + up[nodes][:, None], axis=2)
            np.add.at(up, parent[nodes], to_parent[nodes])
        full, both = up.copy(), np.zeros((len(parent), 2, 2))
        for nodes in levels[1:]:
            without = full[parent[nodes]] - to_parent[nodes]  # what the rest of the tree tells the parent
            both[nodes] = without[:, :, None] + pair[nodes] + up[nodes][:, None]
            full[nodes] = np.logaddexp.reduce(both[nodes], axis=1)
        one = np.exp(full[:, 1] - np.logaddexp(full[:, 0], full[:, 1]))
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        return one, both / both.sum(axis=(1, 2), keepdims=True)

    def train(self, pages: list[str], steps: int = 120, rate: float = 0.15) -> None:
        forest, begin = parse(pages)
        label, parent = np.array(forest.label, int), np.array(forest.parent)
        kind = np.array([t is not None for t in forest.text], int)
        child = np.flatnonzero(parent >= 0)
        shown = np.zeros((2, 2, 2))
        np.add.at(shown, (kind[child], label[parent[child]], label[child]), 1)
        squares = [np.zeros_like(self.weights), np.zeros_like(self.pairs)]
        for _ in range(steps):
            one, both = self.beliefs(forest)
            expected = np.stack([both[child[kind[child] == k]].sum(axis=0) for k in (0, 1)])
            grads = [np.bincount(forest.feature, (label - one)[forest.node], FEATURES) / len(begin) - 0.002 * self.weights,
                     (shown - expected) / len(begin) - 0.002 * self.pairs]
            for p, g, s in zip((self.weights, self.pairs), grads, squares):
                s *= 0.95
                s += 0.05 * g * g
                p += rate * g / (np.sqrt(s) + 1e-3)
            rate *= 0.98

    def extract(self, pages: list[str | None]) -> list[str]:
        """Main text of each page, a block per line."""
        if not pages:
            return []
        forest, begin = parse(pages)
        chosen = self.beliefs(forest)[0] >= 0.5
        ends = [*begin[1:], len(chosen)]
        return ["\n".join(forest.text[k] for k in range(a, b) if chosen[k] and forest.text[k] is not None) for a, b in zip(begin, ends)]


def trained_model(pages: int = TRAINING_PAGES) -> TreeModel:
    model = TreeModel()
    model.train(labelled_pages(pages))
    return model


def main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url, text and
    n_chars.  A null or empty page, and one without an article, has an empty
    text; repeated rows are extracted each."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = model.extract(part["html"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet"), trained_model())
