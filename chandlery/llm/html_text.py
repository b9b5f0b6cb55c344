"""Main text of web pages: boosted trees judge the elements, a tree-wise decision keeps them consistent.

A page becomes a tree of its block elements. Features of each element (text and link density of its
subtree, words in its attributes, depth, siblings) go through gradient-boosted trees, which were trained
on pages whose main text is known. The most likely choice for the whole page is then found from the
leaves up, under the rule that nothing inside a rejected element is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A new element of the first kind ends an open one of the second, unless the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TAG_GROUPS = ({"article", "main"}, {"nav", "menu"}, {"footer", "header"}, {"aside", "form", "dialog", "button", "fieldset"},
              {"p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dt", "dd"},
              {"div", "section"})
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion footer form "
    "header login menu nav navigation newsletter notice popup promo related replies share sidebar social sponsor sponsored "
    "subscribe tags toolbar widget".split())
FEATURES = (*(f"tag_{k}" for k in range(len(TAG_GROUPS))), "content_words", "other_words", "in_content", "in_other", "depth", "place",
            "siblings", "alike", "text", "page_share", "links", "blocks", "sentences", "mean_block")


class Element:
    """A block element: its place in the tree and sums over its subtree."""

    __slots__ = ("tag", "parent", "depth", "place", "children", "content", "other", "in_content", "in_other", "chars", "linked", "blocks",
                 "sentences")

    def __init__(self, tag: str, parent: int, depth: int, place: int, words: set[str], above: Element | None = None):
        self.tag, self.parent, self.depth, self.place, self.children = tag, parent, depth, place, []
        self.content, self.other = len(words & CONTENT_WORDS), len(words & OTHER_WORDS)
        self.in_content = above.in_content + above.content + (above.tag in ("article", "main")) if above else 0
        self.in_other = above.in_other + above.other + (above.tag in ("nav", "aside", "footer", "form")) if above else 0
        self.chars = self.linked = self.blocks = self.sentences = 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements in page order, and the text blocks with the element each stands in."""
    elements, blocks = [Element("body", -1, 0, 0, set())], []
    opened: list[tuple[str, int]] = []  # open tags, with the block element each lies in or is
    parts: list[str] = []
    at, links, linked = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            k = opened[-1][1] if opened else 0
            blocks.append((k, text))
            e = elements[k]
            e.chars, e.linked, e.blocks = e.chars + len(text), e.linked + min(linked, len(text)), e.blocks + 1
            e.sentences += sum(map(text.count, ".,;!?"))
        parts.clear()
        linked = 0

    def close(position: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in opened[position:])
        if any(tag in BLOCKS for tag, _ in opened[position:]):
            flush()
        del opened[position:]

    for m in TOKEN.finditer(page):
        parts.append(page[at:m.start()])
        linked += (m.start() - at) * bool(links)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in ("html", "head", "body") or not tag:
            continue
        if m[2]:
            position = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag), None)
            if position is not None:
                close(position)
        elif tag in BLOCKS:
            flush()
            ended, within = ENDS.get(tag, ({"p"}, BLOCKS - {"p"}))
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] in ended:
                    close(k)
                    break
                if opened[k][0] in within:
                    break
            if tag not in VOID:
                parent = opened[-1][1] if opened else 0
                above = elements[parent]
                words = {w for v in ATTRIBUTE.findall(m[4]) for w in re.findall("[a-z]+", v.lower())} if m[4] else set()
                above.children.append(len(elements))
                elements.append(Element(tag, parent, above.depth + 1, len(above.children), words, above))
                opened.append((tag, len(elements) - 1))
        elif tag == "br":
            parts.append(" ")
        elif tag not in VOID:
            opened.append((tag, opened[-1][1] if opened else 0))
            links += tag == "a"
    parts.append(page[at:])
    flush()
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        for name in ("chars", "linked", "blocks", "sentences"):
            setattr(above, name, getattr(above, name) + getattr(e, name))
    return elements, blocks


def features(elements: list[Element]) -> np.ndarray:
    """A row of ``FEATURES`` for each element."""
    total, rows = max(1, elements[0].chars), []
    alike = Counter((e.parent, e.tag) for e in elements)
    for e in elements:
        family = elements[e.parent].children if e.parent >= 0 else []
        rows.append((*(e.tag in group for group in TAG_GROUPS), e.content, e.other, e.in_content, e.in_other, e.depth,
                     e.place / max(1, len(family)), len(family), alike[e.parent, e.tag] if family else 0,
                     np.log1p(e.chars), e.chars / total, e.linked / max(1, e.chars), e.blocks,
                     e.sentences / max(1, e.chars), e.chars / max(1, e.blocks)))
    return np.array(rows, np.float32)


class Tree(NamedTuple):
    """A regression tree as arrays; leaves have feature -1 and lead to themselves."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    trees: list[tuple[float, Tree]]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for weight, tree in self.trees:
            at = np.zeros(len(rows), np.intp)
            while (tree.feature[at] >= 0).any():
                below = rows[np.arange(len(rows)), tree.feature[at]] <= tree.limit[at]
                at = np.where(below, tree.left[at], tree.right[at])
            total += weight * tree.value[at]
        return 2 * total


def tree_arrays(described: str) -> Tree:
    """A tree from the description that Spark gives of it."""
    nodes: list[list[float]] = []
    waiting: list[tuple[int, int]] = []  # node and column that the next node belongs to
    for line in described.splitlines():
        if m := re.search(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", line):
            here = len(nodes)
            if waiting:
                parent, column = waiting.pop()
                nodes[parent][column] = here
            nodes.append([int(m[1]), float(m[2]), 0, 0, 0] if m[1] else [-1, 0, here, here, float(m[3])])
            if m[1]:
                waiting += [(here, 3), (here, 2)]
    feature, limit, left, right, value = np.array(nodes).T
    return Tree(feature.astype(np.intp), limit, left.astype(np.intp), right.astype(np.intp), value)


def train(labelled: DataFrame, trees: int = 10, depth: int = 5, seed: int = 5) -> Model:
    """Fit the model on pages with known main text: columns ``html`` and ``text``, blocks split by newlines.

    An element is wanted if any of its text blocks is in the main text. The trees are small and few, so
    the model is some kilobytes whatever the number of pages.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                elements, blocks = parse(page or "")
                main, wanted = set((text or "").split("\n")), np.zeros(len(elements))
                for k, block in blocks:
                    while block in main and k >= 0:
                        wanted[k], k = 1, elements[k].parent
                columns = [*features(elements).astype(np.float64).T, wanted]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [*FEATURES, "label"])

    nodes = labelled.select("html", "text").mapInArrow(rows, ", ".join(f"{c} double" for c in (*FEATURES, "label")))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(nodes).select("features", "label")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.5, seed=seed).fit(vectors)
    return Model([(w, tree_arrays(t.toDebugString)) for w, t in zip(fitted.treeWeights, fitted.trees)])


def decode(elements: list[Element], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest set of kept elements in which every kept one has a kept parent."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    for k in range(len(elements) - 1, 0, -1):
        above = elements[k].parent
        keep[above] += max(keep[k], drop[k])
        drop[above] += drop[k]
    kept = keep > drop
    kept[0] = True
    for k, e in enumerate(elements[1:], 1):
        kept[k] &= kept[e.parent]
    return kept


def extract_text(pages: DataFrame, model: Model) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row; null and empty pages have an empty text.

    Character references are decoded, white space inside a block becomes one space, and the blocks
    follow each other in page order, one per line. Repeated rows get equal texts; an input column ``text``
    is replaced.
    """
    held = pages.select(*[c for c in pages.columns if c != "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 256):
                parsed = [parse(p.as_py() or "") for p in batch.column("html")[start:start + 256]]
                odds = model.log_odds(np.concatenate([features(elements) for elements, _ in parsed]))
                for elements, blocks in parsed:
                    kept, odds = decode(elements, odds[:len(elements)]), odds[len(elements):]
                    texts.append("\n".join(text for k, text in blocks if kept[k]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(run, f"{schema}, text string")


def page_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The main text of every page and its length, by a model trained on ``labelled`` pages."""
    found = extract_text(pages.select("page_id", "url", "html"), train(labelled))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
