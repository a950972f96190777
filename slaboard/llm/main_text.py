"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut at block-level tags into a flat list of texts. Each block is described by its word
count and link density, by those of its neighbours, and by whether the page marks its place as
article or as furniture (menus, footers, adverts). A decision tree trained on the table below
decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import text_slices
from slaboard.session import ship_package
from slaboard.sources.tables import read_table

MEASURES = ["words", "links", "words before", "links before", "words after", "links after", "article", "furniture"]
# Labelled blocks: the measures above (links as the share of words in links), and 1 for main text.
LABELLED = """
 4 1.0   0 0.0   5 1.0  0 1  0
12 0.0   4 1.0  40 0.0  0 1  0
90 0.0  60 0.0  80 0.0  0 1  0
 3 0.0  60 0.0   0 0.0  0 1  0
25 0.1  50 0.0   2 1.0  0 1  0
 6 0.0   8 0.0  50 0.0  1 1  0
40 0.0  30 0.0  50 0.0  1 1  0
 2 1.0  30 0.0   2 1.0  1 1  0
 1 0.0   1 0.0   1 0.0  1 0  1
 1 0.0  80 0.0  90 0.0  1 0  1
 8 0.0  12 0.0  60 0.0  1 0  1
 5 0.3   3 1.0  40 0.0  1 0  1
60 0.1   8 0.0  70 0.0  1 0  1
90 0.0   2 0.0   3 0.0  1 0  1
45 0.4  30 0.1  20 0.0  1 0  1
 7 1.0  60 0.0  50 0.0  1 0  1
30 1.0  40 0.0  40 0.0  1 0  1
 3 1.0   0 0.0  30 0.0  1 0  1
 4 0.0   3 1.0   4 1.0  1 0  1
 2 0.0   0 0.0   0 0.0  1 0  1
12 0.0   2 1.0   3 1.0  1 0  1
 1 0.0   3 1.0   2 1.0  1 0  1
 6 1.0   2 1.0   3 1.0  1 0  1
 2 1.0   4 1.0   5 1.0  1 0  1
 9 0.0  60 0.0   2 1.0  1 0  1
 5 1.0  50 0.0   2 1.0  1 0  1
 4 0.0  90 0.0   0 0.0  1 0  1
 7 0.0   8 0.0   0 0.0  1 0  1
 3 0.0   5 1.0   0 0.0  1 0  1
 8 0.9   7 1.0   9 1.0  1 0  1
 2 0.0  40 0.0   4 1.0  1 0  1
 6 0.0   4 1.0   3 1.0  1 0  1
 3 1.0   2 1.0   4 1.0  0 0  0
 2 1.0  50 0.0   3 1.0  0 0  0
20 0.9  60 0.0  40 0.0  0 0  0
 5 0.8   5 0.8  60 0.0  0 0  0
 6 0.0   3 1.0   4 1.0  0 0  0
 9 0.0   3 1.0   5 0.0  0 0  0
 4 0.0   9 0.0   2 1.0  0 0  0
 7 0.0   0 0.0   6 0.0  0 0  0
60 0.0   4 1.0  70 0.0  0 0  1
80 0.1  60 0.0  50 0.0  0 0  1
35 0.2  90 0.0   3 1.0  0 0  1
25 0.0   5 0.0  30 0.1  0 0  1
90 0.0   0 0.0   0 0.0  0 0  1
18 0.0   7 0.0   0 0.0  0 0  1
 4 0.0  60 0.0  80 0.0  0 0  1
 3 0.0  25 0.0  40 0.0  0 0  1
 9 0.0  45 0.0  70 0.0  0 0  1
 2 0.0  90 0.0  20 0.0  0 0  1
 5 0.0  60 0.0   7 0.0  0 0  1
 7 0.0   5 0.0   9 0.0  0 0  1
 3 0.0   6 0.0   4 0.0  0 0  1
 8 0.0  11 0.0   6 0.0  0 0  1
10 0.0   7 0.0  60 0.0  0 0  1
 6 0.0   3 1.0  70 0.0  0 0  1
 4 0.0   2 1.0  30 0.0  0 0  1
 5 0.0   0 0.0  50 0.0  0 0  1
 3 0.0  60 0.0   2 0.0  0 0  1
 2 0.0   3 0.0   4 0.0  0 0  1
 4 0.0   8 0.0   1 0.0  0 0  1
 1 0.0   2 0.0   3 0.0  0 0  1
90 0.0   3 1.0   4 0.0  0 0  1
30 0.0   5 1.0   2 0.0  0 0  1
50 0.5   2 1.0   0 0.0  0 0  1
14 0.0   0 0.0   5 0.0  0 0  1
40 0.5   3 1.0   3 1.0  0 0  1
14 0.0   4 1.0   3 1.0  0 0  1
15 0.5  50 0.0   2 1.0  0 0  1
14 0.5   2 1.0   3 0.0  0 0  1
 5 0.0  80 0.0   4 0.0  0 0  1
 3 0.0   2 1.0   2 1.0  0 0  0
 5 0.0  30 0.0   9 1.0  0 0  0
 6 0.0   5 1.0  12 0.9  0 0  0
 7 0.0  40 0.0   8 1.0  0 0  0
 6 0.0   4 1.0   0 0.0  0 0  0
 5 0.0  50 0.0   2 1.0  0 0  0
 8 0.0  30 0.0   3 1.0  0 0  0
 2 1.0  60 0.0  70 0.0  0 0  0
 3 1.0   2 1.0  60 0.0  0 0  0
"""

SKIPPED = "script|style|noscript|template|svg|textarea|select|iframe|title"
FURNITURE = frozenset("nav header footer aside form dialog menu button".split())
ARTICLE = frozenset({"article", "main"})
CONTAINERS = FURNITURE | ARTICLE | {"div", "section", "ul", "ol", "table", "figure", "span"}
INLINE = frozenset("a abbr b bdi bdo big br cite code del em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Words in a class or id by which pages name furniture. After "has", "no", "with" or "without" they tell
# how a page is laid out instead: the article can stand in such an element.
NAMED_FURNITURE = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?(?:[^"'>]*[\s_-])?(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu"""
    r"""|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:["'\s_>-]|$)""",
    re.IGNORECASE,
)
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)


def blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """The page's texts in order: (text, words, words in links, in article, in furniture)."""
    found: list[tuple[str, int, int, bool, bool]] = []
    texts: list[str] = []
    linked = 0
    in_link = article = furniture = False
    around: list[tuple[str, bool, bool]] = []  # open containers, and what held outside each

    def close() -> None:
        nonlocal linked
        words = unescape("".join(texts)).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), article, furniture))
        texts.clear()
        linked = 0

    at = 0
    for mark in _MARKUP.finditer(html):
        text = html[at : mark.start()]
        at = mark.end()
        if text:
            texts.append(text)
            if in_link:
                linked += len(text.split())
        name = (mark[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not mark[2]
        elif name == "br":
            texts.append(" ")
        if name not in INLINE:
            close()
        if name not in CONTAINERS:
            continue
        if not mark[2]:
            around.append((name, article, furniture))
            named = bool(mark[4]) and bool(NAMED_FURNITURE.search(mark[4]))
            if named and name == "span":
                close()
            if name in ARTICLE and not named:
                # An article does not stand in a menu: that menu was never closed.
                furniture = furniture and any(x in ("aside", "div", "section") for x, *_ in around[:-1])
                article = True
            furniture = furniture or named or name in FURNITURE
        elif any(x == name for x, *_ in around):
            while True:
                opened, was_article, was_furniture = around.pop()
                if opened == name:
                    break
            if name == "span" and furniture != was_furniture:
                close()
            article, furniture = was_article, was_furniture
    texts.append(re.sub(r"<[^<>]*\Z", "", html[at:]))
    close()
    return found


def measures(found: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """A row of :data:`MEASURES` for each block."""
    own = np.array([(words, linked / words) for _, words, linked, *_ in found])
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.hstack([own, padded[:-2], padded[2:], np.array([x[3:] for x in found], float)])


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree: (measure, threshold, tree up to it, tree above it), or a label. Splits
    make the labels purest by the Gini index; of equal ones the first measure is taken."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for measure in range(rows.shape[1]):
        values = np.unique(rows[:, measure])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, measure] <= threshold
            mixed = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or mixed < best[0] - 1e-12:
                best = (mixed, measure, threshold, low)
    if best is None:
        return int(labels.mean() >= 0.5)
    _, measure, threshold, low = best
    return measure, float(threshold), grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def decide(tree: tuple | int, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each row."""
    if isinstance(tree, int):
        return np.full(len(rows), tree)
    measure, threshold, below, above = tree
    return np.where(rows[:, measure] <= threshold, decide(below, rows), decide(above, rows))


def train_tree(labelled: str = LABELLED) -> tuple | int:
    table = np.array([line.split() for line in labelled.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1].astype(int))


def extract(html: str, tree: tuple | int) -> str:
    """The main text: kept blocks in page order, with an empty line between them."""
    found = blocks(html)
    if not found:
        return ""
    return "\n\n".join(block[0] for block, kept in zip(found, decide(tree, measures(found)), strict=True) if kept)


def main_text(html: Column, labelled: str = LABELLED) -> Column:
    """The main text of each page, of any length. Character references are decoded and white
    space in a block becomes one space. Null, empty and text-free pages give an empty text."""
    tree = train_tree(labelled)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract(page, tree) for part in text_slices(pages) for page in part.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text and its length in characters."""
    ship_package(spark)
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
