"""Main text of web pages: boosted trees over DOM nodes, decoded along the tree.

Every block element gets a probability that its part of the page holds main
text, from gradient-boosted trees over its text and link density, attribute
words, depth and siblings. Taken one by one such choices can contradict each
other, a kept paragraph inside a dropped sidebar, say. They are therefore
decoded together: of all choices in which a kept node has a kept parent, the
most probable one is taken.

The trees are trained on pages that this module lays out itself, in many
combinations of the parts that sites are made of, so that every node's label
is known. They do not depend on the pages to be read.

The result has one line per block of text. NULL and empty pages, and pages
without main text, give the empty text.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.llm.common import mapped
from vigilant.llm.html_dom import Page, read_page

TRAINING_PAGES = 1200
TREES, DEPTH = 16, 5
MAIN = "\ue000"  # marks main text in the training pages

Trees = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def training_page(rng: random.Random) -> str:
    """A made-up page whose main text is marked."""
    syllables = ["ka", "lo", "mi", "ter", "en", "sa", "ur", "the", "of", "in", "dra", "po"]
    word = lambda: "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 2, 3))))

    def prose(low: int, high: int) -> str:
        words = [word() + rng.choice(("", "", "", "", "", "", ",", ".")) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice((".", ".", ""))

    def element(tag: str, names: tuple[str, ...], inside: str) -> str:
        name = rng.choice(names) if names and rng.random() < 0.85 else ""
        key = rng.choice(("class", "class", "id"))
        return f"<{tag} {key}=\"{name}\">{inside}</{tag}>" if name else f"<{tag}>{inside}</{tag}>"

    def links(low: int = 3, high: int = 9) -> str:
        return element("ul", (), "".join(f"<li><a href=\"/{word()}\">{prose(1, 4)}</a></li>"
                                         for _ in range(rng.randint(low, high))))

    def one_of(*parts) -> str:
        return rng.choice(parts)()

    menu = lambda: element(rng.choice(("nav", "nav", "div")), ("nav", "menu", "navbar", "breadcrumbs"), links())
    head = lambda: element(rng.choice(("header", "div")), ("header", "masthead", "site-header", "banner"),
                           f"<h1>{prose(1, 4)}</h1>" * rng.randint(0, 1) + f"<p>{prose(2, 9)}</p>" + menu() * rng.randint(0, 1))
    foot = lambda: element(rng.choice(("footer", "footer", "div")), ("footer", "site-footer", "copyright"),
                           rng.choice(("", "&copy; ")) + prose(3, 30) + links(2, 5) * rng.randint(0, 1))
    advert = lambda: element(rng.choice(("div", "aside", "section")), ("ad", "advert", "promo", "sponsored", "ad-slot"),
                             rng.choice(("", "<p>")) + prose(3, 30))
    notice = lambda: element(rng.choice(("div", "section", "p")), ("cookie-notice", "notice", "alert", "consent"),
                             prose(5, 40) + "<button>OK</button>" * rng.randint(0, 1))
    form = lambda: element("form", ("newsletter", "search", "login", "subscribe"),
                           f"<p>{prose(2, 15)}</p><label>{prose(1, 3)}</label><input name=\"q\"><button>Go</button>")
    side = lambda: element(rng.choice(("aside", "aside", "div")), ("sidebar", "related", "widget", "trending"),
                           f"<h3>{prose(1, 4)}</h3>" + one_of(links, lambda: f"<p>{prose(5, 50)}</p>" * rng.randint(1, 2)))
    remarks = lambda: element(rng.choice(("section", "div", "div")), ("comments", "discussion", "replies", "comment-list"),
                              f"<h3>{prose(1, 3)}</h3>" * rng.randint(0, 1) + "".join(
                                  element(rng.choice(("div", "li", "article")), ("comment", "reply", "comment-body"),
                                          f"<p>{prose(4, 60)}</p>") for _ in range(rng.randint(1, 5))))
    extras = (advert, notice, form, side, menu)

    def paragraph() -> str:
        kind, text = rng.random(), MAIN + prose(*rng.choice(((1, 3), (5, 25), (20, 90), (60, 250))))
        if kind < 0.8:
            return f"<p>{rng.choice(('', '', '', '<b>'))}{text}{rng.choice(('</p>', '</p>', '</p>', '<br>'))}"
        if kind < 0.9:
            return f"<h2>{MAIN}{prose(1, 8)}</h2>"
        if kind < 0.95:
            return f"<ul><li>{text}</li><li>{MAIN}{prose(3, 20)}</li></ul>"
        return f"<blockquote>{text}</blockquote>"

    story = [f"<h1>{MAIN}{prose(1, 12)}</h1>"] * rng.choice((0, 1, 1, 1))
    story += [paragraph() for _ in range(rng.choice((1, 2, 4, 8, 16)))]
    if rng.random() < 0.4:
        story.insert(rng.randint(1, len(story)), one_of(advert, notice, form, side))
    if rng.random() < 0.2:
        story.append(remarks())
    article = element(*rng.choice((("article", ("post", "story", "")), ("main", ("content", "")),
                                   ("div", ("content", "post-body", "entry", "article-text")),
                                   ("section", ("story", "content")))), "".join(story))
    for _ in range(rng.choice((0, 0, 1, 2))):
        article = element(rng.choice(("div", "main", "section")), ("wrap", "page", "container", "row"),
                          one_of(*extras) * rng.randint(0, 1) + article + one_of(*extras, remarks) * rng.randint(0, 1))
    before = "".join(one_of(*extras, head) for _ in range(rng.randint(0, 4)))
    after = "".join(one_of(*extras, remarks) for _ in range(rng.randint(0, 3)))
    return f"<html><head><title>{prose(1, 8)}</title></head><body>{before}{article}{after}{foot() * rng.randint(0, 1)}"


def labelled_nodes(pages: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Facts of every node of the training pages, and whether its part of the page holds main text."""
    rng, facts, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = read_page(training_page(rng))
        holds = np.zeros(len(page.parent), bool)
        for node, text in page.pieces:
            while node >= 0 and MAIN in text and not holds[node]:
                holds[node] = True
                node = page.parent[node]
        facts.append(page.facts)
        labels.append(holds)
    return np.concatenate(facts), np.concatenate(labels)


_models: dict[tuple, list[Trees]] = {}


def trained(spark: SparkSession, pages: int = TRAINING_PAGES) -> list[Trees]:
    """The boosted trees as arrays; trained once per process."""
    if (pages,) not in _models:
        facts, labels = labelled_nodes(pages)
        rows = [(float(y), Vectors.dense(x)) for x, y in zip(facts.astype(float), labels)]
        table = spark.createDataFrame(rows, ["label", "features"]).coalesce(4)
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(table)
        _models[pages,] = [_as_arrays(tree._java_obj.rootNode(), weight)
                           for tree, weight in zip(model.trees, model.treeWeights)]
    return _models[pages,]


def _as_arrays(root, weight: float) -> Trees:
    """(feature, threshold, left child, value) by node; the right child follows the left one."""
    feature, threshold, left, value = [-1], [0.0], [0], [0.0]
    waiting = [(root, 0)]
    while waiting:
        node, at = waiting.pop()
        value[at] = 2 * weight * node.prediction()
        if node.subtreeDepth() == 0:
            left[at] = at
            continue
        feature[at], threshold[at], left[at] = node.split().featureIndex(), node.split().threshold(), len(value)
        waiting += [(node.leftChild(), len(value)), (node.rightChild(), len(value) + 1)]
        for column, empty in ((feature, -1), (threshold, 0.0), (left, 0), (value, 0.0)):
            column += [empty, empty]
    return np.array(feature), np.array(threshold), np.array(left), np.array(value)


def log_odds(trees: list[Trees], facts: np.ndarray) -> np.ndarray:
    """The log-odds that each node's part of the page holds main text."""
    total, rows = np.zeros(len(facts)), np.arange(len(facts))
    for feature, threshold, left, value in trees:
        at = np.zeros(len(facts), np.int64)
        for _ in range(DEPTH):
            inner = feature[at] >= 0
            at = np.where(inner, left[at] + (facts[rows, feature[at]] > threshold[at]), at)
        total += value[at]
    return total


def kept_nodes(parent: list[int], odds: np.ndarray) -> list[bool]:
    """The most probable choice of nodes in which every kept node has a kept parent."""
    gain = odds.tolist()
    for node in range(len(parent) - 1, 0, -1):
        if gain[node] > 0:
            gain[parent[node]] += gain[node]
    kept = [gain[0] > 0]
    for node in range(1, len(parent)):
        kept.append(gain[node] > 0 and kept[parent[node]])
    return kept


def main_texts(pages: list[Page], trees: list[Trees]) -> list[str]:
    if not pages:
        return []
    odds = log_odds(trees, np.concatenate([page.facts for page in pages]))
    texts, at = [], 0
    for page in pages:
        kept = kept_nodes(page.parent, odds[at:at + len(page.parent)])
        at += len(page.parent)
        texts.append("\n".join(text for node, text in page.pieces if kept[node]))
    return texts


def extracted(pages: DataFrame, html_col: str = "html", text_col: str = "text",
              keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page and its main text."""
    trees = trained(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for start in range(0, batch.num_rows, 200):
                column = batch.column(batch.num_columns - 1).slice(start, 200)
                texts += main_texts([read_page(v.as_py() or "") for v in column], trees)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, text_col])

    chosen = pages.select(*keep, F.col(html_col).alias("_html"))
    schema = chosen.drop("_html").withColumn(text_col, F.lit("")).schema
    return chosen.transform(mapped, extract, schema)
