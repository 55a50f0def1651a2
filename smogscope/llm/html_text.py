"""Main text of web pages.

Gradient-boosted trees judge every block element and every run of text by features of
its subtree, its attributes, its depth and its siblings.  The judgements of a page are then
decoded together: what is kept is the subtree from the root with the largest sum of log odds,
so no text is kept inside an element that is dropped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.llm.common import draw, slices
from smogscope.llm.html_dom import Node, read_page
from smogscope.llm.html_layouts import compose
from smogscope.session import work_dir

#: Words of tag names, classes, ids and roles that tell what an element is for.
PURPOSES = [
    "article content post entry story main body text blog",
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs links",
    "header masthead top banner logo site",
    "footer copyright legal bottom colophon",
    "aside sidebar related recommended widget popular trending recent promo",
    "ad ads advert adverts advertisement sponsor sponsored",
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe overlay paywall",
    "form search login signup contact fieldset select button option textarea",
    "comment comments reply replies respond discussion disqus",
    "share social tags tools byline",
]
_PURPOSE = {word: 1 << i for i, words in enumerate(PURPOSES) for word in words.split()}
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_TAGS = {tag: i for i, tags in enumerate(["p", "h1 h2 h3 h4 h5 h6", "ul ol dl menu", "li dt dd", "table tbody tr td th", "div section", "pre blockquote figure"], 1) for tag in tags.split()}


def purposes(node: Node) -> int:
    """Bits for the purposes that an element's tag and attributes name."""
    bits = _PURPOSE.get(node.tag, 0)
    if node.attributes:
        for names in _NAMES.findall(node.attributes):
            for word in re.findall("[a-z]+", names.lower()):
                bits |= _PURPOSE.get(word, 0)
    return bits


def features(nodes: list[Node]) -> np.ndarray:
    """One row of figures for each node of a page."""
    n = len(nodes)
    own, above, depth = [0] * n, [0] * n, [0] * n
    size, linked, stops, blocks, elements = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for i, node in enumerate(nodes):
        if i:
            own[i] = purposes(node) if node.tag else 0
            above[i] = above[node.parent] | own[node.parent]
            depth[i] = depth[node.parent] + 1
        if not node.tag:
            size[i], linked[i], blocks[i] = len(node.text), node.linked, 1
            stops[i] = node.text.count(".") + node.text.count(",")
    for i in range(n - 1, 0, -1):
        p = nodes[i].parent
        size[p] += size[i]
        linked[p] += linked[i]
        stops[p] += stops[i]
        blocks[p] += blocks[i]
        elements[p] += elements[i] + 1
    parent = np.array([max(node.parent, 0) for node in nodes])
    size, linked, stops, blocks, elements = (np.array(x, float) for x in (size, linked, stops, blocks, elements))
    siblings = np.array([len(nodes[p].children) for p in parent], float)
    tags = np.array([_TAGS.get(node.tag, 0) if node.tag else -1 for node in nodes])
    seen = np.cumsum(np.where(tags == -1, size, 0)) / max(size[0], 1)
    bits = (np.array([own, above])[:, :, None] >> np.arange(len(PURPOSES))) & 1
    return np.column_stack([
        depth, tags, tags[parent], size, size / np.maximum(blocks, 1), size / (elements + 1), linked / np.maximum(size, 1),
        100 * stops / np.maximum(size, 1), size / max(size[0], 1), seen, siblings, size / np.maximum(size[parent] / siblings.clip(1), 1),
        linked[parent] / np.maximum(size[parent], 1), *bits[0].T, *bits[1].T])


def labels(nodes: list[Node]) -> np.ndarray:
    """1 for each node that is or holds marked main text."""
    main = np.zeros(len(nodes))
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[nodes[i].parent]
        if not nodes[i].tag and "data-main" in parent.attributes:
            main[i] = 1
        main[nodes[i].parent] = max(main[nodes[i].parent], main[i])
    return main


class Trees:
    """Boosted regression trees as arrays: the log odds of a row of features."""

    def __init__(self, trees: list[dict[str, np.ndarray]], weights: list[float]):
        self.trees, self.weights = trees, weights

    def odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree, weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), np.int64)
            while (inner := tree["left"][at] >= 0).any():
                down = np.where(rows[every, tree["feature"][at]] <= tree["threshold"][at], tree["left"][at], tree["right"][at])
                at = np.where(inner, down, at)
            total += weight * tree["value"][at]
        return 2 * total


def learn_layout(pages: DataFrame, layouts: int = 600, sample: int = 200, seed: int = 11) -> Trees:
    """Train on ``layouts`` composed pages, filled with the text of about ``sample`` pages (column ``html``)."""
    spark = pages.sparkSession
    rows = pages.where("html is not null").select("html", F.monotonically_increasing_id().alias("row"))
    some = draw(rows, ["html", "row"], sample).collect()  # equal pages are drawn one by one
    sentences = sorted({s.strip() + "." for r in some for node in read_page(r.html) for s in node.text.split(".") if 3 < len(s) < 300})
    rng = random.Random(seed)
    sentences = sentences or ["This page has one sentence of text."]
    made = [read_page(compose(rng, sentences)) for _ in range(layouts)]
    rows = np.concatenate([features(nodes) for nodes in made])
    table = pa.table({"label": np.concatenate([labels(nodes) for nodes in made]), "row": list(rows)})
    training = spark.createDataFrame(table).select("label", array_to_vector("row").alias("features")).coalesce(1).cache()
    model = GBTClassifier(maxIter=25, maxDepth=5, stepSize=0.3, seed=seed).fit(training)
    training.unpersist()
    path = work_dir(spark, "layout-trees")
    model.write().save(path)
    saved = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    ).toPandas().sort_values(["tree", "id"])
    trees = [{"left": t.leftChild.to_numpy(), "right": t.rightChild.to_numpy(), "feature": t.featureIndex.clip(0).to_numpy(),
              "threshold": t.threshold.fillna(0).to_numpy(), "value": t.prediction.to_numpy()} for _, t in saved.groupby("tree")]
    return Trees(trees, list(model.treeWeights))


def chosen_text(nodes: list[Node], odds: np.ndarray) -> str:
    """The text of the best subtree: an element adds its log odds and what its children gain at best."""
    gain = odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    kept, found = [True] * len(nodes), []
    for i, node in enumerate(nodes):
        if i:
            kept[i] = kept[node.parent] and gain[i] > 0
            if kept[i] and not node.tag:
                found.append(node.text)
    return "\n".join(found)


def main_text(trees: Trees) -> Callable[[Column], Column]:
    """A column function: the main text of an HTML page, its blocks joined by newlines.

    Character references are decoded and white space in a block becomes one space.  A page that is
    null or empty, or has no main text, gives an empty string.
    """
    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found: list[str] = []
            for part in slices(pa.RecordBatch.from_arrays([column], names=["html"]), "html", 1 << 20):
                pages = [read_page(p or "") for p in part.column(0).to_pylist()]
                odds = trees.odds(np.concatenate([features(nodes) for nodes in pages]))
                ends = np.cumsum([len(nodes) for nodes in pages])
                found.extend(map(chosen_text, pages, np.split(odds, ends[:-1])))
            yield pa.array(found, pa.string())

    return extract
