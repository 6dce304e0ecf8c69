"""Extract the main text of web pages by classifying their DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then finds the most likely labelling
of the DOM tree in which no node is selected inside a dropped element and every selected element contains text.
"""

from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.boosting import BoostedTrees, BoostingConfig
from knotwork.llm.dom import DomForest
from knotwork.llm.dom_features import compute_node_features
from knotwork.llm.texts import make_text_udf
from knotwork.plans.arrays import as_matrix
from knotwork.plans.workspace import materialize_counted

MAX_TRAINING_NODES = 150_000
# A parsed DOM uses many times the memory of its HTML, so slices are smaller than for plain text.
HTML_SLICE_BYTES = 2**20
PAGES_PER_BATCH = 128
# Blocks at least this long may match anywhere in the remaining label. Shorter ones must match at the current offset.
MIN_DISTINCTIVE_CHARS = 40


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def label_nodes(forest: DomForest, main_texts: list[str]) -> np.ndarray:
    """Return a boolean mask of the nodes that contain any of their page's main text."""
    is_main = np.zeros(len(forest.parent), bool)
    for root, main_text in zip(
        forest.roots, map(_collapse_whitespace, main_texts), strict=True
    ):
        offset = 0
        for node in filter(forest.texts.__contains__, range(root, forest.end[root])):
            text = _collapse_whitespace(forest.texts[node])
            match_start = main_text.find(
                text,
                offset,
                None if len(text) >= MIN_DISTINCTIVE_CHARS else offset + 1 + len(text),
            )
            if match_start >= 0:
                is_main[node], offset = True, match_start + len(text)
    return forest.below(is_main) > 0


def train_extractor(
    labelled_df: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    max_nodes: int = MAX_TRAINING_NODES,
) -> BoostedTrees:
    """Train the model on a seeded random sample of at most `max_nodes` DOM nodes from `(html, main_text)` rows.

    Rows with a null in either column are ignored. Use `layouts.generate_labelled_layouts` to generate synthetic
    training data if no labelled pages are available.
    """
    pages = (
        labelled_df.select("html", "main_text")
        .dropna()
        .withColumn("page", F.xxhash64("html", "main_text"))
    )
    schema = "page bigint, node bigint, features array<float>, label boolean"
    nodes_df, node_count = materialize_counted(
        pages.mapInArrow(_build_training_examples, schema)
    )
    sample_key = F.pmod(
        F.xxhash64("page", "node", F.lit(config.seed)), F.lit(max(node_count, 1))
    )
    sample = (
        nodes_df.where(sample_key < max_nodes)
        .orderBy(sample_key, "page", "node")
        .limit(max_nodes)
        .toArrow()
    )
    return BoostedTrees.fit(
        as_matrix(sample["features"]).T.copy(), sample["label"].to_numpy(), config
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch.slice(i, PAGES_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), PAGES_PER_BATCH)
    ):
        forest = DomForest(pages["html"].to_pylist())
        features = compute_node_features(forest)
        page_indices = np.cumsum(forest.depth == 0) - 1
        vectors = pa.FixedSizeListArray.from_arrays(features.T.ravel(), len(features))
        yield pa.record_batch(
            {
                "page": pages["page"].take(page_indices),
                "node": np.arange(len(page_indices)) - forest.roots[page_indices],
                "features": vectors.cast(pa.list_(pa.float32())),
                "label": label_nodes(forest, pages["main_text"].to_pylist()),
            }
        )


def decode(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the sum of logits, where an element is selected iff one of its children is.

    A bottom-up pass computes each node's gain: the best score its subtree can add if the node is selected. A top-down
    pass then selects the children with positive gain, or the best child if there are none. Ties favour fewer nodes.
    """
    parents = forest.parent.tolist()
    gains = logits.tolist()
    child_gain_sums = [0.0] * len(gains)
    best_gain = [-inf] * len(gains)
    best_child = [-1] * len(gains)
    for node in reversed(range(len(gains))):
        if node not in forest.texts:
            gains[node] += child_gain_sums[node] or best_gain[node]
        gain, parent = gains[node], parents[node]
        if parent != node:
            if gain > 0:
                child_gain_sums[parent] += gain
            if gain >= best_gain[parent]:
                best_gain[parent], best_child[parent] = gain, node
    is_selected = (np.array(gains) > 0) | (
        np.array(best_child)[forest.parent] == np.arange(len(gains))
    )
    return forest.above(~is_selected) == 0


def main_texts(model: BoostedTrees, pages: pa.Array) -> list[str]:
    forest = DomForest(pages.to_pylist())
    text_nodes = np.flatnonzero(
        decode(forest, model.logits(compute_node_features(forest)))
        & forest.is_kind("text")
    )
    nodes_by_page = np.split(text_nodes, np.searchsorted(text_nodes, forest.roots))[1:]
    return [
        _collapse_whitespace("".join(map(forest.texts.get, nodes.tolist())))
        for nodes in nodes_by_page
    ]


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace the `html` column with the page's main `text`, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with one space in document order.
    Pages are parsed in full, even if malformed or deeply nested. Null or empty HTML and pages without an article
    produce an empty string. All rows and other columns are preserved, but an existing `text` column is overwritten.
    """
    extract_udf = make_text_udf(partial(main_texts, model), "string", HTML_SLICE_BYTES)
    return pages.withColumn("text", extract_udf("html")).drop("html")
