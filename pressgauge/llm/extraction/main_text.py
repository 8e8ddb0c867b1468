"""Main text extraction: score each DOM node with boosted trees, then decode the best consistent node selection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length

from pressgauge.llm.batches import map_texts
from pressgauge.llm.boosting import BoostedTrees, fit_boosted_trees
from pressgauge.llm.corpus import uniform, sanitize_text
from pressgauge.llm.extraction.dom import Forest
from pressgauge.llm.extraction.features import node_features, node_labels
from pressgauge.llm.extraction.layouts import generate_labelled_pages
from pressgauge.sources.sizing import repartition_if_small

# Training layouts use text blocks up to this length, falling back to the placeholder if the crawl has no text.
MAX_BLOCK_CHARS = 4000
PLACEHOLDER_BLOCK = "This sentence stands in for the text of a page, so that a layout has something to show."


def fit_extractor(
    pages: list[str], rounds: int = 80, max_depth: int = 5, learning_rate: float = 0.3
) -> BoostedTrees:
    """Train on pages where ``data-main="1"`` labels the main text and ``data-main="0"`` excludes parts of it."""
    forest = Forest.of(pages)
    return fit_boosted_trees(
        node_features(forest), node_labels(forest), rounds, max_depth, learning_rate
    )


def generate_training_pages(
    pages: DataFrame, count: int = 1500, max_blocks: int = 2000, seed: int = 42
) -> list[str]:
    """Generate ``count`` labelled pages with random layouts from up to ``max_blocks`` text blocks of ``pages``."""

    def extract_blocks(texts: pa.Array) -> dict[str, list[list[str]]]:
        return {"blocks": [Forest.of([page]).texts for page in texts.to_pylist()]}

    sample_df = pages.filter(
        uniform(seed, "page_id", "url") * pages.count() < max_blocks
    )
    blocks_df = map_texts(
        sample_df.select(sanitize_text("html").alias("text")),
        extract_blocks,
        "blocks array<string>",
    )
    valid_df = blocks_df.select(explode("blocks").alias("block")).filter(
        length("block").between(1, MAX_BLOCK_CHARS)
    )
    selected_df = valid_df.distinct().orderBy(uniform(seed, "block")).limit(max_blocks)
    return generate_labelled_pages(
        [row.block for row in selected_df.collect()] or [PLACEHOLDER_BLOCK], count, seed
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return one row per input row with ``page_id``, ``url`` and the main ``text`` extracted from the full ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines in document order. ``<br>`` ends a block. Scripts, styles, form controls and hidden elements are
    always excluded.

    Null or empty HTML, or a page with no main text, yields an empty string. Malformed markup and arbitrarily deep
    nesting are parsed in linear time. Null IDs, null URLs and duplicate rows are preserved, empty input returns no
    rows, and other columns are ignored.
    """
    html_df = repartition_if_small(
        pages.select("page_id", "url", sanitize_text("html").alias("text"))
    )
    return map_texts(
        html_df,
        lambda texts: {"text": predict_main_texts(texts.to_pylist(), model)},
        "text string",
    )


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    forest = Forest.of(pages)
    return forest.joined(decode(forest.parents, model.log_odds(node_features(forest))))


def decode(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """Return the most likely node selection that is consistent with the tree structure.

    Every selected node must have a selected parent (unless it is a root) and a selected child (unless it is a leaf).
    A bottom-up pass computes each subtree's best score given that its root is selected, and a top-down pass recovers
    the selection. Ties go to the first child.
    """
    scores = log_odds.tolist()
    child_gains = [0.0] * len(parents)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            scores[node] += child_gains[node] or scores[best_child[node]]
        if (parent := parents[node]) >= 0:
            child_gains[parent] += max(scores[node], 0.0)
            if best_child[parent] < 0 or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        selected.append(
            scores[node] > 0
            if parent < 0
            else selected[parent] and (scores[node] > 0 or best_child[parent] == node)
        )
    return selected
