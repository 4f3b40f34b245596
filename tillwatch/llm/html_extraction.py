"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

The model scores each node with the log-odds that it is, or contains, main text. Decoding then
selects the highest-scoring set of nodes in which every node has a selected parent and every
element has a selected child, so predictions for ancestors and descendants stay consistent.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.llm.batches import BATCH_BYTES, Columns, batch_to_columns, map_texts
from tillwatch.llm.dom import Forest, NodeFlag, parse_pages
from tillwatch.llm.dom_features import (
    node_features,
    sum_over_ancestors,
    sum_over_subtree,
)
from tillwatch.llm.layouts import generate_example_pages
from tillwatch.llm.ragged import from_bytes, from_matrix
from tillwatch.models.export import export_trees
from tillwatch.models.kernels import Tree, iter_staged_margins
from tillwatch.session import materialize

MAX_PAGES = 1500
N_TREES = 20
MAX_DEPTH = 6
LEARNING_RATE = 0.3

_PAGES_PER_PARTITION = 400


def fit_extractor(labelled: DataFrame, max_pages: int = MAX_PAGES) -> list[Tree]:
    """Train an extractor on pages (`html`) labelled with their `main_text`, one block per line.

    Up to `max_pages` pages are sampled by hash; rows with a null in either column are skipped.
    The model is `N_TREES` trees of depth `MAX_DEPTH`, regardless of the input.
    """

    def build_training_rows(chunk: pa.RecordBatch) -> Columns:
        forest = parse_pages(from_bytes(chunk["html"]).to_strings())
        main_blocks = [
            set(text.split("\n")) - {""} for text in chunk["main_text"].to_pylist()
        ]
        page_indices = _page_numbers(forest)
        is_main = [
            text in main_blocks[page]
            for text, page in zip(forest.text, page_indices, strict=True)
        ]
        return {
            "page": chunk["page"].take(page_indices),
            "features": from_matrix(
                np.column_stack([*node_features(forest).values()])
            ).to_lists(),
            "label": np.minimum(sum_over_subtree(forest, np.array(is_main)), 1.0),
        }

    pages = labelled.select(
        F.xxhash64("html").alias("page"), "html", "main_text"
    ).dropna()
    sampled = (
        pages.orderBy("page")
        .limit(max_pages)
        .repartition(math.ceil(max_pages / _PAGES_PER_PARTITION))
        .sortWithinPartitions("page")
    )
    schema = "page bigint, features array<double>, label double"
    nodes = map_texts(sampled, build_training_rows, schema, column="html")
    nodes = materialize(nodes.withColumn("features", array_to_vector("features")))
    if nodes.isEmpty():
        raise ValueError("There is no labelled page to learn from")
    classifier = GBTClassifier(
        maxIter=N_TREES,
        maxDepth=MAX_DEPTH,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=10,
        seed=1,
    )
    feature_names = list(node_features(parse_pages([""])))
    return export_trees(labelled.sparkSession, classifier.fit(nodes), feature_names)


def default_extractor(spark: SparkSession) -> list[Tree]:
    """Train an extractor on synthetic pages, for sites with no labelled data."""
    return fit_extractor(generate_example_pages(spark, MAX_PAGES))


def extract_main_text(pages: DataFrame, extractor: Sequence[Tree]) -> DataFrame:
    """Replace the `html` column with the extracted main `text`. No shuffle is needed.

    Character references are decoded, whitespace within a block is collapsed, and trimmed blocks
    are joined with newlines in document order. One `<br>` becomes a space and two end a block.

    Pages of any length and depth are parsed in full, even if malformed. Null, empty and textless
    pages produce an empty string. Rows are processed independently and are not deduplicated. Other
    columns pass through, except an existing `text`. Empty input returns no rows. A node is dropped
    if keeping and dropping it score the same.
    """
    pages = pages.drop("text")

    def extract(chunk: pa.RecordBatch) -> Columns:
        forest = parse_pages(from_bytes(chunk["html"]).to_strings())
        *_, margins = iter_staged_margins(0.0, extractor, node_features(forest))
        main_nodes = np.flatnonzero(
            decode(forest, margins) & (forest.marks & NodeFlag.TEXT > 0)
        )
        blocks = [[] for _ in range(chunk.num_rows)]
        for node, page in zip(
            main_nodes.tolist(), _page_numbers(forest)[main_nodes].tolist(), strict=True
        ):
            blocks[page].append(forest.text[node])
        return batch_to_columns(chunk) | {
            "text": ["\n".join(texts) for texts in blocks]
        }

    schema = StructType(pages.drop("html").schema.fields[:]).add("text", "string")
    return map_texts(pages, extract, schema, BATCH_BYTES // 4, "html")


def decode(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Return a mask of the best consistent node selection, using bottom-up dynamic programming."""
    n_nodes = len(margins)
    parents = forest.parent.tolist()
    # A node's score is its margin plus its children's positive scores. If no child is positive,
    # the best child's score is added instead, because an element must keep at least one child.
    scores = margins.tolist()
    best_child_score = np.where(forest.marks & NodeFlag.TEXT > 0, 0.0, -np.inf).tolist()
    best_child = [n_nodes] * n_nodes
    for node in reversed(range(n_nodes)):
        score = scores[node] = scores[node] + min(best_child_score[node], 0.0)
        if (parent := parents[node]) != node:
            scores[parent] += max(score, 0.0)
            if score >= best_child_score[parent]:
                best_child_score[parent], best_child[parent] = score, node
    is_pruned = np.array([*scores, 0.0]) <= 0
    is_pruned[best_child] = False
    return sum_over_ancestors(forest, is_pruned[:-1]) == 0


def _page_numbers(forest: Forest) -> np.ndarray:
    return np.cumsum(forest.parent == np.arange(len(forest.parent))) - 1
