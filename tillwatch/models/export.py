"""Convert MLlib gradient-boosted trees to `Tree` objects whose leaf values sum to log-odds."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from tillwatch.models.kernels import LEAF, Tree
from tillwatch.session import new_scratch_path

_NODE_FIELDS = (
    "nodeData.split.featureIndex",
    "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    "nodeData.leftChild",
    "nodeData.rightChild",
    "nodeData.prediction",
    "nodeData.impurityStats[0] AS cover",
)


def export_trees(
    spark: SparkSession, model: GBTClassificationModel, input_names: Sequence[str]
) -> list[Tree]:
    """Extract trees from the saved MLlib model, the only way to access its nodes from Python.

    Nodes are collected as Arrow columns because a hyperparameter search exports dozens of models
    with up to millions of nodes.
    """
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID", "nodeData.id", *_NODE_FIELDS
    )
    nodes = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    weights = model.treeWeights
    offsets = np.searchsorted(nodes["treeID"].to_numpy(), range(len(weights) + 1))
    fields = nodes.drop_columns(["treeID", "id"])
    # Double the weights because MLlib's margin is half the log-odds.
    return [
        _build_tree(fields[offsets[i] : offsets[i + 1]], 2 * weight, input_names)
        for i, weight in enumerate(weights)
    ]


def _build_tree(nodes: pa.Table, scale: float, input_names: Sequence[str]) -> Tree:
    """Build a `Tree`, raising thresholds to the next double to turn MLlib's `<=` into `<`."""
    feature, threshold, left, right, prediction, cover = (
        c.to_numpy() for c in nodes.columns
    )
    is_split = left != LEAF
    return Tree(
        split_inputs=np.where(
            is_split, np.array(input_names, object)[feature], ""
        ).tolist(),
        split_values=np.where(is_split, np.nextafter(threshold, np.inf), 0.0).tolist(),
        left_nodes=left.tolist(),
        right_nodes=right.tolist(),
        missing_left=is_split.tolist(),
        leaf_values=np.where(is_split, 0.0, scale * prediction).tolist(),
        covers=cover.tolist(),
    )
