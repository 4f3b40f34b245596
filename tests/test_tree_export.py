"""Tests that deep trees are exported from MLlib losslessly and with low memory overhead."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from tillwatch.models.export import export_trees
from tillwatch.models.kernels import LEAF, Tree, iter_staged_margins

INPUTS = ("a", "b", "c", "d")
VALUES = np.random.default_rng(1).random((4_000, len(INPUTS)))
LABELS = np.sin(20 * VALUES).sum(axis=1) > 0


@pytest.fixture(scope="module")
def vectors(spark):
    rows = zip(map(Vectors.dense, VALUES), map(float, LABELS), strict=True)
    return spark.createDataFrame(rows, ["features", "label"])


@pytest.fixture(scope="module")
def deep_model(vectors):
    return GBTClassifier(maxIter=8, maxDepth=10).fit(vectors)


def test_deep_tree_export_preserves_nodes_and_margins(spark, vectors, deep_model):
    trees = export_trees(spark, deep_model, INPUTS)
    assert [len(tree.covers) for tree in trees] == [
        tree.numNodes for tree in deep_model.trees
    ]
    assert {tree.covers[0] for tree in trees} == {len(VALUES)}
    *_, margins = iter_staged_margins(
        0.0, trees, dict(zip(INPUTS, VALUES.T, strict=True))
    )
    expected = [
        2 * row.rawPrediction[1] for row in deep_model.transform(vectors).collect()
    ]
    assert margins.tolist() == pytest.approx(expected)


def test_export_peak_memory_per_node_is_bounded(spark, deep_model):
    # Warm up first so that module imports are excluded from the measurement.
    export_trees(spark, deep_model, INPUTS)
    tracemalloc.start()
    try:
        export_trees(spark, deep_model, INPUTS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / deep_model.totalNumNodes < 400


def test_tree_without_splits_exports_as_single_leaf(spark, vectors):
    model = GBTClassifier(maxIter=1, minInfoGain=10.0).fit(vectors)
    value = pytest.approx(2 * (2 * LABELS.mean() - 1))
    leaf = Tree([""], [0.0], [LEAF], [LEAF], [False], [value], [len(VALUES)])
    assert export_trees(spark, model, INPUTS) == [leaf]
