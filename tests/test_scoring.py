"""Tests for the model registry and batch scoring jobs. All requests are synthetic."""

import json
import logging
import math
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tests import samples
from tests.comparison import sorted_tuples
from tests.samples import (
    PAYMENT,
    make_dataframe,
    make_prediction,
    make_stump,
    make_transaction,
)
from tillwatch.models.ensemble import TreeModel
from tillwatch.models.kernels import iter_staged_margins
from tillwatch.models.registry import Registry
from tillwatch.models.scoring import make_matrix_scorer, score, score_with_function
from tillwatch.schema import FEATURES, MODEL_INPUTS
from tillwatch.sources.table import Table

FILL_VALUES = {name: float(PAYMENT[name]) for name in FEATURES}


@pytest.fixture
def store(new_store):
    amounts = {1: 50.0, 2: 150.0, 3: 250.0, 4: math.nan}
    return new_store(
        raw_transactions=[
            make_transaction(n, transaction_amount=a) for n, a in amounts.items()
        ],
        predictions=[
            make_prediction(10, 1),
            make_prediction(4, 1),
            make_prediction(7, 99),
        ],
    )


def test_threshold_value_goes_right_and_missing_ratio_takes_default_branch(spark):
    tree = make_stump("amount_per_item", 44.0, -1.0, 1.0)
    trees = [
        tree,
        tree._replace(missing_left=[True] * 3, leaf_values=[0.0, -10.0, 10.0]),
    ]
    df = make_dataframe(
        spark,
        "raw_transactions",
        [make_transaction(n, num_items=n) for n in (-1, 2, 3)],
    )
    margins_df = df.select(
        "id", TreeModel(0.5, FILL_VALUES, trees).margin().alias("margin")
    )
    assert sorted_tuples(margins_df) == [(-1, -8.5), (2, 11.5), (3, -10.5)]


def test_decision_threshold_is_applied_before_rounding(spark):
    df = make_dataframe(spark, "raw_transactions", [make_transaction(1)])
    scored_df = score(df, TreeModel(-1e-5, FILL_VALUES, []))
    assert sorted_tuples(scored_df, "fraud_probability", "predicted_fraud") == [
        (0.5, False)
    ]


def test_rejects_model_too_large_to_send_to_executors(monkeypatch):
    monkeypatch.setattr("tillwatch.models.ensemble.MAX_NODES", 5)
    with pytest.raises(ValueError, match="this one has 6"):
        TreeModel(0.0, FILL_VALUES, [make_stump("is_young", 1.0, 0.0, 1.0)] * 2)


def test_external_model_receives_features_in_model_input_order(spark):
    df = make_dataframe(
        spark, "raw_transactions", [make_transaction(1, num_items=None)]
    )
    feature_index = MODEL_INPUTS.index("amount_per_item")
    scored_df = score_with_function(
        df, make_matrix_scorer(lambda x: x[:, feature_index] / 100), FILL_VALUES
    )
    assert sorted_tuples(scored_df, "probability", "predicted_fraud") == [(0.44, False)]


def test_registered_model_loads_by_version_stage_and_path(store):
    registry = Registry(store)
    model = TreeModel(0.25, FILL_VALUES, [make_stump("is_young", 1.0, 0.1, 0.2)], "3")
    assert registry.register(model, "first") == registry.register(model, "first") == 3
    assert registry.load("3") == model
    assert registry.load().version == "1"

    registry.promote(3)
    assert registry.load() == model
    registry.promote(1)
    assert [row.stage for row in registry.versions()] == [
        "Production",
        "Staging",
        "Archived",
    ]

    model.save(store.root / "exported.json")
    assert registry.load(f"{store.root}/exported.json") == replace(
        model, version="exported"
    )


def test_models_are_loaded_in_groups_of_bounded_size(new_store, monkeypatch):
    ensembles = [
        [make_stump("num_items", 1.0, 0.0, 1.0)] * n_trees for n_trees in (1, 1, 2, 1)
    ]
    registry = Registry(
        new_store(**samples.registry(*(("None", trees) for trees in ensembles)))
    )
    monkeypatch.setattr("tillwatch.models.registry.MAX_NODES", 6)
    groups = registry.in_groups(registry.versions())
    assert [[row.version_no for row in group] for group in groups] == [[1, 2], [3], [4]]


def test_tree_traversal_takes_one_step_per_level_not_per_node():
    tree = samples.random_tree(random.Random(1), 10, ["transaction_amount"])
    with mock.patch("numpy.isnan", wraps=np.isnan) as isnan_spy:
        list(iter_staged_margins(0.0, [tree], {"transaction_amount": np.arange(300.0)}))
    assert isnan_spy.call_count == 10 and len(tree.covers) > 50
