"""Test Shapley values and permutation importance against their definitions."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests import samples
from tests.comparison import roc_auc, sorted_tuples
from tillwatch.models.ensemble import TreeModel
from tillwatch.models.kernels import LEAF
from tillwatch.operators.imputation import with_model_inputs
from tillwatch.plans.catalog import QUERIES
from tillwatch.schema import FEATURES, MODEL_INPUTS

USED_INPUTS = (
    "transaction_amount",
    "velocity_score",
    "customer_age",
    "amount_per_item",
    "is_young",
)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    trees = [samples.random_tree(rng, depth, USED_INPUTS) for depth in (0, 1, 3, 5, 7)]
    return TreeModel(
        -0.25, {name: float(samples.PAYMENT[name]) for name in FEATURES}, trees
    )


@pytest.fixture(scope="module")
def transactions(spark):
    return samples.make_dataframe(
        spark, "raw_transactions", samples.random_transactions(80)
    )


@pytest.fixture(scope="module")
def by_definition(transactions, model):
    """Map each transaction ID to its model inputs and brute-force Shapley values."""
    rows = with_model_inputs(transactions, model.fill_values).collect()
    assert any(row.amount_per_item is None for row in rows)
    return {
        row.id: (
            row,
            {name: brute_force_shapley(model, row, name) for name in USED_INPUTS},
        )
        for row in rows
    }


def coalition_value(model, row, coalition):
    def evaluate_subtree(tree, node):
        left = tree.left_nodes[node]
        right = tree.right_nodes[node]
        if left == LEAF:
            return tree.leaf_values[node]
        if tree.split_inputs[node] not in coalition:
            return (
                sum(
                    tree.covers[child] * evaluate_subtree(tree, child)
                    for child in (left, right)
                )
                / tree.covers[node]
            )
        value = row[tree.split_inputs[node]]
        goes_left = (
            tree.missing_left[node]
            if value is None
            else value < tree.split_values[node]
        )
        return evaluate_subtree(tree, left if goes_left else right)

    return model.base_margin + sum(evaluate_subtree(tree, 0) for tree in model.trees)


def brute_force_shapley(model, row, feature):
    other_features = [other for other in USED_INPUTS if other != feature]
    return sum(
        (
            coalition_value(model, row, {*coalition, feature})
            - coalition_value(model, row, coalition)
        )
        / (len(USED_INPUTS) * math.comb(len(other_features), size))
        for size in range(len(USED_INPUTS))
        for coalition in combinations(other_features, size)
    )


def test_reports_list_all_features_for_empty_input(spark, folders):
    ranking_df = QUERIES["attribution_ranking"](spark, folders["empty"])
    assert sorted_tuples(ranking_df, "rank_no", "input_name", "mean_contribution") == [
        (rank, name, None) for rank, name in enumerate(MODEL_INPUTS, 1)
    ]
    importance_df = QUERIES["permutation_importance"](spark, folders["empty"])
    assert sorted_tuples(importance_df) == [
        (name, None, None, None) for name in sorted(FEATURES)
    ]
    assert QUERIES["explain_predictions"](spark, folders["empty"]).isEmpty()
