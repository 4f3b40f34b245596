"""Tests for batch margin computation with shallow and deep trees."""

import math
import random
from unittest import mock

import numpy as np
import pytest

from tests import samples
from tillwatch.models.kernels import (
    LEAF,
    Tree,
    compute_perturbed_margins,
    iter_staged_margins,
)

INPUTS = ["transaction_amount", "num_items", "velocity_score"]


def full_tree(rng, depth):
    internal_nodes = [
        (
            rng.choice(INPUTS),
            float(rng.randrange(9)),
            2 * n + 1,
            2 * n + 2,
            n % 3 > 0,
            0.0,
            1.0,
        )
        for n in range(2**depth - 1)
    ]
    leaves = [("", 0.0, LEAF, LEAF, False, rng.random(), 1.0) for _ in range(2**depth)]
    return Tree(*map(list, zip(*internal_nodes, *leaves, strict=True)))


def random_batch(rng, n_rows=400):
    values = [*range(9), 80, 500, math.nan, math.inf, -math.inf]
    return {name: np.array(rng.choices(values, k=n_rows), float) for name in INPUTS}


def row_by_row_margins(trees, batch):
    for values in zip(*batch.values(), strict=True):
        margin = 0.5
        row = dict(zip(batch, values, strict=True))
        for tree in trees:
            node = 0
            while tree.left_nodes[node] != LEAF:
                value = row[tree.split_inputs[node]]
                threshold = tree.split_values[node]
                go_left = (
                    tree.missing_left[node] if math.isnan(value) else value < threshold
                )
                node = (tree.left_nodes if go_left else tree.right_nodes)[node]
            margin += tree.leaf_values[node]
        yield margin


@pytest.mark.parametrize("depth", [0, 1, 5, 7, 8, 10])
@pytest.mark.parametrize("n_rows", [0, 400])
def test_margins_match_row_by_row_traversal(depth, n_rows):
    rng = random.Random(depth)
    trees = [full_tree(rng, depth) for _ in range(4)]
    trees += [samples.random_tree(rng, depth, INPUTS) for _ in range(4)]
    batch = random_batch(rng, n_rows)
    perturbation = {"num_items": np.full(n_rows, 2.0)}
    *_, margins = iter_staged_margins(0.5, trees, batch)
    assert margins.tolist() == list(row_by_row_margins(trees, batch))
    (perturbed_margins,) = compute_perturbed_margins(0.5, trees, batch, [perturbation])
    assert perturbed_margins.tolist() == list(
        row_by_row_margins(trees, batch | perturbation)
    )


def test_shallow_trees_evaluate_shared_splits_once():
    rng = random.Random(2)
    tree = full_tree(rng, 5)
    batch = random_batch(rng)
    call_counts = []
    for n_trees in (1, 200):
        with mock.patch("numpy.isnan", wraps=np.isnan) as isnan_spy:
            list(iter_staged_margins(0.0, [tree] * n_trees, batch))
        call_counts.append(isnan_spy.call_count)
    assert call_counts[0] == call_counts[1] > 0
