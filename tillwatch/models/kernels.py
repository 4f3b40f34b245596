"""Vectorized tree evaluation on an Arrow batch of model inputs, with NaN for missing values.

Expressing an ensemble as nested conditionals generates a method too large for the JVM to compile.
Traversing each tree level by level for a whole batch is several times faster at any size.
Shallow trees are faster still: each split is evaluated on a full column and cached for later trees.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
# Maximum depth at which a tree's node indices fit in one byte.
_SHALLOW_DEPTH = 7
_CACHED_SPLITS = 1_024

Batch = dict[str, np.ndarray]
# Maps (column index, threshold, missing_left) to a mask with 1 for each row that goes left.
SplitTest = Callable[[int, float, bool], np.ndarray]
# Maps each input on the path to a node to (mask of matching rows, cover fraction).
Conditions = dict[str, tuple[np.ndarray, float]]


class Tree(NamedTuple):
    """A decision tree stored as parallel lists with one entry per node. Node 0 is the root."""

    split_inputs: Sequence[str]
    split_values: Sequence[float]
    left_nodes: Sequence[int]
    right_nodes: Sequence[int]
    missing_left: Sequence[bool]
    leaf_values: Sequence[float]
    covers: Sequence[float]


def to_batch(inputs: pa.StructArray) -> Batch:
    """Convert a struct column to NumPy arrays keyed by field name."""
    columns = (column.to_numpy(zero_copy_only=False) for column in inputs.flatten())
    return dict(zip((field.name for field in inputs.type), columns, strict=True))


def to_lists(columns: Sequence[np.ndarray]) -> pa.ListArray:
    """Combine `columns` into an Arrow list array with one list per row."""
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(columns)), values)


def iter_staged_margins(
    base_margin: float, trees: Sequence[Tree], batch: Batch
) -> Iterator[np.ndarray]:
    """Yield the batch's cumulative margins before the first tree and after each tree."""
    matrix = np.stack([*batch.values()])
    indices = {name: i for i, name in enumerate(batch)}
    margins = np.full(matrix.shape[1], base_margin)
    score_tree = _make_tree_scorer(matrix)
    yield margins
    for tree in trees:
        margins = margins + score_tree(tree, indices)
        yield margins


def compute_perturbed_margins(
    base_margin: float, trees: Sequence[Tree], batch: Batch, overrides: Sequence[Batch]
) -> list[np.ndarray]:
    """Compute the batch's margins with each set of input `overrides` applied separately."""
    matrix = np.stack(
        [values for part in (batch, *overrides) for values in part.values()]
    )
    counter = count()
    score_tree = _make_tree_scorer(matrix)
    indices, *remaps = (
        {name: next(counter) for name in part} for part in (batch, *overrides)
    )
    margins = [np.full(matrix.shape[1], base_margin) for _ in overrides]
    for tree in trees:
        baseline = score_tree(tree, indices)
        features = set(tree.split_inputs)
        for total, remap in zip(margins, remaps, strict=True):
            total += (
                baseline
                if features.isdisjoint(remap)
                else score_tree(tree, indices | remap)
            )
    return margins


def expected_value(tree: Tree, node: int = 0) -> float:
    """Return the cover-weighted mean of the leaf values under `node`."""
    if tree.left_nodes[node] == LEAF:
        return tree.leaf_values[node]
    return sum(
        weight * expected_value(tree, child)
        for child, weight in _get_weighted_children(tree, node)
    )


def shapley_weights(cover_fractions: tuple[float, ...]) -> np.ndarray:
    """Tabulate a unit leaf's Shapley values by path input and bitmask of satisfied conditions.

    A leaf's value function is a product with one factor per input: 1 or 0 if the input is known,
    otherwise its cover fraction. The Shapley value of such a game is the integral of a polynomial
    (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    depth = len(cover_fractions)
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    baseline = np.array(cover_fractions)[:, None]
    delta = (np.arange(2**depth) >> np.arange(depth)[:, None] & 1) - baseline
    factors = baseline[..., None] + delta[..., None] * (points + 1) / 2
    return delta * (factors.prod(axis=0) / factors @ weights) / 2


def compute_shap_values(
    trees: Sequence[Tree],
    batch: Batch,
    get_weights: Callable[[tuple[float, ...]], np.ndarray],
) -> list[np.ndarray]:
    """Compute exact SHAP values for every input and row, using one table lookup per leaf."""
    totals = {name: np.zeros(len(values)) for name, values in batch.items()}
    for tree in trees:
        for value, conditions in _iter_leaves(tree, 0, batch, {}):
            if conditions:
                masks, fractions = zip(*conditions.values(), strict=True)
                bitmask = sum(
                    mask * np.uint16(1 << bit) for bit, mask in enumerate(masks)
                )
                bitmask = bitmask.astype(np.intp)
                for name, weights in zip(
                    conditions, value * get_weights(fractions), strict=True
                ):
                    totals[name] += weights.take(bitmask)
    return list(totals.values())


def _make_tree_scorer(
    matrix: np.ndarray,
) -> Callable[[Tree, dict[str, int]], np.ndarray]:
    """Build a function mapping a tree and its input indices in `matrix` to per-row leaf values."""

    @lru_cache(_CACHED_SPLITS)
    def evaluate_split(index: int, threshold: float, missing_left: bool) -> np.ndarray:
        is_below = matrix[index] < threshold
        return (is_below | np.isnan(matrix[index]) if missing_left else is_below).view(
            np.uint8
        )

    def score_tree(tree: Tree, indices: dict[str, int]) -> np.ndarray:
        depth = _get_depth(tree)
        if depth <= _SHALLOW_DEPTH and len(tree.covers) < 2 ** (_SHALLOW_DEPTH + 1):
            return np.take(
                tree.leaf_values, _select_leaves(tree, 0, indices, evaluate_split)
            )
        return np.take(tree.leaf_values, _walk_to_leaves(tree, depth, matrix, indices))

    return score_tree


def _get_depth(tree: Tree) -> int:
    depth, level = 0, [0]
    while parents := [node for node in level if tree.left_nodes[node] != LEAF]:
        level = [
            side[node]
            for side in (tree.left_nodes, tree.right_nodes)
            for node in parents
        ]
        depth += 1
    return depth


def _select_leaves(
    tree: Tree, node: int, indices: dict[str, int], evaluate_split: SplitTest
) -> np.ndarray | int:
    """Return each row's leaf index under `node`, selecting between subtrees with bitmasks."""
    if tree.left_nodes[node] == LEAF:
        return node
    left = _select_leaves(tree, tree.left_nodes[node], indices, evaluate_split)
    right = _select_leaves(tree, tree.right_nodes[node], indices, evaluate_split)
    index = indices.get(tree.split_inputs[node], 0)
    is_left = evaluate_split(index, tree.split_values[node], tree.missing_left[node])
    return right ^ (is_left * (left ^ right))


def _walk_to_leaves(
    tree: Tree, depth: int, matrix: np.ndarray, indices: dict[str, int]
) -> np.ndarray:
    """Return each row's leaf index by traversing level by level. Leaves point to themselves."""
    children = np.column_stack([tree.right_nodes, tree.left_nodes])
    is_leaf = children[:, 1] == LEAF
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    rows = np.arange(matrix.shape[1])
    nodes = np.zeros(matrix.shape[1], np.intp)
    column_offsets = len(rows) * np.array(
        [indices.get(name, 0) for name in tree.split_inputs]
    )
    splits = np.array(tree.split_values)
    missing_left = np.array(tree.missing_left)
    for _ in range(depth):
        values = matrix.take(column_offsets.take(nodes) + rows)
        is_left = (values < splits.take(nodes)) | (
            np.isnan(values) & missing_left.take(nodes)
        )
        nodes = children.take(2 * nodes + is_left)
    return nodes


def _goes_left(tree: Tree, node: int, batch: Batch) -> np.ndarray:
    values = batch[tree.split_inputs[node]]
    threshold = tree.split_values[node]
    return ~(values >= threshold) if tree.missing_left[node] else values < threshold


def _get_weighted_children(tree: Tree, node: int) -> list[tuple[int, float]]:
    children = tree.left_nodes[node], tree.right_nodes[node]
    total_cover = sum(tree.covers[child] for child in children)
    return [(child, tree.covers[child] / total_cover) for child in children]


def _iter_leaves(
    tree: Tree, node: int, batch: Batch, conditions: Conditions
) -> Iterator[tuple[float, Conditions]]:
    if tree.left_nodes[node] == LEAF:
        yield tree.leaf_values[node], conditions
        return
    name = tree.split_inputs[node]
    is_left = _goes_left(tree, node, batch)
    path_mask, fraction = conditions.get(name, (True, 1.0))
    for (child, weight), mask in zip(
        _get_weighted_children(tree, node), (is_left, ~is_left), strict=True
    ):
        yield from _iter_leaves(
            tree,
            child,
            batch,
            conditions | {name: (path_mask & mask, fraction * weight)},
        )
