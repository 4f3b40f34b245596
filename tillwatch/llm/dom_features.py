"""Compute vectorized features for all DOM nodes in a batch of pages.

Each subtree is a contiguous index range, so subtree totals are computed from prefix sums.
"""

import numpy as np

from tillwatch.llm.dom import Forest, NodeFlag
from tillwatch.llm.ragged import lengths_to_offsets, run_starts

_MAX_DISTANCE = 99
_BLOCK_TYPE_MASK = (
    NodeFlag.TITLE | NodeFlag.HEADING | NodeFlag.PARAGRAPH | NodeFlag.ITEM
)
_CONTENT_MASK = NodeFlag.CONTENT_TAG | NodeFlag.CONTENT_TOKEN
_BOILERPLATE_MASK = (
    NodeFlag.FRAME_TAG
    | NodeFlag.FRAME_TOKEN
    | NodeFlag.COMMENT_TOKEN
    | NodeFlag.FORM
    | NodeFlag.CONTROL
)
_REGION_MASK = _CONTENT_MASK | _BOILERPLATE_MASK | NodeFlag.HEADER | NodeFlag.HIDDEN


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return subtree densities, tag and attribute flags, depth and sibling statistics by name."""
    nodes = np.arange(len(forest.parent))
    root = _nearest_matching_ancestor(forest, np.zeros(len(nodes), bool))
    depth = sum_over_ancestors(forest, np.ones(len(nodes)))
    own_chars = np.fromiter(map(len, forest.text), np.int64, len(nodes))
    chars = sum_over_subtree(forest, own_chars)
    n_blocks = sum_over_subtree(forest, own_chars > 0)
    page_share = _ratio(chars, chars[root])
    link_density = _ratio(sum_over_subtree(forest, forest.n_linked), chars)
    is_text = forest.marks & NodeFlag.TEXT > 0
    element = np.where(is_text, forest.parent, nodes)
    features = {
        "is_text": is_text,
        "depth": depth,
        "chars": chars,
        "page_share": page_share,
        "link_density": link_density,
        "chars_per_tag": _ratio(
            chars, sum_over_subtree(forest, forest.n_tags) + is_text
        ),
        "chars_per_block": _ratio(chars, n_blocks),
        "n_blocks": n_blocks,
        "ends_sentence": np.array(
            [text.endswith((".", "!", "?", "。")) for text in forest.text]
        ),
        "outer_share": page_share[forest.parent[element]],
        "outer_link_density": link_density[forest.parent[element]],
    }
    features |= {
        f"is_{flag.name}": forest.marks[element] & flag > 0 for flag in _BLOCK_TYPE_MASK
    }
    features |= {
        name: values[element]
        for name, values in _sibling_features(forest, chars, link_density).items()
    }

    is_main_content = _main_content_candidates(
        forest, root, own_chars - forest.n_linked
    )
    has_main_content = sum_over_subtree(forest, is_main_content) > 0
    main_content = np.flatnonzero(is_main_content)[np.cumsum(root == nodes) - 1]
    for flag in _REGION_MASK:
        region = _nearest_matching_ancestor(forest, forest.marks & flag > 0)
        features[f"steps_to_{flag.name}"] = np.where(
            region == root, _MAX_DISTANCE, depth - depth[region]
        )
        features[f"in_other_{flag.name}"] = ~has_main_content[region]
    for flag in NodeFlag.TITLE | _CONTENT_MASK:
        features[f"holds_{flag.name}"] = (
            sum_over_subtree(forest, forest.marks & flag > 0) > 0
        )
    boilerplate_depth = sum_over_ancestors(
        forest,
        (forest.marks & (_BOILERPLATE_MASK | NodeFlag.HIDDEN) > 0) & ~has_main_content,
    )
    common_ancestor = _nearest_matching_ancestor(forest, has_main_content)
    content_masks = {flag.name: forest.marks & flag > 0 for flag in _CONTENT_MASK}
    for name, mask in (content_masks | {"TITLE": features["holds_TITLE"]}).items():
        features[f"outside_core_{name}"] = (
            depth[common_ancestor]
            < depth[_nearest_matching_ancestor(forest, mask)[main_content]]
        )
    cumulative_titles = np.cumsum(forest.marks & NodeFlag.TITLE > 0)
    features["before_title"] = (
        cumulative_titles[forest.stop - 1]
        < cumulative_titles[forest.stop[main_content] - 1]
    )
    features |= {
        "holds_core": has_main_content,
        "in_core": is_main_content[common_ancestor],
        "before_core": nodes < main_content,
        "steps_from_fork": depth - depth[common_ancestor],
        "core_steps_from_fork": depth[main_content] - depth[common_ancestor],
        "fork_is_content": forest.marks[common_ancestor] & _CONTENT_MASK > 0,
        "fork_link_density": link_density[common_ancestor],
        "frames_above": boilerplate_depth,
        "framed_share": _ratio(
            sum_over_subtree(forest, own_chars * (boilerplate_depth > 0)), chars
        ),
    }
    return {name: values.astype(np.float64) for name, values in features.items()}


def sum_over_ancestors(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum `values` over each node and its ancestors."""
    closed_sums = np.bincount(forest.stop, values, len(values) + 1)[:-1]
    return np.cumsum(values - closed_sums)


def sum_over_subtree(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum integer `values` over each node's subtree."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[forest.stop] - prefix_sums[:-1]


def _nearest_matching_ancestor(forest: Forest, is_match: np.ndarray) -> np.ndarray:
    """Return each node's nearest matching ancestor (including itself), or its page root if none."""
    ancestor = np.where(is_match, np.arange(len(is_match)), forest.parent)
    while not np.array_equal(ancestor, next_ancestor := ancestor[ancestor]):
        ancestor = next_ancestor
    return ancestor


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _sibling_features(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray
) -> dict[str, np.ndarray]:
    nodes = np.arange(len(chars))
    parent = forest.parent
    n_siblings = np.bincount(parent, parent != nodes, len(nodes))[parent]
    prev_sibling = np.flatnonzero(forest.stop < forest.stop[parent])
    next_sibling = forest.stop[prev_sibling]
    features = {
        "n_siblings": n_siblings,
        "size_among_siblings": _ratio(chars * n_siblings, chars[parent]),
    }
    for name, values in {"chars": chars, "link_density": link_density}.items():
        prev_values, next_values = np.full((2, len(nodes)), -1.0)
        prev_values[next_sibling], next_values[prev_sibling] = (
            values[prev_sibling],
            values[next_sibling],
        )
        features |= {f"previous_{name}": prev_values, f"next_{name}": next_values}
    return features


def _main_content_candidates(
    forest: Forest, root: np.ndarray, non_link_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of one main content candidate per page, the reference for relative features.

    The candidate is the container with the most non-link text of its own. Text is weighted up
    under content flags or alongside a title, and heavily down under boilerplate and comment flags.
    """
    is_container = (
        forest.marks & (NodeFlag.TEXT | _BLOCK_TYPE_MASK & ~NodeFlag.ITEM) == 0
    )
    has_title = sum_over_subtree(forest, forest.marks & NodeFlag.TITLE > 0) > 0
    penalties = sum_over_ancestors(
        forest, (forest.marks & (_BOILERPLATE_MASK | NodeFlag.HIDDEN) > 0) & ~has_title
    )
    penalties += sum_over_ancestors(
        forest, forest.marks & (NodeFlag.FRAME_TAG | NodeFlag.HEADER) > 0
    )
    container = _nearest_matching_ancestor(forest, is_container)
    boosts = sum(
        sum_over_ancestors(forest, forest.marks & flag > 0) > 0
        for flag in _CONTENT_MASK
    )
    boosts += (has_title & (root != np.arange(len(root))))[container]
    weight = non_link_chars * 4.0**boosts * 0.02 ** np.minimum(penalties, 3)
    order = np.lexsort([-np.bincount(container, weight, len(root)), root])
    is_main_content = np.zeros(len(root), bool)
    is_main_content[order[run_starts(root[order])]] = True
    return is_main_content
