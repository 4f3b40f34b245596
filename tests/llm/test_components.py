"""Tests for distributed union-find on adversarial graphs."""

import random

from tillwatch.llm.components import connected_components
from tillwatch.operators.reshape import create_local_df


def test_labels_long_path_star_and_pairs_over_multiple_iterations(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.components.EDGES_PER_TASK", 150)
    edges = [(n, n + 1) for n in range(400)]
    edges += [(1500, n) for n in range(1000, 1300)] * 2 + [
        (-n, -n - 1) for n in range(10, 60, 2)
    ]
    random.Random(1).shuffle(edges)
    graph = create_local_df(spark, edges, "left bigint, right bigint")
    actual = dict(connected_components(graph).collect())
    expected = dict.fromkeys(range(401), 0) | dict.fromkeys(
        [*range(1000, 1300), 1500], 1000
    )
    assert actual == expected | {-n: -(n | 1) for n in range(10, 60)}
