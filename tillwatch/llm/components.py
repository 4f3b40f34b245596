"""Compute connected components with distributed union-find.

Each task runs union-find on a bounded subset of the edges. A node that appears in several tasks
links its local roots, and those links form a much smaller graph for the next round. Roots are
chosen at random, so even a long path shrinks by a constant factor per round.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import iter_tables
from tillwatch.llm.tokens import mix64
from tillwatch.operators.joins import HOT_KEY_SHARE

EDGES_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node id.

    `edges_df` has `left` and `right` columns and should already be materialized.
    """
    n_edges = edges_df.count()
    if n_edges <= EDGES_PER_TASK:
        return _final_roots(edges_df).withColumnRenamed("root", "component")
    parent_dfs = []
    while n_edges > EDGES_PER_TASK:
        parent_df, edges_df = _contract_edges(
            edges_df, n_edges, seed=len(parent_dfs) + 1
        )
        parent_dfs.append(parent_df)
        n_edges = edges_df.count()
    roots_df = _final_roots(edges_df)
    for parent_df in reversed(parent_dfs):
        parent_roots_df = roots_df.withColumnRenamed("node", "parent")
        roots_df = parent_df.join(parent_roots_df, "parent", "left").select(
            "node", F.coalesce("root", "parent").alias("root")
        )
    roots_df = frames.materialize(roots_df, "roots")
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("n")
    )
    labelled_df = frames.skew_aware_join(roots_df, components_df, "root", "node")
    return frames.materialize(labelled_df.select("node", "component"), "components")


def _final_roots(small_edges_df: DataFrame) -> DataFrame:
    return frames.materialize(_local_roots(small_edges_df.coalesce(1), seed=0), "roots")


def _contract_edges(
    edges_df: DataFrame, n_edges: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction round, returning each node's `parent` and the contracted edges."""
    symmetric_df = edges_df.select("left", "right").union(
        edges_df.select("right", "left")
    )
    hot_nodes = symmetric_df.freqItems(["left"], HOT_KEY_SHARE).first()[0]
    # Co-locate each node's edges, but partition a hot node's edges by neighbour to avoid skew.
    partition_key = F.when(F.col("left").isin(hot_nodes), F.col("right")).otherwise(
        F.col("left")
    )
    partitioned_df = symmetric_df.repartition(
        math.ceil(2 * n_edges / EDGES_PER_TASK), partition_key
    )
    forest_df = frames.materialize(
        _local_roots(partitioned_df.sortWithinPartitions(partition_key), seed), "forest"
    )
    random_root = F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("parent")
    parent_df = frames.materialize(
        forest_df.groupBy("node").agg(random_root), "parents"
    )
    contracted_df = (
        forest_df.join(parent_df, "node")
        .filter(F.col("root") != F.col("parent"))
        .select(F.col("root").alias("left"), F.col("parent").alias("right"))
    )
    return parent_df, frames.materialize(contracted_df.distinct(), "edges")


def _local_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    """Find each node's root within each block of edges. Seed 0 makes the smallest node the root."""
    block_size = EDGES_PER_TASK

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_tables(batches, block_size):
            endpoints = np.stack([block["left"].to_numpy(), block["right"].to_numpy()])
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            if seed:
                order = np.argsort(mix64(mix64(nodes) + np.uint64(seed)))
                nodes = nodes[order]
                endpoints = np.argsort(order)[endpoints]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[union_find(len(nodes), endpoints)]}
            )

    return edges_df.mapInArrow(find_roots, "node bigint, root bigint")


def union_find(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component.

    Repeatedly attaches larger roots to smaller ones and applies path compression.
    """
    parent = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent
