"""Verify bucketed candidate pairs and compute the exact connected components of their links.

An all-pairs comparison within a bucket is quadratic for large near-duplicate clusters, but nodes
that are already connected can be skipped. Each entry is first compared with its bucket's pivot,
which connects most of a cluster. A second pass compares all remaining cross-component pairs, so
the components match those of the full similarity graph. These pairs are enumerated only for small
buckets; large buckets are compared in blocks (see `verification`).
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.components import connected_components
from tillwatch.llm.verification import Similarity, verify_blocks, verify_pairs

# Buckets with more nodes than this are verified in blocks instead of pair by pair.
SMALL_BUCKET = 16


class Candidates(NamedTuple):
    """Three materialized tables of candidate nodes, and the criteria for linking them.

    `postings` has one row per `group` and `bucket`, with a prefilter value in `clue`. Groups need
    comparing only if they share a bucket and their `clue` values satisfy `may_link`. Whenever
    `may_link(a, b)` holds, `may_link(a, a)` or `may_link(b, b)` must also hold. `members` maps
    each group to its `node` ids, which include the group's own id, and `texts` maps each node to
    its `text`.
    """

    postings: DataFrame
    members: DataFrame
    texts: DataFrame
    similarity: Similarity
    may_link: Callable[[Column, Column], Column]


def linked_components(candidates: Candidates) -> DataFrame:
    """Return each linked `node` with its `component`, identified by its smallest node id."""
    postings, members, texts, similarity, may_link = candidates
    pairs = frames.materialize(_pivot_pairs(postings, members, may_link), "pairs")
    links = frames.materialize(verify_pairs(pairs, texts, similarity), "links")
    components = connected_components(links)
    nodes = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    entries = _multi_component_buckets(candidates, nodes)
    if entries.isEmpty():
        return components
    return connected_components(
        links.union(_cross_component_links(candidates, entries, nodes, True))
    )


def all_links(candidates: Candidates) -> DataFrame:
    """Return every link (`left`, `right`), at the cost of comparing already connected nodes."""
    nodes = candidates.members.withColumn("component", F.col("node"))
    return _cross_component_links(
        candidates, _multi_component_buckets(candidates, nodes), nodes, False
    ).distinct()


def _pivot_pairs(
    postings: DataFrame, members: DataFrame, may_link: Callable
) -> DataFrame:
    """Pair each group with its buckets' pivots (smallest group ids) and with its own members."""
    pivots = postings.groupBy("bucket").agg(
        F.min(F.struct("group", "clue")).alias("pivot"), F.count("*").alias("n")
    )
    return (
        frames.skew_aware_join(postings, pivots.filter("n > 1"), "bucket", "group")
        .filter(may_link(F.col("pivot.clue"), F.col("clue")))
        .select(F.col("pivot.group").alias("left"), F.col("group").alias("right"))
        .union(members.select("group", "node"))
        .filter(F.col("left") < F.col("right"))
        .distinct()
    )


def _multi_component_buckets(candidates: Candidates, nodes: DataFrame) -> DataFrame:
    """Return one entry per group and component for each bucket spanning multiple components.

    `n` is the bucket's node count, and `in_minority` flags entries outside its largest component.
    `block` is the minimum hash of the bucket's groups, so buckets with mostly the same groups tend
    to share a block.
    """
    entries = candidates.postings.join(
        nodes.groupBy("group", "component").count(), "group"
    )
    bucket_stats = (
        entries.groupBy("bucket", "component")
        .agg(
            F.sum("count").alias("count"),
            F.min(F.xxhash64("group")).alias("block"),
            F.max(candidates.may_link(F.col("clue"), F.col("clue"))).alias("is_live"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n"),
            F.min("block").alias("block"),
            F.max_by("component", "count").alias("largest"),
            (F.max("is_live") & (F.count("*") > 1)).alias("is_open"),
        )
    )
    in_minority = (F.col("component") != F.col("largest")).alias("in_minority")
    joined = frames.skew_aware_join(
        entries, bucket_stats.filter("is_open"), "bucket", "group"
    )
    output_cols = "bucket", "block", "n", "group", "component", "clue"
    return frames.materialize(joined.select(*output_cols, in_minority), "mixed-buckets")


def _cross_component_links(
    candidates: Candidates, entries: DataFrame, nodes: DataFrame, spanning: bool
) -> DataFrame:
    """Verify and materialize the links between different components that share a bucket."""
    _, _, texts, similarity, may_link = candidates
    is_small = F.col("n") <= SMALL_BUCKET
    pairs = frames.materialize(
        _cross_component_pairs(entries.filter(is_small), nodes, may_link), "pairs"
    )
    links = verify_pairs(pairs, texts, similarity)
    if not entries.filter(~is_small).isEmpty():
        blocks = (
            entries.filter(~is_small)
            .groupBy("block", "group", "component")
            .agg(F.max("in_minority").alias("in_minority"))
            .join(nodes, ["group", "component"])
            .join(texts.select("node", "text"), "node")
        )
        links = links.union(
            verify_blocks(frames.materialize(blocks, "blocks"), similarity, spanning)
        )
    return frames.materialize(links, "links")


def _cross_component_pairs(
    entries: DataFrame, nodes: DataFrame, may_link: Callable
) -> DataFrame:
    """Prefilter cross-component entry pairs with `may_link`, then expand them to node pairs."""
    entry = F.struct("group", "component", "clue")
    pairs = (
        entries.select("bucket", entry.alias("a"))
        .join(entries.select("bucket", entry.alias("b")), "bucket")
        .filter(
            F.expr("a.component < b.component")
            & may_link(F.col("a.clue"), F.col("b.clue"))
        )
        .select(
            *(
                F.struct(f"{side}.group", f"{side}.component").alias(side)
                for side in "ab"
            )
        )
        .distinct()
    )
    for side in "ab":
        join_key = F.struct("group", "component").alias(side)
        pairs = pairs.join(
            nodes.select(join_key, F.col("node").alias(f"node_{side}")), side
        )
    return pairs.select(
        F.least("node_a", "node_b").alias("left"),
        F.greatest("node_a", "node_b").alias("right"),
    )
