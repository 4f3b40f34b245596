"""Exact Jaccard verification of candidate pairs, or of blocks of texts using matrix products."""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import Columns, batch_to_columns, map_texts
from tillwatch.llm.components import union_find
from tillwatch.llm.ragged import Ragged, from_bytes, run_starts

# Approximate text size on each side of a tile, including `_ENTRY_BYTES` of overhead per text.
TILE_BYTES = 2 << 20
_ENTRY_BYTES = 1024
_SHINGLES_PER_PRODUCT = 1024
_EDGE_SCHEMA = "left bigint, right bigint"


class Similarity(NamedTuple):
    """Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`."""

    shingler: Callable[[Ragged, int], Ragged]
    shingle_size: int
    threshold: float

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding error."""
        if self.shingle_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a positive size, and the threshold must be in (0, 1]"
            )
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the shingle hashes of each text, including duplicates."""
        return self.shingler(from_bytes(texts), self.shingle_size)

    def is_reached(
        self, intersection_size: np.ndarray, size_sum: np.ndarray
    ) -> np.ndarray:
        """Check which set pairs meet the threshold, given their intersection and summed sizes."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return (intersection_size > 0) & (
            intersection_size * (numerator + denominator) >= size_sum * numerator
        )


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter materialized pairs (`left`, `right`) to matches. `texts` maps `node` to `text`."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.shingles(batch["texts"].flatten()).distinct()
        combined = Ragged(shingle_sets.values, shingle_sets.offsets[::2])
        is_match = similarity.is_reached(
            combined.lengths - combined.distinct().lengths, combined.lengths
        )
        return batch_to_columns(batch.select(["left", "right"]).filter(is_match))

    endpoints = pairs.withColumn("node", F.explode(F.array("left", "right")))
    with_texts = (
        texts.select("node", "text")
        .join(frames.broadcast_if_small(endpoints), "node")
        .groupBy("left", "right")
        .agg(F.collect_list("text").alias("texts"))
    )
    return map_texts(with_texts, verify_batch, _EDGE_SCHEMA, column="texts")


def verify_blocks(
    entries: DataFrame, similarity: Similarity, spanning_only: bool
) -> DataFrame:
    """Return edges between the `component`s of materialized entries (`block`, `node`, `text`).

    Each entry flagged `in_minority` is compared with every entry in its block. The comparison
    matrix is split into tiles of bounded size, and only matching pairs become rows. With
    `spanning_only`, each tile emits just enough edges to connect the same components.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(tile["is_visitor"].to_numpy() == is_probe)
            for is_probe in (True, False)
        ]
        left_sets, right_sets = (
            similarity.shingles(side["text"]).distinct() for side in sides
        )
        left, right = (side["component"].to_numpy() for side in sides)
        size_sum = left_sets.lengths[:, None] + right_sets.lengths
        is_match = similarity.is_reached(
            _count_shared_shingles(left_sets, right_sets), size_sum
        ) & (left[:, None] != right)
        rows, columns = np.nonzero(is_match)
        edges = np.sort([left[rows], right[columns]], axis=0)
        if spanning_only:
            nodes, edges = np.unique(edges, return_inverse=True)
            edges = nodes[union_find(len(nodes), edges)], nodes
        return pa.table(list(edges), ["left", "right"])

    entry_size = F.octet_length("text") + _ENTRY_BYTES
    block_sizes = entries.groupBy("block").agg(
        F.sum(entry_size).alias("n"),
        F.sum(F.when(F.col("in_minority"), entry_size)).alias("n_minority"),
    )
    with_sizes = frames.skew_aware_join(entries, block_sizes, "block", "node")
    tile_counts = [F.ceil(F.col(name) / TILE_BYTES) for name in ("n_minority", "n")]
    tile_row, tile_column = (F.pmod(F.xxhash64("node"), n) for n in tile_counts)
    all_rows, all_columns = (F.explode(F.sequence(0 * n, n - 1)) for n in tile_counts)
    probes = with_sizes.filter("in_minority").withColumns(
        {"row": tile_row, "is_visitor": F.lit(True)}
    )
    candidates = with_sizes.withColumns(
        {"column": tile_column, "is_visitor": F.lit(False)}
    )
    return (
        probes.withColumn("column", all_columns)
        .unionByName(candidates.withColumn("row", all_rows))
        .groupBy("block", "row", "column")
        .applyInArrow(compare_tile, _EDGE_SCHEMA)
    )


def _count_shared_shingles(left_sets: Ragged, right_sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between `left_sets` and `right_sets`."""
    values = np.append(left_sets.values, right_sets.values)
    order = np.argsort(values)
    is_right = order >= len(left_sets.values)
    run_ids = np.cumsum(run_starts(values[order])) - 1
    is_shared = (np.bincount(run_ids, is_right) > 0) & (
        np.bincount(run_ids, ~is_right) > 0
    )
    n_shingles = is_shared.sum()
    shingle_idx = np.cumsum(is_shared)[run_ids] - 1
    set_idx = np.append(left_sets.owners(), right_sets.owners())[order]
    sides = [
        (
            len(sets.lengths),
            set_idx[side_mask & is_shared[run_ids]],
            shingle_idx[side_mask & is_shared[run_ids]],
        )
        for sets, side_mask in ((left_sets, ~is_right), (right_sets, is_right))
    ]

    def build_incidence_matrix(
        start: int, n_sets: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        width = min(_SHINGLES_PER_PRODUCT, n_shingles - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((n_sets, width), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        return matrix

    counts = np.zeros((len(left_sets.lengths), len(right_sets.lengths)))
    for start in range(0, n_shingles, _SHINGLES_PER_PRODUCT):
        counts += (
            build_incidence_matrix(start, *sides[0])
            @ build_incidence_matrix(start, *sides[1]).T
        )
    return counts
