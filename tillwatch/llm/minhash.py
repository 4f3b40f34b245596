"""MinHash signatures (Broder, 1997) and near-duplicate detection with LSH banding."""

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import (
    BATCH_BYTES,
    Columns,
    iter_chunks,
    batch_to_columns,
    map_texts,
)
from tillwatch.llm.exchange import PACKETS_SCHEMA, Exchange, Records, select, sort
from tillwatch.llm.linking import Candidates, linked_components
from tillwatch.llm.ragged import Ragged, from_matrix, run_sizes, run_starts
from tillwatch.llm.tokens import GOLDEN_RATIO_64, mix64
from tillwatch.llm.verification import Similarity

PERMUTATIONS = 128
# Target probability that a pair at the threshold shares a band. Recall increases with similarity.
TARGET_RECALL = 0.998

_FACTORS = mix64(np.arange(1, PERMUTATIONS + 1)).astype(np.uint32) | 1
_OFFSETS = mix64(-np.arange(1, PERMUTATIONS + 1)).astype(np.uint32)
_NO_SHINGLE = np.iinfo(np.uint32).max
_SKETCH_WORDS = 2 * PERMUTATIONS // 64
_SKETCH_DEVIATIONS = 4.5


def compute_signatures(shingles: Ragged) -> np.ndarray:
    """Compute each row's MinHash signature: its minimum shingle hash under each permutation.

    Permutations have the form `a * x + b` modulo 2**32, with odd `a`. Rows without shingles are
    filled with the maximum uint32 value.
    """
    values = (shingles.values >> 32).astype(np.uint32)
    has_shingles = shingles.lengths > 0
    starts = shingles.offsets[:-1][has_shingles]
    permuted = np.empty_like(values)
    min_hashes = np.empty((PERMUTATIONS, len(starts)), np.uint32)
    for factor, offset, row in zip(_FACTORS, _OFFSETS, min_hashes, strict=True):
        np.multiply(values, factor, out=permuted)
        permuted += offset
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.full((len(has_shingles), PERMUTATIONS), _NO_SHINGLE, np.uint32)
    signatures[has_shingles] = min_hashes.T
    return signatures


def rows_per_band(threshold: float) -> int:
    """Return the largest band width that meets `TARGET_RECALL`, minimizing false positives."""
    widths = range(1, PERMUTATIONS + 1)
    miss_rates = {
        rows: (1 - threshold**rows) ** (PERMUTATIONS // rows) for rows in widths
    }
    return max(
        (rows for rows in widths if miss_rates[rows] <= 1 - TARGET_RECALL), default=1
    )


def find_duplicates(units: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the text units (`doc_id`, `part`, `text`) that duplicate an earlier unit.

    Units are linked if their texts are identical, or if they share an LSH band and pass similarity
    verification. Returns `doc_id`, `part` and `first`, a struct with the `doc_id` and `part` of the
    earliest unit in the connected component. First occurrences are excluded from the output.
    `units` is scanned three times and must not contain nulls.
    """
    unit = F.struct("doc_id", "part").alias("unit")
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("digest")
    digests = frames.materialize(units.select("doc_id", "part", digest), "digests")
    exact_dups = _pair_with_first_occurrence(digests.select(unit, "digest"), "digest")

    bands = frames.materialize(
        _shared_bands(units, digests.count(), similarity), "bands"
    )
    candidate_keys = frames.materialize(
        bands.select("doc_id", "part").distinct(), "candidates"
    )
    candidate_units = frames.bloom_filtered_join(
        units, candidate_keys, ["doc_id", "part"], "semi"
    )
    nodes = frames.materialize(
        _assign_nodes_and_sketches(candidate_units, similarity), "nodes"
    )
    postings = bands.join(nodes, ["doc_id", "part"]).select(
        "bucket", F.col("node").alias("group"), "clue"
    )
    candidates = Candidates(
        frames.materialize(postings, "postings"),
        nodes.select(F.col("node").alias("group"), "node"),
        nodes,
        similarity,
        lambda left, right: _sketches_agree(left, right, similarity.threshold),
    )
    linked = nodes.join(linked_components(candidates), "node").select(unit, "component")
    near_dups = frames.materialize(
        _pair_with_first_occurrence(linked, "component"), "near-copies"
    )

    canonical_map = near_dups.select(
        F.col("unit").alias("first"), F.col("first").alias("earlier")
    )
    return (
        exact_dups.join(canonical_map, "first", "left")
        .select("unit", F.coalesce("earlier", "first").alias("first"))
        .unionByName(near_dups)
        .groupBy("unit.doc_id", "unit.part")
        .agg(F.min("first").alias("first"))
    )


def _pair_with_first_occurrence(units: DataFrame, key: str) -> DataFrame:
    """Pair each unit with the first unit that has the same `key`, excluding self-pairs."""
    first_units = units.groupBy(key).agg(
        F.min("unit").alias("first"), F.count("*").alias("n")
    )
    duplicates = frames.skew_aware_join(units, first_units.filter("n > 1"), key, "unit")
    return duplicates.filter(F.col("unit") != F.col("first")).select("unit", "first")


def _shared_bands(units: DataFrame, n_units: int, similarity: Similarity) -> DataFrame:
    """Return the `bucket` of each LSH band that a unit shares with a different text.

    Identical texts are deduplicated to their first unit. To avoid hot shards, records that share
    a band within a batch are partitioned by text hash, and only one representative is sent to the
    band's own shard.
    """
    width = rows_per_band(float(similarity.ratio))
    n_bands = PERMUTATIONS // width
    fields = {
        "bucket": "u8",
        "check": "u4",
        "doc_id": "i8",
        "part": "i4",
        "shared": "?",
    }
    exchange = Exchange(units.sparkSession, n_units * n_bands, **fields)

    def partition_bands(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by([("doc_id", "ascending"), ("part", "ascending")])
        batch = batch.take(np.sort(np.unique(batch["hash"], return_index=True)[1]))
        signatures = [
            compute_signatures(similarity.shingles(chunk["text"]))
            for chunk in iter_chunks(batch)
        ]
        bands = np.concatenate(signatures)[:, : n_bands * width].reshape(
            -1, n_bands, width
        )
        has_shingles = (bands != _NO_SHINGLE).any(axis=(1, 2))
        batch, bands = batch.filter(has_shingles), bands[has_shingles]
        keys = np.arange(1, n_bands + 1, dtype=np.uint64)
        for row in range(width):
            keys = keys * GOLDEN_RATIO_64 + bands[:, :, row]
        buckets = exchange.shorten(mix64(keys.ravel()))
        order = np.argsort(buckets)
        is_shared, is_first = np.empty((2, len(order)), bool)
        is_shared[order], is_first[order] = run_sizes(buckets[order]) > 1, run_starts(
            buckets[order]
        )
        hashes = np.repeat(batch["hash"].to_numpy().view(np.uint64), n_bands)
        return exchange.scatter(
            {
                "shard": np.where(is_first, buckets >> 32, exchange.shard_of(hashes)),
                "bucket": buckets,
                "check": hashes,
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_bands),
                "part": np.repeat(batch["part"].to_numpy(), n_bands),
                "shared": is_shared,
            }
        )

    hashed = units.withColumn("hash", F.xxhash64("text"))
    packets = map_texts(hashed, partition_bands, PACKETS_SCHEMA, BATCH_BYTES)
    return exchange.gather(
        packets, _filter_shared_buckets, "bucket bigint, doc_id bigint, part int"
    )


def _filter_shared_buckets(records: Records) -> Columns:
    order = np.argsort(records["bucket"])
    has_collision = run_sizes(records["bucket"][order]) > 1
    records = select(records, order[has_collision | records["shared"][order]])
    records = sort(records, "bucket", "check", "doc_id", "part")
    shared_buckets = records["bucket"][records["shared"]]
    records = select(records, run_starts(records["bucket"], records["check"]))
    is_shared = (run_sizes(records["bucket"]) > 1) | np.isin(
        records["bucket"], shared_buckets
    )
    return select(records | {"bucket": records["bucket"].view(np.int64)}, is_shared)


def _assign_nodes_and_sketches(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a unique `node` id and a sketch (`clue`) with two bits per MinHash signature value."""

    def add_sketches(chunk: pa.RecordBatch) -> Columns:
        hashes = mix64(compute_signatures(similarity.shingles(chunk["text"])))
        bits = np.packbits(np.hstack([hashes & 1 > 0, hashes & 2 > 0]), axis=1)
        return batch_to_columns(chunk) | {
            "clue": from_matrix(bits.view(np.int64)).to_lists()
        }

    schema = "doc_id bigint, part int, text string, clue array<bigint>"
    with_sketches = map_texts(candidates, add_sketches, schema)
    return with_sketches.withColumn("node", F.monotonically_increasing_id())


def _sketches_agree(left: Column, right: Column, threshold: float) -> Column:
    """Return whether the Hamming distance is within the error bound for a pair at `threshold`."""
    jaccard_distance = 1 - threshold
    stddev = math.sqrt(PERMUTATIONS * (1.5 * jaccard_distance - jaccard_distance**2))
    bit_diffs = (
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(_SKETCH_WORDS)
    )
    return (
        reduce(add, bit_diffs)
        <= PERMUTATIONS * jaccard_distance + _SKETCH_DEVIATIONS * stddev
    )
