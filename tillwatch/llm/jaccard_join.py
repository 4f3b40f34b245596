"""Exact Jaccard self-join on word n-grams using grouped prefix filtering (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
*prefixes*, the first few shingles of each. Documents are grouped by prefix and set size, and pairs
of groups must pass size and positional filters before their members are compared.

A shingle that occurs only once cannot produce a match, so most documents end up with an empty
prefix and are pruned. Identical sets are deduplicated before the join, keeping the smallest id.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import Columns, iter_chunks, map_batches
from tillwatch.llm.exchange import PACKETS_SCHEMA, Exchange, Records, select, sort
from tillwatch.llm.linking import Candidates, all_links, linked_components
from tillwatch.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_sizes,
    run_starts,
)
from tillwatch.llm.tokens import mix64, word_shingles
from tillwatch.llm.verification import Similarity

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A shingle is common if at least this many documents in one batch contain it. The most common
# shingles are broadcast in rank order to avoid shuffling all their occurrences to a single task.
COMMON_IN_BATCH = 8
MAX_COMMON = 250_000

_FIRST_COMMON_RANK = 2**31
_BATCH_STATS_SCHEMA = (
    "doc_ids array<bigint>, sizes array<bigint>, digests array<binary>,"
    " shingles array<bigint>, counts array<bigint>"
)
_PREFIXES_SCHEMA = (
    "node bigint, size bigint, n_unique bigint, prefix array<bigint>, signature binary"
)


def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per document with `doc_id`, `n_shingles` and `component_id`, the smallest id
    in its component.

    Each document is split on whitespace, with A-Z lowercased, and represented by its distinct
    shingles of `shingle_words` words; a shorter text is a single shingle. Two documents are linked
    if their Jaccard similarity is at least `threshold`, with no false negatives. Texts are never
    truncated; null and blank texts have an empty set and match nothing. Rows with a null `doc_id`
    are dropped, the rest are deduplicated by `doc_id`, extra columns are ignored, and empty input
    returns no rows.
    """
    doc_sets, candidates = _candidates(
        docs, Similarity(word_shingles, shingle_words, threshold)
    )
    components = linked_components(candidates).withColumnRenamed("node", "set_id")
    return doc_sets.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Find the edges of the similarity graph, using the same rules as `jaccard_components`.

    Returns the matching pairs (`left`, `right`) of distinct sets, and a mapping from `doc_id` to
    `set_id`, the smallest id with an identical set. Unlike the component output, the number of
    pairs grows quadratically with the size of a near-duplicate cluster.
    """
    doc_sets, candidates = _candidates(
        docs, Similarity(word_shingles, shingle_words, threshold)
    )
    return all_links(candidates), doc_sets


def _candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, Candidates]:
    """Return each document's `n_shingles` and `set_id`, and the groups with non-empty prefixes."""
    pair_filter = partial(_passes_positional_filter, least=similarity.ratio)
    texts = frames.dedup_texts_by_doc_id(docs)
    batch_stats = frames.materialize(_compute_batch_stats(texts, similarity), "census")
    doc_sets = frames.materialize(_assign_set_ids(batch_stats), "sets")
    n_shingles = doc_sets.agg(F.sum("n_shingles")).first()[0] or 0
    set_nodes = doc_sets.filter("doc_id = set_id").selectExpr("doc_id AS node")
    prefixes = _build_prefixes(
        texts, similarity, n_shingles, _most_common_shingles(batch_stats)
    ).join(set_nodes, "node")
    prefixes = frames.materialize(prefixes, "prefixes")

    signatures = prefixes.select("signature", "node")
    groups = signatures.groupBy("signature").agg(
        F.min("node").alias("group"), F.count("*").alias("n")
    )
    members = frames.skew_aware_join(signatures, groups, "signature", "node")
    members = frames.materialize(members.select("group", "node"), "groups")
    representatives = prefixes.join(
        members.filter(F.col("node") == F.col("group")), "node"
    )
    n_remaining = (F.col("size") - F.col("n_unique") - F.col("place")).alias("left")
    postings = (
        frames.materialize(representatives, "leaders")
        .select("*", F.posexplode("prefix").alias("place", "bucket"))
        .select("bucket", "group", F.struct("size", n_remaining).alias("clue"))
    )
    nodes = texts.toDF("node", "text")
    candidate_texts = frames.bloom_filtered_join(
        nodes, members.select("node"), ["node"], "semi"
    )
    candidate_texts = frames.materialize(candidate_texts, "candidates")
    return doc_sets, Candidates(
        postings, members, candidate_texts, similarity, pair_filter
    )


def _assign_set_ids(batch_stats: DataFrame) -> DataFrame:
    exploded = F.inline(F.arrays_zip("doc_ids", "sizes", "digests"))
    doc_sets = batch_stats.select(exploded.alias("doc_id", "n_shingles", "digest"))
    digest_groups = doc_sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return frames.skew_aware_join(
        doc_sets, digest_groups, "digest", "doc_id"
    ).selectExpr("doc_id", "n_shingles", "if(n_shingles > 0, first, doc_id) AS set_id")


def _passes_positional_filter(first: Column, second: Column, least: Fraction) -> Column:
    """Check whether enough shingles remain, from the shared one on, to reach similarity `least`."""
    scaled_max_overlap = F.least(first["left"], second["left"]) * (
        least.numerator + least.denominator
    )
    return scaled_max_overlap >= (first["size"] + second["size"]) * least.numerator


def _shingle_sets(batch: pa.RecordBatch, similarity: Similarity) -> Ragged:
    parts = [
        similarity.shingles(chunk["text"]).distinct() for chunk in iter_chunks(batch)
    ]
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _compute_batch_stats(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per batch with each set's size and digest, and counts of common shingles."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        sets = _shingle_sets(batch, similarity)
        shingles, counts = np.unique(sets.values.view(np.int64), return_counts=True)
        is_common = counts >= COMMON_IN_BATCH
        return {
            "doc_ids": [batch["doc_id"].to_numpy()],
            "sizes": [sets.lengths],
            "digests": [
                list(map(xxhash.xxh3_128_digest, sets.to_binary().to_pylist()))
            ],
            "shingles": [shingles[is_common]],
            "counts": [counts[is_common]],
        }

    return map_batches(texts, summarize_batch, _BATCH_STATS_SCHEMA)


def _most_common_shingles(batch_stats: DataFrame) -> np.ndarray:
    """Return up to `MAX_COMMON` of the most common shingles, in ascending order of frequency."""
    counts = batch_stats.select(
        F.inline(F.arrays_zip("shingles", "counts")).alias("shingle", "n")
    )
    totals = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    top_shingles = totals.orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow()
    return top_shingles["shingle"].to_numpy().view(np.uint64)[::-1]


def _build_prefixes(
    texts: DataFrame,
    similarity: Similarity,
    n_shingles: int,
    common_shingles: np.ndarray,
) -> DataFrame:
    """Return each document's prefix shingles that occur elsewhere, omitting documents with none.

    The first shuffle counts shingles and the second regroups the repeated ones by document. A
    shingle's rank is its count, except that `common_shingles` rank above all counts.
    """
    spark = texts.sparkSession
    min_similarity = similarity.ratio
    exchange = Exchange(
        spark, n_shingles, shingle="u8", rank="u4", doc_id="i8", size="i4"
    )
    common_broadcast = spark.sparkContext.broadcast(
        np.ascontiguousarray(common_shingles)
    )

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        sets = _shingle_sets(batch, similarity)
        common_index = (
            pc.index_in(sets.values, pa.array(common_broadcast.value))
            .fill_null(-1)
            .to_numpy()
        )
        doc_ids = batch["doc_id"].to_numpy()
        shingles = exchange.shorten(sets.values)
        doc_shards = np.repeat(exchange.shard_of(mix64(doc_ids)), sets.lengths)
        return exchange.scatter(
            {
                "shard": np.where(common_index < 0, shingles >> 32, doc_shards),
                "shingle": shingles,
                "rank": np.where(
                    common_index < 0,
                    0,
                    common_index.view(np.uint32) + _FIRST_COMMON_RANK,
                ),
                "doc_id": np.repeat(doc_ids, sets.lengths),
                "size": np.repeat(sets.lengths, sets.lengths),
            }
        )

    def count_shingles(records: Records) -> Columns:
        uncounted = np.flatnonzero(records["rank"] == 0)
        order = uncounted[np.argsort(records["shingle"][uncounted])]
        records["rank"][order] = run_sizes(records["shingle"][order])
        repeated = select(records, np.flatnonzero(records["rank"] > 1))
        return exchange.scatter(
            repeated | {"shard": exchange.shard_of(mix64(repeated["doc_id"]))}
        )

    counted = exchange.gather(
        map_batches(texts, partition_shingles, PACKETS_SCHEMA),
        count_shingles,
        PACKETS_SCHEMA,
    )
    return exchange.gather(
        counted,
        lambda records: _extract_prefixes(records, min_similarity),
        _PREFIXES_SCHEMA,
    )


def _extract_prefixes(records: Records, least: Fraction) -> Columns:
    records = sort(records, "doc_id", "rank", "shingle")
    starts = np.flatnonzero(run_starts(records["doc_id"]))
    sizes = records["size"][starts].astype(np.int64)
    n_unique = sizes - np.diff(starts, append=len(records["doc_id"]))
    min_overlap = -(-sizes * least.numerator // least.denominator)
    prefix_lengths = sizes - min_overlap + 1 - n_unique
    has_prefix = prefix_lengths > 0
    shingles = records["shingle"].view(np.int64)[
        concat_ranges(starts[has_prefix], prefix_lengths[has_prefix])
    ]
    prefixes = Ragged(shingles, lengths_to_offsets(prefix_lengths[has_prefix]))
    signature_inputs = zip(
        prefixes.to_binary().to_pylist(), sizes[has_prefix].tolist(), strict=True
    )
    return {
        "node": records["doc_id"][starts[has_prefix]],
        "size": sizes[has_prefix],
        "n_unique": n_unique[has_prefix],
        "prefix": prefixes.to_lists(),
        "signature": [
            xxhash.xxh3_128_digest(prefix, seed=size)
            for prefix, size in signature_inputs
        ],
    }
