"""Exact substring deduplication: remove long repeated byte strings using a sparse suffix array.

1. Sample suffixes so that no repeat can be missed (`suffix_sampling`), and drop those whose
   prefix occurs only once.
2. Range-partition the rest into buckets and sort each bucket with multikey quicksort
   (`suffix_sorting`). Equal suffixes may span many buckets, which avoids partition skew.
3. A window can have a duplicate in another bucket only if it ties with its own bucket's first or
   last suffix. One representative of each such window is compared across buckets by 128-bit digest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import (
    CACHE_SIZED_BYTES,
    Columns,
    arrow_schema,
    map_texts,
    iter_tables,
)
from tillwatch.llm.exchange import PACKETS_SCHEMA, Exchange, Records, select, sort
from tillwatch.llm.ragged import (
    Ragged,
    from_bytes,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_sizes,
)
from tillwatch.llm.suffix_sampling import sample_suffixes
from tillwatch.llm.suffix_sorting import find_equal_windows, to_padded_matrix
from tillwatch.llm.tokens import mix64

MIN_BYTES = 400
LEAD_BYTES = 64
SUFFIXES_PER_BUCKET = 25_000
# A bucket that exceeds its target size by this factor is sorted in chunks.
OVERFLOW_FACTOR = 2

_SAMPLES_SCHEMA = (
    "doc_id bigint, lead_hash bigint, position int, first int, last int, echoed_to int"
)
_SUFFIXES_SCHEMA = "suffix binary, before binary, doc_id bigint, position int"
_SPANS_SCHEMA = "doc_id bigint, start int, stop int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start int, stop int>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Returns
    `doc_id`, `n_bytes`, the maximal removed `spans` of UTF-8 bytes (`stop` exclusive), and the
    `kept` bytes. The output is binary because a span boundary may split a character.

    Texts are never truncated, and null is treated as empty. Rows with a null `doc_id` are dropped,
    the rest are deduplicated by `doc_id`, and other columns are ignored. Empty input returns no
    rows. A task needs about 3 kB of memory for each of its `bucket_size` suffixes.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = frames.dedup_texts_by_doc_id(docs)
    samples = frames.materialize(_sample_positions(texts, min_bytes), "suffix-samples")
    repeated_prefixes = (
        samples.groupBy("lead_hash").agg(F.count("*").alias("n")).filter("n > 1")
    )
    candidates = frames.skew_aware_join(
        samples, repeated_prefixes, "lead_hash", "doc_id"
    )
    candidates = frames.materialize(
        candidates.select("doc_id", "position", "first", "last"), "suffixes"
    )
    n_suffixes, n_windows = candidates.agg(
        F.count("*"), F.expr("sum(last - first + 1)")
    ).first()

    positions = F.collect_list(F.struct("position", "first", "last")).alias("places")
    doc_positions = frames.materialize(
        candidates.groupBy("doc_id").agg(positions), "suffix-places"
    )
    suffixes = _extract_suffixes(
        frames.bloom_filtered_join(texts, doc_positions, ["doc_id"]), min_bytes
    )
    n_buckets = max(
        frames.shuffle_partitions(docs.sparkSession), 1 + n_suffixes // bucket_size
    )
    buckets = suffixes.repartitionByRange(n_buckets, *suffixes.columns)
    periodic_spans = samples.filter("echoed_to > last").select(
        "doc_id", "first", F.col("echoed_to") + min_bytes
    )
    spans = (
        _repeated_spans(buckets, min_bytes, bucket_size, n_windows or 0)
        .union(periodic_spans)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    with_spans = frames.bloom_filtered_join(
        texts, frames.materialize(spans, "repeats"), ["doc_id"], "left"
    )
    return map_texts(with_spans, _remove_spans, _RESULT_SCHEMA)


def _sample_positions(texts: DataFrame, window_size: int) -> DataFrame:
    prefix_len = max(8, min(LEAD_BYTES, window_size // 2))

    def sample_batch(batch: pa.RecordBatch) -> Columns:
        samples = sample_suffixes(from_bytes(batch["text"]), window_size, prefix_len)
        return samples._asdict() | {"doc_id": batch["doc_id"].take(samples.row)}

    return map_texts(texts, sample_batch, _SAMPLES_SCHEMA, CACHE_SIZED_BYTES // 4)


def _extract_suffixes(texts_with_positions: DataFrame, window_size: int) -> DataFrame:
    """Extract each suffix and its reversed left context, limited to the bytes its windows cover."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = from_bytes(batch["text"])
        rows = pc.list_parent_indices(batch["places"]).to_numpy()
        position, first, last = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        starts = offsets[rows] + position
        n_after = last + window_size - position
        n_before = position - first
        return {
            "suffix": Ragged(
                data[concat_ranges(starts, n_after)], lengths_to_offsets(n_after)
            ).to_binary(),
            "before": Ragged(
                data[-concat_ranges(1 - starts, n_before)], lengths_to_offsets(n_before)
            ).to_binary(),
            "doc_id": batch["doc_id"].take(rows),
            "position": position,
        }

    return map_texts(texts_with_positions, extract_batch, _SUFFIXES_SCHEMA)


def _repeated_spans(
    buckets: DataFrame, window_size: int, bucket_size: int, n_windows: int
) -> DataFrame:
    fields = {
        "high": "u8",
        "low": "u8",
        "doc_id": "i8",
        "start": "i4",
        "stop": "i4",
        "sure": "?",
    }
    exchange = Exchange(buckets.sparkSession, n_windows, **fields)
    schema = arrow_schema(PACKETS_SCHEMA)
    max_rows = math.ceil(OVERFLOW_FACTOR * bucket_size)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chunks of a split bucket have overlapping ranges, so all their windows must be shuffled.
        is_whole_bucket = True
        for chunk in iter_tables(batches, max_rows):
            is_whole_bucket &= chunk.num_rows < max_rows
            for records in _find_repeats_in_bucket(chunk, window_size, is_whole_bucket):
                packets = exchange.scatter(
                    records | {"shard": exchange.shard_of(records["high"])}
                )
                yield pa.RecordBatch.from_pydict(packets, schema)

    def select_duplicates(records: Records) -> Columns:
        records = sort(records, "high", "low")
        return select(
            records, records["sure"] | (run_sizes(records["high"], records["low"]) > 1)
        )

    return exchange.gather(
        buckets.mapInArrow(search_partition, PACKETS_SCHEMA),
        select_duplicates,
        _SPANS_SCHEMA,
    )


def _find_repeats_in_bucket(
    bucket: pa.Table, window_size: int, is_whole_bucket: bool
) -> Iterator[Records]:
    """Yield candidate windows for cross-bucket comparison, then the confirmed duplicate spans."""
    after = from_bytes(bucket["suffix"])
    before = from_bytes(bucket["before"])
    doc_ids = bucket["doc_id"].to_numpy()
    positions = bucket["position"].to_numpy()
    suffixes = to_padded_matrix(after, window_size)
    left_contexts = to_padded_matrix(before, before.lengths.max())
    is_repeated = np.zeros((bucket.num_rows, left_contexts.shape[1]), bool)
    candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush_candidates() -> Records:
        digests, ids, starts = map(np.concatenate, zip(*candidates, strict=True))
        candidates.clear()
        spans = {
            "doc_id": ids,
            "start": starts,
            "stop": starts + window_size,
            "sure": starts < 0,
        }
        return spans | {"high": digests[::2], "low": digests[1::2]}

    for windows in find_equal_windows(
        suffixes,
        left_contexts,
        window_size - after.lengths,
        before.lengths,
        window_size,
    ):
        if sum(len(ids) for _, ids, _ in candidates) > 8 * bucket.num_rows:
            yield flush_candidates()
        lookback, rows = (
            windows.back,
            windows.distinct[windows.at_boundary | (not is_whole_bucket)],
        )
        is_repeated[windows.repeated, lookback] = True
        window_bytes = np.hstack(
            [left_contexts[rows, :lookback], suffixes[rows, : window_size - lookback]]
        )
        digests = b"".join(
            xxhash.xxh3_128_digest(window, seed=lookback) for window in window_bytes
        )
        candidates.append(
            (
                np.frombuffer(digests, np.uint64),
                doc_ids[rows],
                positions[rows] - lookback,
            )
        )
    yield flush_candidates()

    rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
    rows = rows[::2]
    min_lookback = edges[::2]
    max_lookback = edges[1::2] - 1
    yield {
        "doc_id": doc_ids[rows],
        "start": positions[rows] - max_lookback,
        "stop": positions[rows] - min_lookback + window_size,
        "sure": np.ones(len(rows), bool),
        "high": mix64(doc_ids[rows]),
        "low": np.zeros(len(rows), np.uint64),
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = from_bytes(batch["text"])
    deduped = texts.to_binary().to_pylist()
    spans = [[] for _ in range(batch.num_rows)]
    for row in np.flatnonzero(batch["spans"].is_valid()):
        starts, stops = merge_spans(
            *map(np.asarray, batch["spans"][row].values.flatten())
        )
        spans[row] = list(zip(starts.tolist(), stops.tolist(), strict=True))
        gaps = map(slice, [0, *stops.tolist()], [*starts.tolist(), None])
        deduped[row] = b"".join(deduped[row][gap] for gap in gaps)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "spans": spans,
        "kept": deduped,
    }
