"""Detect benchmark contamination in a corpus using a positional inverted index.

The corpus is indexed in segments of a few megabytes, which keeps posting lists short even for the
most frequent words. A search only scans the segments that contain a window's rarest word.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import BATCH_BYTES, Columns, arrow_schema, map_texts
from tillwatch.llm.ragged import (
    Ragged,
    iter_blocks,
    from_bytes,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from tillwatch.llm.tokens import PUNCTUATION_TRANSLATION, split_words

WINDOW_WORDS = 10

_INDEX_SCHEMA = (
    "segment bigint, term binary, frequency int, gaps binary,"
    " doc_ids array<bigint>, doc_lengths array<bigint>"
)
_MATCHES_SCHEMA = "doc_id bigint, item_id string, start bigint, stop bigint"
_CANDIDATES_AT_ONCE = 500_000
_POSITION_BITS = 32


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build an inverted index that can be stored once and reused across benchmarks.

    There is one row per `segment` and `term`, with 32-bit delta-encoded positions in `gaps`. Each
    segment also has a metadata row with a null term that lists its documents and their lengths.
    Documents are deduplicated as in `frames.dedup_by_doc_id`; null text has no words.
    """
    return map_texts(
        frames.dedup_texts_by_doc_id(docs_df),
        _build_segment_index,
        _INDEX_SCHEMA,
        2 * BATCH_BYTES,
    )


def find_matches(
    index_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Search a materialized index for word windows from benchmark items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if shorter. It matches as
    an exact phrase or, with `slack`, in order with up to that many intervening words in total.
    Returns `doc_id`, `item_id` and the matched word range from `start` to `stop` (exclusive).
    Overlapping or adjacent matches of an item are merged. Items without words match nothing, and
    rows that share an `item_id` are treated as one item.
    """
    if window < 1 or slack < 0:
        raise ValueError("window must be positive and slack must not be negative")
    windows_df = frames.materialize(_benchmark_windows(benchmark, window), "windows")
    words_df = windows_df.select(
        "item_id", "words", F.posexplode("words").alias("anchor", "term")
    )
    term_hashes_df = frames.materialize(
        words_df.select(F.xxhash64("term").alias("key")).distinct(), "terms"
    )
    postings_df = index_df.filter(F.col("term").isNotNull()).join(
        frames.broadcast_if_small(term_hashes_df),
        F.xxhash64("term") == F.col("key"),
        "semi",
    )
    segment_terms_df = frames.materialize(
        postings_df.select("term", "segment", "frequency"), "presence"
    )
    term_counts_df = segment_terms_df.groupBy("term").agg(F.sum("frequency").alias("n"))
    rarest_term = F.min(F.struct("n", "anchor", "term")).alias("rarest")
    probes_df = (
        frames.skew_aware_join(words_df, term_counts_df, "term", "words")
        .groupBy("item_id", "words")
        .agg(rarest_term, F.count("*").alias("n_present"))
        .filter(F.col("n_present") == F.array_size("words"))
        .select("item_id", "words", "rarest.anchor", "rarest.term")
        .join(segment_terms_df, "term")
        .select("segment", "item_id", "words", "anchor")
    )
    segment_groups = postings_df.unionByName(
        index_df.filter(F.col("term").isNull())
    ).groupBy("segment")
    search = partial(_search_segment, slack=slack, schema=arrow_schema(_MATCHES_SCHEMA))
    return segment_groups.cogroup(probes_df.groupBy("segment")).applyInArrow(
        lambda segment, probes: search(segment, probes), _MATCHES_SCHEMA
    )


def contamination_report(
    docs_df: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Index a corpus and report which benchmark items each document contains, and where.

    Returns `doc_id`, `n_words`, `n_hit` (the number of words covered by any match), the sorted
    `item_ids` as strings, and `matches`. Texts are never truncated. Null and empty texts have no
    matches, and an empty benchmark matches nothing. An item with a null id counts towards `n_hit`
    but is omitted from `item_ids`. Rows with a null `doc_id` are dropped and the rest are
    deduplicated by `doc_id`. Other columns are ignored, and an empty corpus returns no rows.
    """
    index_df = frames.materialize(build_index(docs_df), "postings")
    doc_matches_df = (
        find_matches(index_df, benchmark, window, slack)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "item_id"))).alias(
                "matches"
            )
        )
    )
    doc_lengths_df = index_df.filter(F.col("term").isNull()).select(
        F.inline(F.arrays_zip("doc_ids", "doc_lengths")).alias("doc_id", "n_words")
    )
    matches = F.coalesce("matches", F.array())
    return doc_lengths_df.join(doc_matches_df, "doc_id", "left").select(
        "doc_id",
        "n_words",
        _count_covered_positions(matches).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(matches.item_id))).alias(
            "item_ids"
        ),
        matches.alias("matches"),
    )


def _count_covered_positions(sorted_spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""
    zero = F.lit(0).cast("long")

    def add_span(acc: Column, span: Column) -> Column:
        n_added = F.greatest(span.stop - F.greatest(span.start, acc.reach), zero)
        max_stop = F.greatest(acc.reach, span.stop)
        return F.struct((acc.n + n_added).alias("n"), max_stop.alias("reach"))

    return F.aggregate(
        sorted_spans, F.struct(zero.alias("n"), zero.alias("reach")), add_span
    ).n


def _build_segment_index(chunk: pa.RecordBatch) -> Columns:
    words = split_words(from_bytes(chunk["text"]), PUNCTUATION_TRANSLATION)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    n_terms = len(encoded.dictionary)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        np.uint32
    )
    frequencies = np.bincount(term_ids, minlength=n_terms + 1)
    offsets = lengths_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:n_terms]] = positions[offsets[:n_terms]]

    doc_ids = chunk["doc_id"].to_numpy()
    metadata_offsets = np.append(np.zeros(n_terms + 1, np.int64), len(doc_ids))
    return {
        "segment": np.full(n_terms + 1, doc_ids[0]),
        "term": pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.binary())]),
        "frequency": frequencies,
        "gaps": Ragged(gaps, offsets).to_binary(),
        "doc_ids": Ragged(doc_ids, metadata_offsets).to_lists(),
        "doc_lengths": Ragged(np.diff(words.offsets), metadata_offsets).to_lists(),
    }


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def extract_windows(chunk: pa.RecordBatch) -> Columns:
        words = split_words(from_bytes(chunk["text"]), PUNCTUATION_TRANSLATION)
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window + 1, np.minimum(n_words, 1))
        item_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        window_sizes = np.minimum(n_words, window)[item_idx]
        window_words = words.spellings().take(
            concat_ranges(concat_ranges(words.offsets[:-1], n_windows), window_sizes)
        )
        return {
            "item_id": chunk["item_id"].take(item_idx),
            "words": Ragged(window_words, lengths_to_offsets(window_sizes)).to_lists(),
        }

    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    return map_texts(
        items_df, extract_windows, "item_id string, words array<binary>"
    ).distinct()


def _search_segment(
    segment: pa.Table, probes: pa.Table, slack: int, schema: pa.Schema
) -> pa.Table:
    """Match a segment's probe windows against its posting lists."""
    if probes.num_rows == 0:
        return schema.empty_table()
    metadata = segment.filter(segment["term"].is_null())
    posting_rows = segment.drop_null()
    doc_ids = pc.list_flatten(metadata["doc_ids"]).to_numpy()
    doc_starts = lengths_to_offsets(pc.list_flatten(metadata["doc_lengths"]).to_numpy())
    postings = _decode_postings(from_bytes(posting_rows["gaps"], np.uint32))

    term_ids = pc.index_in(
        pc.list_flatten(probes["words"]), posting_rows["term"].combine_chunks()
    )
    window_sizes = pc.list_value_length(probes["words"]).to_numpy()
    windows = Ragged(
        term_ids.fill_null(-1).to_numpy().astype(np.int64),
        lengths_to_offsets(window_sizes),
    )
    anchors = windows.offsets[:-1] + probes["anchor"].to_numpy()
    encoded_items = probes["item_id"].combine_chunks().dictionary_encode("encode")
    item_codes = encoded_items.indices.to_numpy().astype(np.int64)

    eligible_windows = np.flatnonzero(
        np.minimum.reduceat(windows.values, windows.offsets[:-1]) >= 0
    )
    n_candidates = postings.lengths[windows.values[anchors[eligible_windows]]]
    starts = stops = np.empty(0, np.int64)
    for block in iter_blocks(n_candidates, _CANDIDATES_AT_ONCE):
        probe_idx, first_pos, last_pos = _intersect_postings(
            postings, windows, anchors, eligible_windows[block], slack
        )
        doc_idx = np.searchsorted(doc_starts, first_pos, "right") - 1
        within_doc = last_pos < doc_starts[doc_idx + 1]
        # Shift positions into a separate range per item, with padding after each document, so
        # that only matches of the same item in the same document are merged.
        shift = (item_codes[probe_idx] << _POSITION_BITS) + doc_idx
        starts, stops = merge_spans(
            np.append(starts, (first_pos + shift)[within_doc]),
            np.append(stops, (last_pos + 1 + shift)[within_doc]),
        )
    padded_doc_starts = doc_starts + np.arange(len(doc_starts))
    item_code, padded_pos = np.divmod(starts, 1 << _POSITION_BITS)
    doc_idx = np.searchsorted(padded_doc_starts, padded_pos, "right") - 1
    start = padded_pos - padded_doc_starts[doc_idx]
    columns = [
        doc_ids[doc_idx],
        encoded_items.dictionary.take(item_code),
        start,
        start + stops - starts,
    ]
    return pa.table(columns, schema=schema)


def _decode_postings(gaps: Ragged) -> Ragged:
    """Decode delta-encoded posting lists into one sorted array of packed (term id, position) keys."""
    prefix_sums = lengths_to_offsets(gaps.values)
    bases = (np.arange(len(gaps.lengths)) << _POSITION_BITS) - prefix_sums[
        gaps.offsets[:-1]
    ]
    return Ragged(prefix_sums[1:] + np.repeat(bases, gaps.lengths), gaps.offsets)


def _intersect_postings(
    postings: Ragged,
    windows: Ragged,
    anchors: np.ndarray,
    selected_windows: np.ndarray,
    slack: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window index and first and last position of each match of `selected_windows`.

    Each occurrence of a window's rarest word is a candidate. Candidates are extended one word at a
    time, first to the right and then to the left, and are kept only if the next word's posting
    list has a position at the expected offset or within the remaining slack.
    """
    rarest_terms = windows.values[anchors[selected_windows]]
    counts = postings.lengths[rarest_terms]
    probe_idx = np.repeat(selected_windows, counts)
    positions = postings.values[
        concat_ranges(postings.offsets[rarest_terms], counts)
    ] % (1 << _POSITION_BITS)
    bounds = np.stack([positions, positions])
    remaining_slack = np.full(len(probe_idx), slack)
    for side, direction in ((1, 1), (0, -1)):
        for distance in range(1, windows.lengths.max()):
            word_idx = anchors[probe_idx] + direction * distance
            in_window = (word_idx >= windows.offsets[probe_idx]) & (
                word_idx < windows.offsets[probe_idx + 1]
            )
            term_id = windows.values[word_idx[in_window]]
            search_key = (term_id << _POSITION_BITS) + bounds[side, in_window]
            nearest_idx = np.searchsorted(postings.values, search_key + side) + side - 1
            nearest_key = postings.values.take(nearest_idx, mode="clip")
            step = np.where(
                nearest_key >> _POSITION_BITS == term_id,
                direction * (nearest_key - search_key),
                0,
            )
            bounds[side, in_window] += direction * step
            remaining_slack[in_window] -= np.where(step > 0, step - 1, slack + 1)
            within_slack = remaining_slack >= 0
            probe_idx = probe_idx[within_slack]
            bounds = bounds[:, within_slack]
            remaining_slack = remaining_slack[within_slack]
    return probe_idx, bounds[0], bounds[1]
