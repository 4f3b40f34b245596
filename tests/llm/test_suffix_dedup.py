"""Test sparse suffix array deduplication against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.ragged import from_bytes
from tillwatch.llm.suffix_dedup import remove_repeats
from tillwatch.llm.suffix_sampling import sample_suffixes
from tillwatch.llm.suffix_sorting import multikey_quicksort, to_padded_matrix


def brute_force_remove_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[n : n + length])
        for text in encoded
        for n in range(len(text) - length + 1)
    )
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        yield len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def assert_matches_brute_force(spark, texts, length, **options):
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    actual = collect_by_key(remove_repeats(docs_df, length, **options))
    for doc_id, expected in enumerate(brute_force_remove_repeats(texts, length)):
        row = actual[doc_id]
        assert (row.n_bytes, list(map(tuple, row.spans)), row.kept) == expected


def test_multikey_quicksort_matches_builtin_sort():
    rng = random.Random(6)
    strings = [
        bytes(rng.choices(b"a\xff", (9, 1), k=rng.randint(0, 40))) for _ in range(900)
    ]
    order = multikey_quicksort(to_padded_matrix(from_bytes(pa.array(strings)), 40))
    assert [strings[n] for n in order] == sorted(strings)


def test_periodic_text_yields_few_suffixes():
    texts = from_bytes(pa.array(["a" * 50_000, "tick tock " * 5000]))
    assert np.bincount(sample_suffixes(texts, 400, 64).row).max() <= 3


def test_handles_boundary_lengths_duplicates_periodic_text_and_edge_cases(spark):
    passage = random_text(1, 200).encode("ascii", "ignore").decode()
    original = random_text(2, 900)
    texts = [
        f"{n}<{passage[:size]}>{n}" for n, size in enumerate((399, 400, 401, 700, 700))
    ]
    texts += [
        f"{random_text(n, 30)} {passage[500:]} {random_text(-n - 1000, 30)}"
        for n in range(10, 60)
    ]
    texts += [
        original,
        original,
        *(replace_random_words(original, seed, 6) for seed in range(8)),
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "ab" * 900 + "c" + "ab" * 150,
        "héllo " * 70,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        random_text(3, 100) * 2,
        random_text(4, 40_000) + random_text(5, 80),
        random_text(5, 80),
        random_text(6, 80)[:300],
    ]
    assert_matches_brute_force(spark, texts, 400, bucket_size=40)


def test_detects_dense_repeats_across_bucket_boundaries(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.exchange.RECORDS_PER_SHARD", 500)
    monkeypatch.setattr("tillwatch.llm.exchange.FAN_OUT", 3)
    rng = random.Random(7)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 200))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, 17, bucket_size=100)


def test_oversized_bucket_is_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.suffix_dedup.OVERFLOW_FACTOR", 0.1)
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=150)) for _ in range(40)]
    assert_matches_brute_force(spark, texts, 16, bucket_size=400)


def test_handles_null_and_duplicate_ids_empty_input_and_invalid_length(spark):
    docs_df = make_documents(
        spark,
        [
            (None, random_text(1, 200)),
            (1, random_text(1, 200)),
            (1, random_text(1, 200)),
        ],
    )
    assert [(row.doc_id, row.spans) for row in remove_repeats(docs_df).collect()] == [
        (1, [])
    ]
    assert remove_repeats(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeats(docs_df, 7)


def test_repeated_passages_query_on_sample_corpus(spark, folders):
    docs = pq.read_table(f"{folders['small']}/documents.parquet").to_pydict()
    actual = collect_by_key(queries.repeated_passages(spark, folders["small"]))
    assert any(row.n_removed for row in actual.values())
    expected = brute_force_remove_repeats(docs["text"], 400)
    for doc_id, (n_bytes, spans, deduplicated) in zip(
        docs["doc_id"], expected, strict=True
    ):
        digest = hashlib.sha256(deduplicated).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            digest,
        )
