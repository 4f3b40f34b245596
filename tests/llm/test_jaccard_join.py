"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    collect_by_key,
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm import linking, queries
from tillwatch.llm.jaccard_join import jaccard_components, similar_pairs


def shingle_sets(texts, shingle_size):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]


def brute_force_jaccard_components(sets, threshold_pct):
    def is_similar(left, right):
        n_common = len(sets[left] & sets[right])
        n_union = len(sets[left]) + len(sets[right]) - n_common
        return n_common and 100 * n_common >= threshold_pct * n_union

    return brute_force_components(len(sets), is_similar)


def assert_matches_brute_force(spark, texts, shingle_size, threshold_pct):
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = collect_by_key(jaccard_components(docs, shingle_size, threshold_pct / 100))
    sets = shingle_sets(texts, shingle_size)
    assert [actual[n].n_shingles for n in range(len(texts))] == list(map(len, sets))
    assert [
        actual[n].component_id for n in range(len(texts))
    ] == brute_force_jaccard_components(sets, threshold_pct)


def test_matches_brute_force_on_near_threshold_clusters_chains_and_edge_cases(spark):
    texts = [
        replace_random_words(random_text(1, 150), seed, 1 + seed % 4)
        for seed in range(60)
    ]
    chain = [random_text(2, 100)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 1))
    texts += [
        *reversed(chain),
        *(f"{random_text(3, 60)} {random_text(n, 12)}" for n in range(10, 40)),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        random_text(4, 30_000),
        replace_random_words(random_text(4, 30_000), 1, 50),
    ]
    assert_matches_brute_force(spark, texts, 4, 85)


def test_tiled_comparison_of_large_buckets_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.frames.MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr("tillwatch.llm.jaccard_join.MAX_COMMON", 9)
    monkeypatch.setattr("tillwatch.llm.verification.TILE_BYTES", 12_000)
    rng = random.Random(9)
    words = "abcdefghijklmnopqr"
    texts = [" ".join(rng.sample(words, rng.randint(7, 10))) for _ in range(200)]
    assert_matches_brute_force(spark, texts, 1, 80)


def test_large_cluster_needs_roughly_linear_comparisons(spark, monkeypatch):
    verify_spy = mock.Mock(wraps=linking.verify_pairs)
    monkeypatch.setattr(linking, "verify_pairs", verify_spy)
    docs = make_documents(
        spark,
        [
            replace_random_words(random_text(1, 200), seed, seed % 2)
            for seed in range(1000)
        ],
    )
    assert {row.component_id for row in jaccard_components(docs).collect()} == {0}
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 5000


def test_similar_pairs_returns_all_edges_between_distinct_sets(spark):
    texts = [
        replace_random_words(random_text(1, 90), seed, seed % 4) for seed in range(40)
    ]
    edges, members = similar_pairs(make_documents(spark, texts))
    sets = shingle_sets(texts, 5)
    set_ids = [sets.index(shingles) for shingles in sets]
    assert [row.set_id for row in sorted(members.collect())] == set_ids
    assert sorted(edges.collect()) == [
        (a, b)
        for a, b in combinations(sorted(set(set_ids)), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = make_documents(spark, [(None, "a"), (2, "a"), (2, "a"), (-(2**62), "A")])
    assert sorted(jaccard_components(docs).collect()) == [
        (-(2**62), 1, -(2**62)),
        (2, 1, -(2**62)),
    ]
    assert jaccard_components(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(docs, threshold=0)


def test_similar_documents_query_on_sample_corpus(spark, folders):
    docs = (
        pq.read_table(f"{folders['small']}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    actual = collect_by_key(queries.similar_documents(spark, folders["small"]))
    sets = shingle_sets(docs["text"], 4)
    for doc_id, shingles, root_index in zip(
        docs["doc_id"], sets, brute_force_jaccard_components(sets, 85), strict=True
    ):
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(shingles),
            docs["doc_id"][root_index],
        )
