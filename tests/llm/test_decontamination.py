"""Tests for positional-index decontamination against a brute-force scan."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.decontamination import contamination_report
from tillwatch.operators.reshape import create_local_df


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, window_size=10):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(str(n) for n in matched_ids if n is not None),
            )
        )
    return results


def run_contamination_report(spark, docs, items, **options):
    benchmark = with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )
    return collect_by_key(
        contamination_report(with_conflicting_columns(docs), benchmark, **options)
    )


def test_matches_brute_force_on_dense_overlaps_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.decontamination._CANDIDATES_AT_ONCE", 300)
    rng = random.Random(1)
    small_vocab_texts = [
        " ".join(rng.choices("abC", k=rng.randint(0, 60))) for _ in range(90)
    ]
    long_text = random_text(1, 60_000)
    texts = [*small_vocab_texts[:60], *EDGE_CASE_TEXTS, long_text, small_vocab_texts[0]]
    items = [
        *enumerate(text[:13] for text in small_vocab_texts[60:]),
        (100, "ONE!"),
        (100, "line"),
        (7, None),
    ]
    items += [(None, "über"), (None, "Über É"), (101, "..."), (102, long_text[-200:])]
    report = run_contamination_report(
        spark, make_documents(spark, texts), items, window=5
    )
    actual = [
        (report[n].n_words, report[n].n_hit, report[n].item_ids)
        for n in range(len(texts))
    ]
    assert actual == brute_force_contamination(texts, items, 5)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_documents(
        spark, ["x red green", "blue y", "red green blue", "red green blue"], 1
    )
    report = run_contamination_report(
        spark, docs.sortWithinPartitions("doc_id"), [(1, "red green blue")]
    )
    assert [report[n].n_hit for n in range(4)] == [0, 0, 3, 3]
    assert [tuple(match) for match in report[3].matches] == [(0, 3, "1")]


def test_proximity_match_allows_gaps_but_requires_word_order(spark):
    texts = ["q red a green b blue q", "red a b green c blue"]
    texts += ["green red blue", "red red green blue"]
    report = run_contamination_report(
        spark, make_documents(spark, texts), [(1, "red green blue")], slack=2
    )
    assert [(match.start, match.stop) for match in report[0].matches] == [(1, 6)]
    assert [report[n].n_hit for n in range(4)] == [5, 0, 0, 3]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = make_documents(
        spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, "z")]
    )
    report = run_contamination_report(spark, docs, [(1, "a b")])
    assert {doc_id: row.n_hit for doc_id, row in report.items()} == {1: 2, 2: 0}
    assert [
        row.n_hit for row in run_contamination_report(spark, docs, []).values()
    ] == [0, 0]
    assert (
        run_contamination_report(spark, make_documents(spark, []), [(1, "a b")]) == {}
    )
    with pytest.raises(ValueError, match="window"):
        run_contamination_report(spark, docs, [], window=0)


def test_benchmark_overlap_query_on_sample_corpus(spark, folders):
    docs = pq.read_table(f"{folders['medium']}/documents.parquet").to_pydict()
    items = pq.read_table(f"{folders['medium']}/benchmark.parquet").to_pydict()
    expected = brute_force_contamination(
        docs["text"], list(zip(items["item_id"], items["text"], strict=True))
    )
    actual = collect_by_key(queries.benchmark_overlap(spark, folders["medium"]))
    assert any(n_hit for _, n_hit, _ in expected)
    for doc_id, (n_words, n_hit, item_ids) in zip(
        docs["doc_id"], expected, strict=True
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
