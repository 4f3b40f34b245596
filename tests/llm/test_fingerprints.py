"""Tests for MinHash fingerprints against exact Jaccard similarity."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_components, shingle_sets
from tillwatch.llm import fingerprints
from tillwatch.llm.minhash import PERMUTATIONS, rows_per_band
from tillwatch.operators.reshape import create_local_df


def test_estimate_is_close_to_exact_jaccard_similarity(spark):
    pairs = [
        (random_text(n, 400), replace_random_words(random_text(n, 400), n, 3 * n))
        for n in range(40)
    ]
    pairs += [
        (random_text(1, 50_000), random_text(1, 25_000)),
        ("Short  text", "short text"),
        ("a b", "b a"),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_local_df(spark, rows, "n int, a string, b string")
    fingerprinted = fingerprints.fingerprint_texts(
        with_conflicting_columns(df), {"a": "score", "b": "b"}
    )
    actual = collect_by_key(
        fingerprinted.withColumn("alike", fingerprints.estimate_jaccard("score", "b")),
        "n",
    )
    errors = []
    for n, pair in enumerate(pairs):
        left, right = shingle_sets(pair, 5)
        errors.append(actual[n].alike - len(left & right) / len(left | right))
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors)) / len(errors) < 0.02
    assert actual[0].digest == "mine"


def test_identical_texts_have_identical_fingerprints(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "one")]
    fingerprinted = fingerprints.fingerprint_texts(
        make_documents(spark, rows), {"text": "print"}
    ).collect()
    signatures = dict(fingerprinted)
    assert len(fingerprinted) == len(rows) and len(set(fingerprinted)) == len(
        signatures
    )
    assert (
        signatures[0]
        == signatures[1]
        == signatures[2]
        != signatures[3]
        == signatures[None]
    )
    assert (
        fingerprints.fingerprint_texts(
            make_documents(spark, []), {"text": "print"}
        ).count()
        == 0
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_band_size_meets_recall_target_at_threshold(threshold):
    band_size = rows_per_band(threshold)
    assert 1 - (1 - threshold**band_size) ** (PERMUTATIONS // band_size) >= 0.998


def test_clusters_near_duplicates_and_handles_edge_cases(spark):
    texts = [replace_random_words(random_text(n % 5, 200), n, n % 7) for n in range(70)]
    texts += [
        *(f"{random_text(9, 60)} {random_text(n, 30)}" for n in range(10, 40)),
        *EDGE_CASE_TEXTS[3:] * 2,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), (500, None), (501, "")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    clustered = fingerprints.with_class_ids(
        docs, fingerprints.find_duplicate_documents(docs)
    )
    class_ids = {row.doc_id: row.class_id for row in clustered.collect()}
    assert [class_ids[n] for n in range(len(texts))] == brute_force_jaccard_components(
        shingle_sets(texts, 5), 80
    )
    assert (class_ids[500], class_ids[501], class_ids[None]) == (500, 500, None)
    assert fingerprints.find_duplicate_documents(make_documents(spark, [])).count() == 0
