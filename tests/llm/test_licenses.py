"""Tests for diagonal-voting license detection, against a brute-force scan and on edited notices."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import words_of
from tillwatch.llm import queries
from tillwatch.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tillwatch.llm.licenses import scan_licenses


def find_exact_matches(text, templates):
    words = words_of(text)
    return sorted(
        (start, template.label)
        for template in templates
        for template_words in [words_of(template.text)]
        for start in range(len(words))
        if words[start : start + len(template_words)] == template_words
    )


@pytest.mark.parametrize("max_broadcast", [0, 1_000_000])
def test_finds_all_occurrences_of_exact_phrases(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr("tillwatch.llm.frames.MAX_BROADCAST_VALUES", max_broadcast)
    rng = random.Random(2)
    templates = [
        Template(text, text) for text in ("a", "a b", "a a a", "a b a b a", "one")
    ]
    texts = [", ".join(rng.choices("Abc", k=rng.randint(0, 50))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "a b a b a b a", random_text(1, 50_000) + " a-b"]
    actual = collect_by_key(
        scan_licenses(with_conflicting_columns(make_documents(spark, texts)), templates)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_words == len(words_of(text))
        assert sorted(
            (m.start, m.label) for m in actual[doc_id].matches
        ) == find_exact_matches(text, templates)


def test_detects_notice_with_insertions_and_deletions(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    edited_text = notice.text.replace("hereby ", "").replace(
        "any person", "any real or legal person"
    )
    shuffled_text = " ".join(random.Random(3).sample(notice.text.split(), 29))
    texts = [
        f"{random_text(1, 40)} {edited_text} {random_text(2, 40)}",
        notice.text,
        notice.text[:60],
        shuffled_text,
    ]
    actual = collect_by_key(scan_licenses(make_documents(spark, texts)))
    (match,) = actual[0].matches
    assert match.label == "mit" and 0.85 < match.score < 1
    assert 40 <= match.start <= 42 and match.stop == 40 + len(words_of(edited_text))
    assert [(match.label, match.score) for match in actual[1].matches] == [("mit", 1.0)]
    assert actual[2].matches == actual[3].matches == []


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = make_documents(spark, [(None, "cc by"), (1, "CC-BY"), (1, "CC-BY")])
    assert [len(row.matches) for row in scan_licenses(docs).collect()] == [1]
    assert scan_licenses(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs, [Template("none", "?")])


def test_license_labels_query_on_sample_corpus(spark, folders):
    docs = pq.read_table(f"{folders['medium']}/documents.parquet").to_pylist()
    actual = collect_by_key(queries.license_labels(spark, folders["medium"]))
    assert any(row.n_base for row in actual.values())
    for doc in docs:
        row, base_matches = actual[doc["doc_id"]], find_exact_matches(
            doc["text"], BASE_PHRASES
        )
        starts = [start for start, _ in base_matches]
        labels = {label for _, label in base_matches}
        assert (row.n_base, row.base_labels) == (
            len(base_matches),
            ",".join(sorted(labels)),
        )
        assert row.first_word == min(starts, default=None)
        assert row.last_word == max(starts, default=None)
        assert labels <= set(row.labels.split(","))
        assert ("mit" in row.labels.split(",")) == (
            "mit license" in doc["text"].lower()
        )
        assert row.score == bool(row.labels)
