"""Test k-NN quality scoring against a brute-force reference and on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm import quality, queries
from tillwatch.operators.reshape import create_local_df


def make_low_quality_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        make_low_quality_text(random_text(n, 40)) if n % 3 == 0 else random_text(n, 40)
        for n in range(90)
    ]
    return make_documents(spark, texts), make_labels(
        spark, [(n, int(n % 3 > 0)) for n in range(90)]
    )


def test_scores_match_weighted_knn_vote(spark, examples, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.quality._PRODUCTS_PER_BLOCK", 200)
    model = quality.fit_quality_model(
        examples[0], make_labels(spark, [(n, n % 2) for n in range(90)])
    )
    texts = [random_text(1000 + n, 5 + n) for n in range(20)]
    actual = collect_by_key(
        quality.score_quality(make_documents(spark, texts), model, neighbours=5)
    )
    for doc_id, vector in enumerate(quality.embed(pa.array(texts), model)):
        cosines = [float(np.dot(vector, example)) for example in model.vectors]
        nearest = sorted(zip(cosines, model.labels, strict=True))[-5:]
        weights = [cosine**quality.SHARPNESS for cosine, _ in nearest]
        expected = np.average([label for _, label in nearest], weights=weights)
        assert actual[doc_id].score == pytest.approx(expected, abs=1e-8)


def test_scores_edge_case_rows_and_preserves_columns(spark, examples):
    model = quality.fit_quality_model(*examples)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(200, 40)),
        *[(10, random_text(201, 60_000))] * 2,
    ]
    rows.append(
        (
            11,
            random_text(202, 30)
            + " "
            + make_low_quality_text(random_text(203, 30_000)),
        )
    )
    scored_rows = quality.score_quality(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] for n in (0, 1, 2, None, 10, 11)] == [0, 0, 0, 1, 1, 0]
    assert all(
        row[name] == "mine"
        for row in scored_rows
        for name in CONFLICTING_COLUMNS
        if name != "score"
    )
    assert quality.score_quality(make_documents(spark, []), model).count() == 0


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = make_documents(spark, [random_text(1, 30)] * 4)
    model = quality.fit_quality_model(
        docs_df, make_labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert {
        row.score for row in quality.score_quality(docs_df, model, 1).collect()
    } == {0.25}


def test_fit_caps_sample_size_and_ignores_invalid_labels(spark, examples):
    docs_df, labels_df = examples
    assert (
        len(quality.fit_quality_model(docs_df, labels_df, max_examples=20).vectors)
        == 20
    )
    model = quality.fit_quality_model(
        docs_df, make_labels(spark, [(0, None), (None, 1), (999, 1)])
    )
    assert {row.score for row in quality.score_quality(docs_df, model).collect()} == {
        0.5
    }


def test_held_out_accuracy_on_sample_corpus(spark, folders):
    actual = collect_by_key(queries.quality_scores(spark, folders["medium"]))
    labels = pq.read_table(f"{folders['medium']}/labels.parquet").to_pylist()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in actual.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual.values())
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        class_rows = [
            actual[row["doc_id"]] for row in labels if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            >= min_recall
        )
