"""Tests that each pipeline stage removes exactly the intended content."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import make_low_quality_text

CLEAN_TEXTS = [f"{random_text(n, 60)}\n{random_text(1000 + n, 60)}" for n in range(30)]
BENCHMARK_QUESTION = random_text(2000, 20)
INJECTED_TEXTS = {
    **{100 + n: make_low_quality_text(random_text(3000 + n, 60)) for n in range(10)},
    200: CLEAN_TEXTS[0],
    201: f"{random_text(4000, 50)}\n{random_text(1, 60)}",
    300: replace_random_words(CLEAN_TEXTS[2].replace("\n", " "), 1, 1),
    400: f"{random_text(5000, 40)} {BENCHMARK_QUESTION} {random_text(5001, 40)}",
    500: random_text(6000, 30_000),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(CLEAN_TEXTS)) | INJECTED_TEXTS
    table_data = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": [*range(20), *range(100, 107)],
            "quality": [1] * 20 + [0] * 7,
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_QUESTION]},
    }
    table_data["documents"]["n_chars"] = list(map(len, texts.values()))
    for name, columns in table_data.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_removes_injected_bad_documents(spark, tables):
    actual = collect_by_key(corpus_pipeline.run(spark, tables))
    assert sorted(actual) == [*range(30), 201, 500]
    assert actual[201].n_chars == len(random_text(4000, 50))
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in actual.values()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, tables, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 600),
        (None, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[1]),
    ]
    extra_columns = {
        "rest": F.lit(None).cast("string"),
        "n_removed": F.lit("mine"),
        "a.b": F.lit(1),
    }
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumns(
        extra_columns
    )
    result = stage(spark, docs, tables)
    actual = collect_by_key(result)
    blank_doc_ids = (
        [] if stage is corpus_pipeline.keep_good_quality else [600, 601, 602]
    )
    assert sorted(actual) == [1, *blank_doc_ids, 603, 604, 605]
    assert (actual[1].score, actual[1].n_removed, actual[1].rest) == (
        "mine",
        "mine",
        None,
    )
    if stage is not corpus_pipeline.encode_pieces:
        assert result.dtypes == docs.dtypes and actual[1].text == CLEAN_TEXTS[1]
    assert stage(spark, make_documents(spark, []), tables).count() == 0
