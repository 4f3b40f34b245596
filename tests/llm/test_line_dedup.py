"""Tests for line deduplication against a brute-force all-pairs comparison."""

import pyarrow.parquet as pq

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_components
from tillwatch.llm import queries
from tillwatch.llm.line_dedup import dedup_lines


def brute_force_dedup_lines(texts):
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    positions = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(lines_by_doc)
        for line_no in range(len(lines))
    ]
    positions = [
        (doc_id, line_no)
        for doc_id, line_no in positions
        if lines_by_doc[doc_id][line_no].strip()
    ]
    lines = [lines_by_doc[doc_id][line_no] for doc_id, line_no in positions]
    line_shingles = [
        {line[n : n + 5] for n in range(max(len(line) - 4, 1))} for line in lines
    ]
    component_ids = brute_force_jaccard_components(line_shingles, 80)
    duplicate_positions = {
        position for n, position in enumerate(positions) if component_ids[n] != n
    }
    for doc_id, (text, lines) in enumerate(zip(texts, lines_by_doc, strict=True)):
        deduped_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicate_positions
        ]
        yield text and "\n".join(deduped_lines), len(lines), len(lines) - len(
            deduped_lines
        )


def test_removes_exact_near_and_transitive_duplicates_and_handles_edge_cases(spark):
    chain = [random_text(1, 30)]
    for seed in range(10):
        chain.append(replace_random_words(chain[-1], seed, 1))
    header = random_text(2, 9)
    footer = random_text(3, 40)
    texts = [
        f"{header}\n{random_text(n, 20)}\n\n{replace_random_words(footer, n, n % 9)}"
        for n in range(10, 70)
    ]
    texts += [
        *chain[::2],
        "\n".join(chain[1::2]),
        "ab\nab\nabc\n \n ",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        random_text(4, 20_000),
        replace_random_words(random_text(4, 20_000), 1, 20) + "\nend",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts)).withColumnRenamed(
        "score", "n_lines"
    )
    result = dedup_lines(docs.withColumnsRenamed({"count": "removed", "node": "row"}))
    actual = collect_by_key(result)
    for doc_id, expected in enumerate(brute_force_dedup_lines(texts)):
        assert (
            actual[doc_id].text,
            actual[doc_id].n_lines,
            actual[doc_id].n_removed,
        ) == expected
    assert {actual[1][name] for name in ("removed", "row", "part")} == {"mine"}


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = make_documents(
        spark, [(None, "line"), (5, "line"), (5, "line"), (9, "line\nmore")]
    )
    assert sorted(dedup_lines(docs).collect()) == [(5, "line", 1, 0), (9, "more", 2, 1)]
    assert dedup_lines(make_documents(spark, [])).count() == 0


def test_deduplicated_lines_query_keeps_only_first_occurrences(spark, folders):
    docs = (
        pq.read_table(f"{folders['small']}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    actual = collect_by_key(queries.deduplicated_lines(spark, folders["small"]))
    first_doc_by_line = {
        line: doc["doc_id"]
        for doc in reversed(docs)
        for line in doc["text"].split("\n")
    }
    deduped_lines = [
        (line, doc_id)
        for doc_id, row in actual.items()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(actual) == len(docs) and len(set(deduped_lines)) == len(deduped_lines)
    assert all(first_doc_by_line[line] == doc_id for line, doc_id in deduped_lines)
    assert 0.9 * len(first_doc_by_line) < len(deduped_lines) < len(first_doc_by_line)
