"""Helpers for comparing results against DuckDB reference queries over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# A square root amplifies rounding error near 0 to as much as about 1e-8.
TOLERANCES = {"score": 1e-7, "js_distance": 1e-7}
DEFAULT_TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(name, actual_row, expected_row)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()),
        key=_nulls_last_sort_key,
    )


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in sorted_tuples(df, column)]


def roc_auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC-AUC as the fraction of fraud/non-fraud pairs where the fraud row scores higher.

    Ties count as 0.5.
    """
    pos_scores = [score for label, score in zip(labels, scores, strict=True) if label]
    neg_scores = [
        score for label, score in zip(labels, scores, strict=True) if not label
    ]
    return (
        sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: _nulls_last_sort_key(row[f.name] for f in sort_fields),
    )


def _nulls_last_sort_key(values: Iterable) -> list[tuple]:
    return [(value is None, value) for value in values]


def _values_match(column: str, actual_row: dict, expected_row: dict) -> bool:
    actual = actual_row[column]
    expected = expected_row[column]
    if isinstance(actual, float) and isinstance(expected, float):
        tolerance = TOLERANCES.get(column, DEFAULT_TOLERANCE)
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected and type(actual) is type(expected)
