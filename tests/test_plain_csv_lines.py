"""Test the fast path for plain numeric CSV lines. All lines, valid or corrupted, are synthetic."""

import random

from pyspark.sql import functions as F

from tests import samples
from tillwatch.operators import csv_lines

COLUMN_NAMES = samples.CSV_HEADER.split(",")


def parse_csv_lines(spark, lines, header=samples.CSV_HEADER):
    lines_df = samples.make_dataframe(
        spark, "csv_lines", samples.make_csv_file_rows("export.csv", header, *lines)
    )
    return (
        csv_lines.parse_lines(lines_df)
        .orderBy("line_no")
        .select(*COLUMN_NAMES, "reason")
        .collect()
    )


def test_fast_path_skips_per_field_validation(spark, monkeypatch):
    error_expr = F.raise_error("checked field by field").cast("double")
    monkeypatch.setattr(csv_lines, "feed_number", lambda _: error_expr)
    fields = ["-12.5", "", *"1" * 11]
    (row,) = parse_csv_lines(
        spark, [",".join(reversed(fields))], ",".join(reversed(COLUMN_NAMES))
    )
    assert row == (-12.5, None, *[1] * 11, None)


def test_fast_path_matches_full_validation(spark):
    rng = random.Random(5)
    edge_cases = [
        "",
        "-0",
        "007",
        "2.5",
        "1.",
        ".5",
        "-",
        "1-1",
        "1.2.3",
        "1e3",
        "1d",
        "NaN",
        "true",
    ]
    edge_cases += [
        "9" * 18,
        "9" * 400,
        "0." + "0" * 400 + "1",
        "٣",
        "1\n",
        '"1"',
        '"',
        "1,1",
    ]

    def make_random_line():
        fields = rng.choices(["0", "1", "1.0"], k=rng.choice([12, 13, 13, 13, 14]))
        fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
        return ",".join(["0", *fields[1:]])

    lines = [*(make_random_line() for _ in range(2_000)), "," * 12, "1," * 100_000]
    rows = parse_csv_lines(spark, lines)
    # A leading space bypasses the fast path for plain numeric lines.
    assert rows == parse_csv_lines(spark, [f" {text}" for text in lines])
    expected_reasons = {None, "field_count", "junk_value", "bad_type", "no_label"}
    assert {row.reason for row in rows} == expected_reasons
