"""Parse numbered lines of CSV exports into typed transactions.

Spark's CSV reader assumes one column order for all files and doesn't report why it rejects a line,
so each line is joined to its file's header and validated here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from tillwatch.functions.feeds import (
    csv_fields,
    feed_number,
    has_invalid_number,
    parse_plain_numbers,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.reshape import with_columns_evaluated_once
from tillwatch.schema import LABEL, TRANSACTIONS

LINE_KEY = ["file_name", "line_no"]
_FIELDS = [field for field in TRANSACTIONS.fields if field.name != "id"]
_NAMES = [field.name for field in _FIELDS]


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed columns. Rejected lines get a `reason` and keep their raw text.

    Blank lines and valid headers are dropped.
    """
    non_blank_df = lines_df.filter(F.trim("line_text") != "")
    joined_df = lookup_join(
        non_blank_df, _column_positions(lines_df), "file_name", "line_no"
    )
    data_df = joined_df.filter("line_no > 1 OR positions IS NULL")
    line = F.col("line_text")
    plain_df = with_columns_evaluated_once(data_df, plain=parse_plain_numbers(line))
    split_df = with_columns_evaluated_once(
        plain_df, fields=F.when(F.col("plain").isNull(), csv_fields(line))
    )
    reordered_df = with_columns_evaluated_once(
        split_df, texts=_reorder_by_header("fields")
    )
    parsed_values = F.transform("texts", feed_number)
    numeric_df = with_columns_evaluated_once(
        reordered_df, numbers=F.coalesce(_reorder_by_header("plain"), parsed_values)
    )
    reason = (
        F.when(F.col("positions").isNull(), "bad_header")
        .when(F.col("numbers").isNull(), "field_count")
        .when(has_invalid_number(F.col("texts"), F.col("numbers")), "junk_value")
        .when(_has_wrong_type(), "bad_type")
        .when(F.col("numbers")[_NAMES.index(LABEL)].isNull(), "no_label")
    )
    cast_exprs = (
        f"cast(if(reason IS NULL, numbers[{index}], NULL) AS {field.dataType.simpleString()})"
        f" AS {field.name}"
        for index, field in enumerate(_FIELDS)
    )
    return with_columns_evaluated_once(numeric_df, reason=reason).selectExpr(
        *cast_exprs,
        *LINE_KEY,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid transactions."""
    return parsed_df.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation."""
    return parsed_df.filter("reason IS NOT NULL").drop(*_NAMES)


def _column_positions(lines_df: DataFrame) -> DataFrame:
    """Return column positions for each file whose header has exactly the expected columns."""
    headers_df = with_columns_evaluated_once(
        lines_df.filter("line_no = 1"), names=csv_fields(F.col("line_text"))
    )
    positions = F.transform(
        F.lit(_NAMES), lambda name: F.array_position("names", name).cast("int")
    )
    valid_df = headers_df.filter(F.sort_array("names") == F.lit(sorted(_NAMES)))
    return valid_df.select("file_name", positions.alias("positions"))


def _reorder_by_header(name: str) -> Column:
    """Reorder an array column from header order to schema order. Null if its size is wrong."""
    reordered = F.transform("positions", lambda position: F.element_at(name, position))
    return F.when(F.size(name) == len(_NAMES), reordered)


def _has_wrong_type() -> Column:
    checks = []
    for index, field in enumerate(_FIELDS):
        value = f"numbers[{index}]"
        if isinstance(field.dataType, BooleanType):
            checks.append(f"abs({value}) != 0 AND {value} != 1")
        elif isinstance(field.dataType, IntegerType):
            checks.append(f"NOT ({value} <=> try_cast({value} AS int))")
    return F.expr(" OR ".join(checks))
