"""Parsers for the raw feeds: CSV lines, JSON objects and their field values.

All feeds share one value format. A value is *numeric* (a finite decimal, true or false),
*missing* (empty or a common null marker) or otherwise *invalid*. The regexes use possessive
quantifiers, so matching takes linear time even on long invalid fields.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.values import finite_or_null

_DECIMAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_INTEGER = r"\A[+-]?+\d++\z"
# Case-insensitive missing-value markers.
_MISSING_VALUE = r"(?i)\A(?:null|na|n/a|nan|infinity|-infinity)?\z"

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
# Empty, or an unquoted decimal with too few digits to overflow.
_PLAIN_FIELD = r"(?:-?+\d{1,18}+(?:\.\d++)?+)?+"
_PLAIN_LINE = rf"\A{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\z"

_BARE_VALUE = (
    r"(?>-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null|NaN)"
)
_BARE_NON_FINITE = r"([:,\[\s])(?:NaN|-?Infinity)"
_JSON_SCHEMA = "array<map<string, string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def feed_number(text: Column) -> Column:
    """Parse a trimmed value as a double; return null if it is missing or invalid."""
    return (
        F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))
        .when(text.rlike(r"(?i)\Atrue\z"), 1.0)
        .when(text.rlike(r"(?i)\Afalse\z"), 0.0)
    )


def parse_feed_id(text: Column) -> Column:
    """Parse a trimmed integer literal as a bigint; return null if it is invalid or overflows."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def has_invalid_number(raw_values: Column, numbers: Column) -> Column:
    """Check whether any trimmed, non-missing value failed to parse as a number."""
    invalid_flags = F.zip_with(
        raw_values,
        numbers,
        lambda text, number: number.isNull() & ~text.rlike(_MISSING_VALUE),
    )
    return F.array_contains(invalid_flags, True)


def parse_plain_numbers(line: Column) -> Column:
    """Parse a CSV line of only unquoted decimals or empty fields; return null for other lines.

    Fast path: one regex validates the line, avoiding per-field quote, space and value checks.
    """
    numbers = F.transform(
        F.split(line, ","), lambda text: F.when(text != "", text.cast("double"))
    )
    return F.when(line.rlike(_PLAIN_LINE), numbers)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, trimmed fields; return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})")
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), F.transform(raw_fields, _unquote)
    )
    return F.transform(fields, lambda field: F.trim(field))


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def extract_json_fields(
    document: Column, keys: Sequence[str], expected_keys: Sequence[str]
) -> Column:
    """Extract the values of `keys` from a JSON object as trimmed strings; absent keys give null.

    The result is null unless the whole document is a single object. For duplicate keys, the last
    value is used. Most documents contain exactly `expected_keys`, in order and with unquoted
    values. A regex detects these and they are split on commas, which is several times faster
    than full JSON parsing.
    """
    members_pattern = ", ?+".join(f'"{key}": ?+{_BARE_VALUE}' for key in expected_keys)
    positions = F.lit([expected_keys.index(key) for key in keys])

    def extract_values(members: Column) -> Column:
        return F.transform(
            positions, lambda pos: F.trim(F.substring_index(members[pos], ":", -1))
        )

    fast_path = _evaluate_once(
        F.split(F.substring_index(document, "}", 1), ","), extract_values
    )
    fallback = _evaluate_once(
        _parse_json_object(document), lambda obj: _look_up_fields(obj, keys)
    )
    return F.when(document.rlike(rf"\A\{{{members_pattern}\}}\z"), fast_path).otherwise(
        fallback
    )


def _parse_json_object(text: Column) -> Column:
    """Parse JSON into a string map; return null unless all of `text` is a single object.

    Parsing is strict, except that unquoted NaN and Infinity become null. `from_json` ignores
    trailing content after the first value, so the text is wrapped in an array with its checksum
    as a sentinel. The sentinel is the second element only if there is no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    strict_json = F.regexp_replace(text, _BARE_NON_FINITE, "$1null")
    wrapped = F.concat(
        F.lit("["), strict_json, F.lit(',{"end":'), checksum, F.lit("}]")
    )
    return _evaluate_once(
        F.from_json(wrapped, _JSON_SCHEMA, _STRICT_JSON),
        lambda items: F.when(F.get(items, 1)["end"] == checksum, F.get(items, 0)),
    )


def _look_up_fields(field_map: Column, keys: Sequence[str]) -> Column:
    def get_values(reversed_keys: Column) -> Column:
        def get_value(key: Column) -> Column:
            pos_from_end = F.array_position(reversed_keys, key).cast("int")
            text = F.trim(F.element_at(F.map_values(field_map), -pos_from_end))
            return F.when(pos_from_end > 0, F.coalesce(text, F.lit("")))

        return F.transform(F.lit(list(keys)), get_value)

    return F.when(
        field_map.isNotNull(),
        _evaluate_once(F.reverse(F.map_keys(field_map)), get_values),
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once however often `fn` references it."""
    return F.transform(F.array(value), fn)[0]
