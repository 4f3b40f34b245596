"""Feature range validation for scoring requests and stored transactions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.feeds import feed_number, extract_json_fields
from tillwatch.functions.values import number
from tillwatch.operators.reshape import with_columns_evaluated_once
from tillwatch.schema import FEATURES, STORED_FEATURES

# Inclusive lower and upper bounds. Features not listed here are unbounded.
ALLOWED_RANGES = {
    "transaction_amount": (0, math.inf),
    "hour_of_day": (0, 23),
    "is_weekend": (0, 1),
    "num_items": (0, math.inf),
    "customer_age": (0, 120),
    "prev_transactions": (0, math.inf),
    "distance_from_home": (0, math.inf),
    "network_quality": (0, 100),
    "is_first_transaction": (0, 1),
}
_UNBOUNDED = (-math.inf, math.inf)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's JSON `body` into feature columns and add `errors`, empty if valid.

    Each error has a `field_name`, a `problem` and, for an out-of-range number, the `bad_value`.
    """
    extracted_df = with_columns_evaluated_once(
        requests, texts=extract_json_fields(F.col("body"), FEATURES, STORED_FEATURES)
    )
    parsed_df = with_columns_evaluated_once(
        extracted_df, numbers=F.transform("texts", feed_number)
    )

    def validate_field(rule: Column, index: Column) -> Column:
        value = F.col("numbers")[index]
        problem = (
            F.when(F.col("texts")[index].isNull(), "absent")
            .when(value.isNull(), "not_a_number")
            .when(value < rule["low"], "too_small")
            .when(value > rule["high"], "too_large")
        )
        return _error_struct(rule["name"], problem, value)

    field_errors = F.filter(
        F.transform(_feature_rules(), validate_field),
        lambda e: e["problem"].isNotNull(),
    )
    body_errors = F.array(
        _error_struct(F.lit("body"), F.lit("not_an_object"), F.lit(None))
    )
    errors = F.when(F.col("texts").isNull(), body_errors).otherwise(field_errors)
    feature_exprs = (
        f"numbers[{index}] AS {name}" for index, name in enumerate(FEATURES)
    )
    return with_columns_evaluated_once(parsed_df, errors=errors).selectExpr(
        *requests.columns, *feature_exprs, "errors"
    )


def with_violations(transactions: DataFrame) -> DataFrame:
    """Add `is_valid` and `reasons`, a sorted array of each transaction's rule violations."""
    checks = []
    for name in sorted(FEATURES):
        value, (low, high) = number(name), ALLOWED_RANGES.get(name, _UNBOUNDED)
        check = F.when(value.isNull(), f"{name}:missing")
        check = check.when(~value.between(low, high), f"{name}:out_of_range")
        if name == "velocity_score":
            check = check.when(value == -1, f"{name}:zero_divisor")
        checks.append(check)
    reasons = F.array_compact(F.array(*checks))
    return transactions.withColumns(
        {"is_valid": F.coalesce(*checks).isNull(), "reasons": reasons}
    )


def _feature_rules() -> Column:
    """Build an array of structs holding each feature's name and bounds, in feature order."""
    bounds = ((name, *ALLOWED_RANGES.get(name, _UNBOUNDED)) for name in FEATURES)
    rules = (
        f"struct('{name}' AS name, double('{low}') AS low, double('{high}') AS high)"
        for name, low, high in bounds
    )
    return F.expr(f"array({', '.join(rules)})")


def _error_struct(field_name: Column, problem: Column, bad_value: Column) -> Column:
    return F.struct(
        field_name.alias("field_name"),
        problem.alias("problem"),
        bad_value.cast("double").alias("bad_value"),
    )
