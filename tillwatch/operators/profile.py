"""Column and feature summaries of the transaction table."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.values import is_fraud, sum_or_zero
from tillwatch.operators.correlation import correlation_matrix, pearson
from tillwatch.operators.imputation import fit_fill_values, with_model_inputs
from tillwatch.operators.outliers import Fences
from tillwatch.operators.quantiles import Quantiles
from tillwatch.operators.reshape import (
    explode_records,
    summarize_columns,
    summarize_features,
    with_empty_groups,
)
from tillwatch.schema import FEATURES, LABEL, MODEL_INPUTS, QUANTITIES

OLDEST_MINOR_AGE = 17

_SLOTS = ("bigint", "double", "string")


def describe_columns(summary: DataFrame, schema: StructType) -> DataFrame:
    """Return each column's type, non-null count, mean and whether all its values are integers.

    `summary` is the `summarize_by_missing_pattern` output for a table with this `schema`.
    """
    return summarize_columns(
        summary,
        schema.names,
        lambda name: {
            "column_name": F.lit(name),
            "ordinal": F.lit(schema.names.index(name) + 1),
            "data_type": F.lit(schema[name].dataType.simpleString()),
            "n_rows": sum_or_zero("count"),
            "n_present": sum_or_zero(f"{name}.n"),
            "mean": F.try_divide(F.sum(f"{name}.sum"), F.sum(f"{name}.n")),
            "all_whole": F.every(f"{name}.whole"),
        },
    )


def describe_features(df: DataFrame, quartiles: Mapping[str, Quantiles]) -> DataFrame:
    """Return missing counts, mean, `quartiles`, outliers and fraud correlation per unimputed feature."""
    fences = Fences({name: quartiles[name] for name in FEATURES})
    n_rows = F.count("fraud")
    n_missing = n_rows - F.count("value")
    return summarize_features(
        df.withColumn("fraud", is_fraud().cast("double")),
        FEATURES,
        keep=["fraud"],
        n_rows=n_rows,
        n_missing=n_missing,
        missing_pct=F.try_divide(100 * n_missing, n_rows),
        mean=F.avg("value"),
        q1=fences.q1,
        median=fences.median,
        q3=fences.q3,
        n_outliers=F.count_if(fences.is_low() | fences.is_high()),
        label_correlation=pearson("value", "fraud"),
    )


def describe_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return each schema column's position, type, required flag and non-null count."""
    return summarize_columns(
        df,
        schema.names,
        lambda name: {
            "column_name": F.lit(name),
            "ordinal": F.lit(schema.names.index(name) + 1),
            "data_type": F.lit(schema[name].dataType.simpleString()),
            "required": F.lit(not schema[name].nullable),
            "n_values": F.count(name),
        },
    )


def count_values(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts in a single scan.

    Values are unpivoted into one slot per type family, which keeps the shuffled rows narrow.
    """

    def to_typed_slots(name: str, data_type: str) -> dict[str, Column]:
        null_slots = {slot_type: F.lit(None).cast(slot_type) for slot_type in _SLOTS}
        if data_type in _SLOTS:
            return null_slots | {data_type: F.col(name)}
        bigint_value = (
            F.unix_micros(name)
            if data_type == "timestamp"
            else F.col(name).cast("bigint")
        )
        return null_slots | {"bigint": bigint_value}

    unpivoted = df.select(
        explode_records(
            {"column": F.lit(i), **to_typed_slots(*field)}
            for i, field in enumerate(df.dtypes)
        )
    )
    is_null = F.expr(" AND ".join(f"`{slot_type}` IS NULL" for slot_type in _SLOTS))
    return (
        with_empty_groups(
            unpivoted.groupBy(*unpivoted.columns).count(), column=range(len(df.columns))
        )
        .groupBy(F.lit(df.columns)[F.col("column")].alias("column_name"))
        .agg(
            sum_or_zero("count").alias("n_rows"),
            sum_or_zero(F.when(is_null, F.col("count"))).alias("n_nulls"),
            F.count_if(~is_null).alias("n_distinct"),
        )
    )


def build_exploration_inputs(df: DataFrame) -> DataFrame:
    """Build model inputs for exploratory analysis, with imputation fitted on the whole table."""
    return with_model_inputs(df, fit_fill_values(df, QUANTITIES))


def input_correlations(df: DataFrame) -> DataFrame:
    """Compute the correlation of every ordered pair of inputs from `build_exploration_inputs`."""
    return correlation_matrix(build_exploration_inputs(df), MODEL_INPUTS)


def is_underage() -> Column:
    """Return whether the customer's age is implausibly low. Missing ages are not flagged."""
    age = F.col("customer_age")
    return (age > -math.inf) & (age <= OLDEST_MINOR_AGE)


def filter_underage(df: DataFrame) -> DataFrame:
    """Return the transactions that match `is_underage`."""
    return df.filter(is_underage()).select("id", "customer_age", LABEL)
