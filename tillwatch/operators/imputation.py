"""Fit fill values and apply them to turn raw features into model inputs.

Fitting and applying are separate steps, so values fitted on training data can be saved and
applied unchanged to validation data, test data and live traffic.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.control import run_in_parallel
from tillwatch.functions.inputs import FillValues, model_inputs
from tillwatch.functions.values import number
from tillwatch.operators.quantiles import approximate_quantiles, exact_quantiles
from tillwatch.operators.reshape import create_local_df, value_counts
from tillwatch.schema import CONTINUOUS, FEATURES

log = logging.getLogger(__name__)


class Imputation(NamedTuple):
    """A feature's imputation strategy, fill value and missing value count."""

    feature: str
    strategy: str
    fill_value: float | None
    n_missing: int


def fit_imputations(
    df: DataFrame, median_cols: Sequence[str] = CONTINUOUS
) -> list[Imputation]:
    """Fit exact medians for `median_cols` and modes (smallest on ties) for other features."""
    mode_cols = [name for name in FEATURES if name not in median_cols]
    strategies = partial(_fit_median_imputations, df, median_cols), partial(
        most_frequent_fillings, df, mode_cols
    )
    medians, modes = run_in_parallel(df.sparkSession, lambda fit: fit(), strategies)
    imputations = medians + modes
    for imputation in imputations:
        if imputation.fill_value is None:
            log.warning(
                "Feature %s has no values to learn from and stays missing",
                imputation.feature,
            )
    return imputations


def build_fill_value_table(
    df: DataFrame, median_cols: Sequence[str] = CONTINUOUS
) -> DataFrame:
    """Return the result of `fit_imputations` as a DataFrame that can be saved."""
    schema = "feature string, strategy string, fill_value double, n_missing bigint"
    return create_local_df(df.sparkSession, fit_imputations(df, median_cols), schema)


def fit_fill_values(
    df: DataFrame, median_cols: Sequence[str] = CONTINUOUS
) -> FillValues:
    """Return the fill values from `fit_imputations`, keyed by feature."""
    return {imp.feature: imp.fill_value for imp in fit_imputations(df, median_cols)}


def estimate_medians(df: DataFrame, features: Sequence[str] = CONTINUOUS) -> FillValues:
    """Compute approximate medians in one scan. Exact medians need two or more."""
    return {
        name: median
        for name, [median] in approximate_quantiles(df, features, [0.5]).items()
    }


def validate_fill_values(fill_values: FillValues) -> None:
    """Raise `ValueError` if any feature's fill value is None."""
    if missing := [name for name, value in fill_values.items() if value is None]:
        raise ValueError(
            f"Training needs every feature but has no values of {', '.join(missing)}"
        )


def count_missing(features: Sequence[str] = FEATURES) -> Column:
    """Count the missing `features` in each row."""
    return sum(number(name).isNull().cast("int") for name in features)


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Cast the features in `fill_values` to double and impute their missing values."""
    return df.withColumns(
        {name: number(name, value) for name, value in fill_values.items()}
    )


def with_model_inputs(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing features and add the derived model inputs."""
    return df.withColumns(model_inputs(fill_values))


def standardize(df: DataFrame, features: Sequence[str] = CONTINUOUS) -> DataFrame:
    """Scale `features` to zero mean and unit population variance. Constant columns become 0."""
    moments = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.col(name) - F.col(name)
            for name, (mean, stddev) in zip(features, moments, strict=True)
        }
    )


def _fit_median_imputations(df: DataFrame, features: Sequence[str]) -> list[Imputation]:
    stats = exact_quantiles(df, features, [0.5]).items()
    return [
        Imputation(name, "median", median, n_missing)
        for name, (n_missing, [median]) in stats
    ]


def most_frequent_fillings(df: DataFrame, features: Sequence[str]) -> list[Imputation]:
    """Fit a mode imputation for each feature, breaking ties by the smallest value."""
    counts_df = value_counts(df, features)
    summary_df = counts_df.groupBy("feature").agg(
        F.expr("min(if(value IS NULL, NULL, struct(-count, value))).value"),
        F.expr("sum(if(value IS NULL, count, 0))"),
    )
    stats = {name: values for name, *values in summary_df.collect()}
    return [
        Imputation(name, "most_frequent", *stats.get(name, (None, 0)))
        for name in features
    ]
