"""Score and classify batch or streaming DataFrames that contain the twelve features."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.inputs import FillValues, model_inputs
from tillwatch.functions.values import sigmoid
from tillwatch.models.ensemble import TreeModel
from tillwatch.operators.predictions import SCORE_COLUMNS
from tillwatch.operators.reshape import with_columns_evaluated_once
from tillwatch.operators.validation import parse_requests
from tillwatch.schema import FEATURES

# Transactions at or above this probability are flagged as fraud.
THRESHOLD = 0.5
STORED_DECIMALS = 4
# HTTP status codes for successful and rejected requests.
STATUS_OK = 200
STATUS_REJECTED = 422

ScoringFunction = Callable[[Mapping[str, Column]], Column]


def score(df: DataFrame, model: TreeModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add the prediction columns. The threshold is applied to the unrounded probability."""
    probability = F.col("_probability")
    return (
        with_columns_evaluated_once(df, _probability=model.probability())
        .withColumns(
            {
                "fraud_probability": F.round(probability, STORED_DECIMALS),
                "predicted_fraud": probability >= threshold,
                "threshold": F.lit(float(threshold)),
                "model_version": F.lit(model.version),
            }
        )
        .drop("_probability")
    )


def score_transactions(
    transactions_df: DataFrame, model: TreeModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one prediction per transaction. Its ID and timestamp are added later, on write."""
    scored_df = score(transactions_df, model, threshold)
    return scored_df.select(F.col("id").alias("transaction_id"), *SCORE_COLUMNS)


def classify(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the unrounded probability and the most likely class for model evaluation."""
    scored_df = df.withColumn("fraud_probability", model.probability())
    return scored_df.withColumn("predicted_fraud", F.col("fraud_probability") > 0.5)


def score_requests(
    requests_df: DataFrame, model: TreeModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add validation `errors` to requests, and an unrounded score and prediction to valid ones.

    Only rejected requests keep their `body`.
    """
    is_valid = F.size("errors") == 0
    return (
        parse_requests(requests_df)
        .withColumns(
            {
                "body": F.when(~is_valid, F.col("body")),
                "status_code": F.when(is_valid, STATUS_OK).otherwise(STATUS_REJECTED),
                "probability": F.when(is_valid, model.probability()),
                "threshold": F.when(is_valid, float(threshold)),
            }
        )
        .withColumn("is_fraud", F.col("probability") >= threshold)
        .drop(*FEATURES)
    )


def to_responses(scored_df: DataFrame) -> DataFrame:
    """Select the response fields for each scored request."""
    rounded = F.round("probability", STORED_DECIMALS).alias("fraud_probability")
    return scored_df.select(
        "request_id", "status_code", rounded, "is_fraud", "threshold"
    )


def score_with_function(
    df: DataFrame,
    scorer: ScoringFunction,
    fill_values: FillValues,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `probability` and `predicted_fraud` using a custom scoring function.

    `scorer` receives the sixteen model inputs keyed by name, in model input order.
    """
    scored_df = df.withColumn("probability", scorer(model_inputs(fill_values)))
    return scored_df.withColumn("predicted_fraud", F.col("probability") >= threshold)


def make_logistic_scorer(
    intercept: float, weights: Mapping[str, float]
) -> ScoringFunction:
    """Build a logistic regression scorer that runs as a native column expression."""
    return lambda inputs: sigmoid(
        sum(
            (weight * inputs[name] for name, weight in weights.items()),
            F.lit(intercept),
        )
    )


def make_matrix_scorer(predict: Callable[[np.ndarray], np.ndarray]) -> ScoringFunction:
    """Wrap a third-party model that maps an (n_rows, 16) matrix to probabilities."""

    @F.arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.array(np.asarray(predict(matrix), dtype=float), from_pandas=True)

    return lambda inputs: predict_batch(*inputs.values())
