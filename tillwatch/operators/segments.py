"""Fraud rates and detection outcomes by segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import is_fraud
from tillwatch.operators.predictions import get_latest_predictions
from tillwatch.operators.reshape import unpivot_features, with_feature_names
from tillwatch.schema import CATEGORICAL


def segment_outcomes(
    transactions: DataFrame,
    predictions: DataFrame,
    features: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """Aggregate fraud counts and the latest predictions' outcomes per feature and value.

    Missing values form one segment with a null `feature_value`. A single join covers all features,
    and partial aggregation reduces each task's rows to per-segment counts before the shuffle.
    """
    decisions = get_latest_predictions(predictions, columns=["predicted_fraud"]).select(
        F.col("transaction_id").alias("id"), F.col("predicted_fraud").alias("flagged")
    )
    outcomes = transactions.join(decisions, "id", "left").withColumn(
        "fraud", is_fraud()
    )
    fraud, flagged = F.col("fraud"), F.col("flagged")
    segments = (
        unpivot_features(outcomes, features, keep=["fraud", "flagged"])
        .groupBy("feature", F.col("value").alias("feature_value"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if(fraud).alias("n_fraud"),
            (F.count_if(fraud) / F.count("*")).alias("fraud_rate"),
            F.count(flagged).alias("n_scored"),
            F.count_if(fraud & flagged).alias("n_caught"),
            F.count_if(fraud & ~flagged).alias("n_missed"),
            F.count_if(~fraud & flagged).alias("n_false_alarms"),
        )
    )
    return with_feature_names(segments, features)
