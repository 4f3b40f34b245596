"""Selecting, summarising and auditing the prediction log.

A transaction can be scored any number of times, and a probe transaction can heavily skew the log.
Joins therefore either pre-aggregate predictions per transaction or salt the join key.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import is_fraud, stored_value, sum_or_zero, utc_day
from tillwatch.operators.joins import semi_join_history, skewed_join
from tillwatch.operators.reshape import with_rank, explode_records
from tillwatch.schema import LABEL, STORED_FEATURES, TRANSACTIONS
from tillwatch.session import materialize

SCORE_COLUMNS = ("fraud_probability", "predicted_fraud", "threshold", "model_version")
# Lookback window for the drift check, and row limit for the oldest and latest samples.
LOOKBACK = timedelta(days=7)
SAMPLE_ROWS = 5_000
# Upper bounds of the cumulative probability histogram.
BUCKETS = ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9", "1.0", "+Inf")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_unscored_transactions(
    transactions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the transactions that have no prediction for any model version or date.

    The backlog is small relative to the history, so anti-join on ids before fetching wide rows.
    """
    scored_ids = predictions.select(F.col("transaction_id").alias("id")).distinct()
    unscored_ids = materialize(
        transactions.select("id").join(scored_ids, "id", "left_anti")
    )
    return semi_join_history(transactions, unscored_ids, ["id"])


def get_latest_predictions(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    columns: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Return each transaction's latest prediction and `n_predictions`. Supports streaming input.

    Null timestamps sort as oldest, and ties are broken by highest id. Catalyst can't prune columns
    inside the aggregate, so `columns` lists the score columns to include.
    """
    value_cols = [name for name in columns if name not in group_cols]
    latest = F.max(
        F.struct("predicted_at", F.col("id").alias("prediction_id"), *value_cols)
    )
    return (
        predictions.groupBy("transaction_id", *group_cols)
        .agg(latest.alias("newest"), F.count("*").alias("n_predictions"))
        .select("*", "newest.*")
        .select(
            "transaction_id", "prediction_id", *columns, "predicted_at", "n_predictions"
        )
    )


def get_labelled_outcomes(
    transactions: DataFrame, predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the latest predictions to their transactions' ground-truth label, `actual_fraud`."""
    labels = transactions.select(
        F.col("id").alias("transaction_id"), is_fraud().alias("actual_fraud")
    )
    latest = get_latest_predictions(
        predictions, group_cols, [*group_cols, "fraud_probability", "predicted_fraud"]
    )
    return latest.join(labels, "transaction_id")


def get_last_scored_at(predictions: DataFrame) -> datetime | None:
    """Return the latest prediction timestamp, or None if no prediction has one."""
    micros = predictions.agg(F.unix_micros(F.max("predicted_at"))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def get_recent_predictions(
    predictions: DataFrame,
    end_time: datetime | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return predictions in the `lookback` window ending at `end_time` (default: the latest one)."""
    end_time = end_time or get_last_scored_at(predictions)
    if end_time is None:
        return predictions.limit(0)
    end_time = end_time.astimezone(UTC)
    return predictions.filter(
        F.col("predicted_at").between(end_time - lookback, end_time)
    )


def join_transactions(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each prediction to its stored transaction, dropping unmatched predictions."""
    joined = skewed_join(
        predictions, _rename_to_transaction_id(transactions), "transaction_id", "id"
    )
    return _select_scored_columns(joined)


def get_latest_with_transactions(
    predictions: DataFrame, transactions: DataFrame, n_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the latest `n_rows` rows of `join_transactions`, shuffling only ids to find them."""
    keyed_transactions = _rename_to_transaction_id(transactions)
    transaction_ids = keyed_transactions.select("transaction_id")
    matched = skewed_join(predictions, transaction_ids, "transaction_id", "id", "semi")
    order = F.desc("predicted_at"), F.desc("id")
    latest = with_rank(matched.orderBy(*order).limit(n_rows), *order)
    return _select_scored_columns(
        keyed_transactions.join(latest, "transaction_id"), "rank_no"
    )


def get_oldest_transactions(
    transactions: DataFrame, n_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the `n_rows` transactions with the smallest ids."""
    oldest = with_rank(transactions.orderBy("id").limit(n_rows), "id")
    return oldest.select("rank_no", *map(stored_value, TRANSACTIONS.names))


def daily_summary(predictions: DataFrame) -> DataFrame:
    """Compute scoring volume and flagged percentage per UTC day and model version."""
    return (
        predictions.groupBy(utc_day("predicted_at").alias("score_day"), "model_version")
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_distinct("transaction_id").alias("n_transactions"),
            F.count_if("predicted_fraud").alias("n_flagged"),
        )
        .withColumn("flagged_pct", F.expr("100 * n_flagged / n_predictions"))
    )


def bucket_counts(probability_col: str) -> Column:
    """Build an aggregate with one row per `bucket` and the `cumulative_count` up to its bound."""
    return explode_records(
        {
            "bucket": F.lit(bucket),
            "cumulative_count": F.expr(
                f"count_if({probability_col} <= double('{bucket}'))"
            ),
        }
        for bucket in BUCKETS
    )


def stored_histogram(predictions: DataFrame) -> DataFrame:
    """Compute the cumulative histogram of stored probabilities, with their count and sum."""
    return predictions.agg(
        bucket_counts("fraud_probability"),
        F.count("*").alias("total_count"),
        sum_or_zero("fraud_probability").alias("probability_sum"),
    )


def request_histogram(scored_requests: DataFrame) -> DataFrame:
    """Compute the cumulative histogram and outcome counts of requests. Supports streaming input."""
    return scored_requests.agg(
        bucket_counts("probability"),
        sum_or_zero("probability").alias("probability_sum"),
        F.count_if("is_fraud").alias("n_flagged"),
        F.count_if(F.isnull("probability")).alias("n_rejected"),
    )


def daily_requests(scored_requests: DataFrame) -> DataFrame:
    """Compute request counts by outcome and the mean probability of accepted requests per UTC day."""
    return scored_requests.groupBy(utc_day("received_at").alias("request_day")).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.isnull("probability")).alias("n_rejected"),
        F.count_if("is_fraud").alias("n_flagged"),
        F.avg("probability").alias("mean_probability"),
    )


def find_repeated_predictions(predictions: DataFrame) -> DataFrame:
    """Find transactions scored more than once and report how much their predictions differ."""
    return (
        predictions.groupBy("transaction_id")
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_distinct("model_version").alias("n_versions"),
            F.min("predicted_at").alias("first_at"),
            F.max("predicted_at").alias("last_at"),
            F.min("fraud_probability").alias("min_probability"),
            F.max("fraud_probability").alias("max_probability"),
            (F.min("predicted_fraud") != F.max("predicted_fraud")).alias(
                "decisions_differ"
            ),
            F.max(F.struct("predicted_at", "id"))["id"].alias("keep_id"),
        )
        .filter("n_predictions > 1")
    )


def reconcile(
    transactions: DataFrame, messages: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Derive each transaction id's scoring state from the table, the topic and the prediction log.

    `messages` must be deduplicated and well-formed. One aggregation replaces two outer joins.
    """
    ids_by_source = (
        transactions.selectExpr("id AS transaction_id", "'table' AS place")
        .union(messages.selectExpr("transaction_id", "'topic'"))
        .union(predictions.selectExpr("transaction_id", "'log'"))
    )
    state = (
        F.when(~F.col("is_stored"), "unknown")
        .when(F.col("n_predictions") > 0, "scored")
        .when(F.col("n_messages") > 0, "lost")
        .otherwise("waiting")
    )
    return (
        ids_by_source.groupBy("transaction_id")
        .agg(
            F.expr("any(place = 'table') AS is_stored"),
            F.expr("count_if(place = 'topic') AS n_messages"),
            F.expr("count_if(place = 'log') AS n_predictions"),
        )
        .withColumn("scoring_state", state)
    )


def scoring_progress(
    transactions: DataFrame, predictions: DataFrame, new_predictions: DataFrame
) -> DataFrame:
    """Return each transaction's prediction count and its score from `new_predictions`, if any."""
    counts = predictions.groupBy("transaction_id").count()
    return (
        transactions.selectExpr("id AS transaction_id")
        .join(counts, "transaction_id", "left")
        .join(new_predictions, "transaction_id", "left")
        .selectExpr(
            "transaction_id",
            "coalesce(count, 0) AS n_predictions",
            "id IS NOT NULL AS newly_scored",
            "fraud_probability",
            "predicted_fraud",
        )
    )


def upsert_scores(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the `current` scores by transaction id and report what changed."""
    old = current.select("transaction_id", F.struct(*SCORE_COLUMNS).alias("old"))
    new = updates.select("transaction_id", F.struct(*SCORE_COLUMNS).alias("new"))
    return old.join(new, "transaction_id", "full").selectExpr(
        "transaction_id",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END"
        " AS action",
        *(f"coalesce(new, old).{name} AS {name}" for name in SCORE_COLUMNS),
        "old.fraud_probability AS previous_probability",
        "coalesce(old.predicted_fraud != new.predicted_fraud, false) AS decision_changed",
    )


def _rename_to_transaction_id(transactions: DataFrame) -> DataFrame:
    return transactions.withColumnRenamed("id", "transaction_id")


def _select_scored_columns(joined: DataFrame, *leading_cols: str) -> DataFrame:
    return joined.select(
        *leading_cols,
        F.col("id").alias("prediction_id"),
        "predicted_at",
        "fraud_probability",
        "predicted_fraud",
        "transaction_id",
        *map(stored_value, STORED_FEATURES),
        LABEL,
    )
