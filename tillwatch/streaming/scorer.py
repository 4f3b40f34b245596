"""Streaming queries that score the transaction topic. Each loads its model at startup.

Messages may arrive arbitrarily late, so there is no watermark to evict streaming state. These
queries are therefore stateless and look up already processed records in Parquet.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.control import run_in_parallel
from tillwatch.models.registry import LIVE, Registry
from tillwatch.models.scoring import THRESHOLD, score
from tillwatch.operators.joins import anti_join_history
from tillwatch.operators.messages import (
    MESSAGE_KEY,
    SEND_ORDER,
    decode,
    get_earliest_per_transaction,
    unusable,
    filter_well_formed,
)
from tillwatch.operators.predictions import SCORE_COLUMNS
from tillwatch.schema import FEATURES
from tillwatch.session import materialize
from tillwatch.sources.store import Store
from tillwatch.sources.topic import Topic
from tillwatch.streaming.redeliveries import drop_redeliveries
from tillwatch.streaming.runner import MicroBatch, start_stream

ALERTS = "fraud_alerts"
QUARANTINE = "quarantined_messages"
FIRST_SCORES = "first_scores"

# Alert text template, formatted with the transaction ID and fraud probability.
ALERT_FORMAT = "FRAUD DETECTED id=%d proba=%.4f"


def start_scorer(
    store: Store,
    topic: Topic,
    model: str = LIVE,
    threshold: float = THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append predictions and fraud alerts for valid messages, and quarantine invalid ones."""
    transforms = {
        "predictions": _to_predictions,
        ALERTS: _to_alerts,
        QUARANTINE: unusable,
    }
    return _start_fan_out_stream(
        store,
        "scorer",
        topic,
        _score_stream(store, topic, model, threshold),
        transforms,
        every,
    )


def start_alerts(
    store: Store,
    topic: Topic,
    model: str = LIVE,
    threshold: float = THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Write only the fraud alert output of `start_scorer`."""
    alerts_df = _to_alerts(_score_stream(store, topic, model, threshold))
    return _start_fan_out_stream(
        store, "alerts", topic, alerts_df, {ALERTS: _identity}, every
    )


def start_quarantine(
    store: Store, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Write only the quarantine output of `start_scorer`. No model is required."""
    rejected_df = unusable(decode(topic.read_stream()))
    return _start_fan_out_stream(
        store, "quarantine", topic, rejected_df, {QUARANTINE: _identity}, every
    )


def start_first_scorer(
    store: Store,
    topic: Topic,
    model: str = LIVE,
    threshold: float = THRESHOLD,
    every: str | None = None,
    name: str = "first_scorer",
) -> StreamingQuery:
    """Upsert the score of the earliest message for each transaction without a prediction.

    A late-arriving earlier message overwrites the score, so these scores are stored separately
    from the append-only predictions table. The publisher and the batch job treat their
    transactions as scored. A new `name` replays the topic from the beginning.
    """
    tree_model = Registry(store).load(model)
    first_scores_table = store.partitioned(FIRST_SCORES)
    join_keys = ["transaction_id"]
    send_order = F.struct(*SEND_ORDER)

    def write_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        earliest_df = materialize(get_earliest_per_transaction(batch_df))
        candidates_df = anti_join_history(
            earliest_df, store.read("predictions"), join_keys
        )
        if first_scores_table.exists():
            existing_df = first_scores_table.read_near(earliest_df).select(
                *join_keys, send_order.alias("held")
            )
            candidates_df = candidates_df.join(existing_df, join_keys, "left").filter(
                F.isnull("held") | (send_order < F.col("held"))
            )
        scored_df = score(candidates_df, tree_model, threshold)
        first_scores_table.upsert(
            materialize(scored_df.select(*join_keys, *SEND_ORDER, *SCORE_COLUMNS))
        )

    return start_stream(
        store, name, filter_well_formed(decode(topic.read_stream())), write_batch, every
    )


def start_backlog_scorer(
    store: Store,
    topic: Topic,
    model: str = LIVE,
    threshold: float = THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per unscored transaction, even if it is published multiple times."""
    tree_model = Registry(store).load(model)

    def write_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        scored_df = score(get_earliest_per_transaction(batch_df), tree_model, threshold)
        predictions_df = materialize(
            scored_df.select("transaction_id", *SCORE_COLUMNS, *MESSAGE_KEY)
        )
        if (first_scores_table := store.partitioned(FIRST_SCORES)).exists():
            predictions_df = predictions_df.join(
                first_scores_table.read_near(predictions_df),
                "transaction_id",
                "left_anti",
            )
        store.table("predictions").append_new(predictions_df, ["transaction_id"])

    messages_df = filter_well_formed(decode(topic.read_stream()))
    return start_stream(store, "backlog_scorer", messages_df, write_batch, every)


def _start_fan_out_stream(
    store: Store,
    name: str,
    topic: Topic,
    stream_df: DataFrame,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    every: str | None,
) -> StreamingQuery:
    """Compute each micro-batch once, then apply each table's transform and append the result."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        deduplicated_df = drop_redeliveries(batch_df, topic, batch)

        def append_to_table(table_name: str) -> None:
            table = store.table(table_name)
            output_df = transforms[table_name](deduplicated_df)
            if batch.may_be_replay:
                table.append_new(output_df, MESSAGE_KEY)
            else:
                table.append(output_df)

        run_in_parallel(store.spark, append_to_table, transforms)

    return start_stream(store, name, stream_df, write_batch, every)


def _score_stream(
    store: Store, topic: Topic, model: str, threshold: float
) -> DataFrame:
    tree_model = Registry(store).load(model)
    return score(decode(topic.read_stream()), tree_model, threshold).drop(*FEATURES)


def _to_predictions(scored: DataFrame) -> DataFrame:
    return filter_well_formed(scored).select(
        "transaction_id", *SCORE_COLUMNS, *MESSAGE_KEY
    )


def _to_alerts(scored: DataFrame) -> DataFrame:
    alert_text = F.format_string(
        ALERT_FORMAT, "transaction_id", "fraud_probability"
    ).alias("alert_text")
    flagged_df = filter_well_formed(scored).filter("predicted_fraud")
    return flagged_df.select(
        *MESSAGE_KEY, "sent_at", "transaction_id", "fraud_probability", alert_text
    )


def _identity(df: DataFrame) -> DataFrame:
    return df
