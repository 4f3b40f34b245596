"""Queries that run a streaming job over a folder's archived data until it has caught up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.registry import STAGING, Registry
from tillwatch.operators.messages import MESSAGE_KEY
from tillwatch.operators.predictions import SCORE_COLUMNS, scoring_progress
from tillwatch.schema import MODEL_TABLES, SCHEMAS, TRANSACTIONS
from tillwatch.sources.store import Store, table_path
from tillwatch.sources.topic import FolderTopic, stream_folder
from tillwatch.streaming import monitors, scorer
from tillwatch.streaming.publisher import Publisher, drain_backlog


def publish_unscored(spark: SparkSession, folder: str) -> DataFrame:
    """Run one publisher poll and return the topic's payloads with their parsed fields."""
    store = Store.working_copy(spark, folder, "raw_transactions", "predictions")
    topic = _create_topic(store)
    Publisher(store, topic).publish()
    messages = topic.read().withColumn("sent", F.from_json("payload", TRANSACTIONS))
    return messages.select("sent.*", "payload")


def publish_and_score_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and score the whole backlog, and return each transaction's scoring status."""
    store = Store.working_copy(
        spark, folder, "raw_transactions", "predictions", *MODEL_TABLES
    )
    new_predictions = drain_backlog(store, _create_topic(store))
    return scoring_progress(
        store.read("raw_transactions"), store.read("predictions"), new_predictions
    )


def stream_score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Score every valid message on the topic with the production model."""
    store = Store.working_copy(spark, folder, *MODEL_TABLES)
    scorer.start_scorer(store, _open_topic_archive(spark, folder)).awaitTermination()
    return _read_streamed_predictions(store)


def stream_score_once(spark: SparkSession, folder: str) -> DataFrame:
    """Score each unscored transaction on the topic once, using its earliest message."""
    store = Store.working_copy(spark, folder, "predictions", *MODEL_TABLES)
    scorer.start_first_scorer(
        store, _open_topic_archive(spark, folder)
    ).awaitTermination()
    return store.read(scorer.FIRST_SCORES).drop("sent_at")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that can't be scored, each with its quarantine reason."""
    store = Store.working_copy(spark, folder)
    scorer.start_quarantine(
        store, _open_topic_archive(spark, folder)
    ).awaitTermination()
    return store.read(scorer.QUARANTINE)


def stream_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for every message that the production model flags as fraud."""
    store = Store.working_copy(spark, folder, *MODEL_TABLES)
    scorer.start_alerts(store, _open_topic_archive(spark, folder)).awaitTermination()
    return store.read(scorer.ALERTS)


def stream_model_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic, promoting the staging model at its registration time.

    The scorer stops at that point and resumes from its checkpoint, so each message is scored once,
    by the model that was in production when it was sent.
    """
    store = Store.working_copy(spark, folder, *MODEL_TABLES)
    registry = Registry(store)
    topic = _create_topic(store)
    staging_version = registry.newest_in(STAGING)
    archived_df = _open_topic_archive(spark, folder).read()
    sent_before_promotion = (
        F.col("sent_at") < staging_version.registered_at.astimezone()
    )

    topic.replay(archived_df.filter(sent_before_promotion))
    scorer.start_scorer(store, topic).awaitTermination()
    registry.promote(staging_version.version_no)
    topic.replay(archived_df.filter(~sent_before_promotion))
    scorer.start_scorer(store, topic).awaitTermination()
    return _read_streamed_predictions(store)


def stream_outcome_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of predictions by outcome."""
    store = Store.working_copy(spark, folder)
    monitors.start_outcome_counters(
        store, _read_table_stream(spark, folder, "predictions")
    ).awaitTermination()
    return store.read(monitors.OUTCOME_COUNTS)


def stream_probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running histogram of fraud probabilities for API requests."""
    store = Store.working_copy(spark, folder, *MODEL_TABLES)
    requests = _read_table_stream(spark, folder, "api_requests")
    monitors.start_request_histogram(store, requests).awaitTermination()
    return store.read(monitors.REQUEST_HISTOGRAM)


def stream_latest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's latest prediction, maintained from the prediction stream."""
    store = Store.working_copy(spark, folder)
    predictions = _read_table_stream(spark, folder, "predictions")
    monitors.start_latest_predictions(store, predictions).awaitTermination()
    return store.read(monitors.LATEST_PREDICTIONS)


def stream_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily drift of the topic's categorical features from the stored transactions."""
    store = Store.working_copy(spark, folder, "raw_transactions")
    monitors.start_category_drift(
        store, _open_topic_archive(spark, folder)
    ).awaitTermination()
    return store.read(monitors.CATEGORY_DRIFT)


def _open_topic_archive(spark: SparkSession, folder: str) -> FolderTopic:
    return FolderTopic(spark, table_path(spark, folder, "topic_messages"))


def _create_topic(store: Store) -> FolderTopic:
    return FolderTopic(store.spark, (store.root / "topic").path)


def _read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_folder(spark, table_path(spark, folder, name), SCHEMAS[name])


def _read_streamed_predictions(store: Store) -> DataFrame:
    predictions = store.table("predictions").read(with_origin=True)
    return predictions.select(*MESSAGE_KEY, "transaction_id", *SCORE_COLUMNS)
