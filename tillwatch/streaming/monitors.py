"""Live monitors: streaming aggregations whose totals persist across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.values import utc_day
from tillwatch.models.registry import LIVE, Registry
from tillwatch.models.scoring import THRESHOLD, score_requests
from tillwatch.operators.drift import with_verdict
from tillwatch.operators.messages import SEND_ORDER, decode, filter_well_formed
from tillwatch.operators.period_distances import jensen_shannon_by_period
from tillwatch.operators.predictions import (
    BUCKETS,
    get_latest_predictions,
    request_histogram,
)
from tillwatch.operators.reshape import create_local_df, explode_records, value_counts
from tillwatch.schema import CATEGORICAL
from tillwatch.session import materialize
from tillwatch.sources.store import Store
from tillwatch.sources.topic import Topic
from tillwatch.streaming.redeliveries import drop_redeliveries
from tillwatch.streaming.runner import BatchWriter, MicroBatch, start_stream

OUTCOME_COUNTS = "outcome_counts"
REQUEST_HISTOGRAM = "request_histogram"
LATEST_PREDICTIONS = "latest_predictions"
CATEGORY_COUNTS = "category_counts"
CATEGORY_DRIFT = "category_drift"


def start_outcome_counters(
    store: Store, predictions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write the running prediction count per outcome after each micro-batch.

    A global aggregation keeps both totals in one state row, whereas a groupBy would need a state
    store per shuffle partition.
    """
    outcome_counts_expr = explode_records(
        {
            "predicted_fraud": F.lit(outcome),
            "n_predictions": F.count_if(F.col("predicted_fraud") == outcome),
        }
        for outcome in (False, True)
    )
    counts_df = predictions.agg(outcome_counts_expr).filter("n_predictions > 0")
    table = store.table(OUTCOME_COUNTS)
    if not table.exists():
        table.replace(create_local_df(store.spark, [], counts_df.schema.toDDL()))
    return _start_predictions_stream(
        store,
        OUTCOME_COUNTS,
        counts_df,
        lambda batch_df, _: table.replace(batch_df),
        every,
        "complete",
    )


def start_request_histogram(
    store: Store,
    requests: DataFrame,
    model: str = LIVE,
    threshold: float = THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and score requests, and write their running histogram after each micro-batch."""
    histogram_df = request_histogram(
        score_requests(requests, Registry(store).load(model), threshold)
    )
    table = store.table(REQUEST_HISTOGRAM)
    if not table.exists():
        empty_buckets = [(bucket, 0, 0.0, 0, 0) for bucket in BUCKETS]
        table.replace(
            create_local_df(store.spark, empty_buckets, histogram_df.schema.toDDL())
        )
    return start_stream(
        store,
        REQUEST_HISTOGRAM,
        histogram_df,
        lambda batch_df, _: table.replace(batch_df),
        every,
        "complete",
    )


def start_latest_predictions(
    store: Store, predictions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest prediction per transaction, rewriting only the affected partitions.

    Partial aggregation reduces a hot key to one row per task before the shuffle. The state store
    holds one row per transaction, which is why `build_session` keeps state on disk.
    """
    table = store.partitioned(LATEST_PREDICTIONS)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.number == 0:
            table.drop()
        table.upsert(batch_df)

    latest_df = get_latest_predictions(predictions)
    return _start_predictions_stream(
        store, LATEST_PREDICTIONS, latest_df, write_batch, every, "update"
    )


def start_category_drift(
    store: Store, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Track daily drift of the messages' categorical features against the stored transactions.

    The query is stateless. Each micro-batch increments the stored value counts for the days it
    contains and recomputes drift for those days only. Counts that already include the batch are
    not incremented again, so replays are idempotent.
    """
    baseline_df = materialize(value_counts(store.read("raw_transactions"), CATEGORICAL))
    counts_table = store.partitioned(CATEGORY_COUNTS)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.number == 0:
            counts_table.drop()
        deduplicated_df = drop_redeliveries(batch_df, topic, batch)
        dated_df = deduplicated_df.withColumn("sent_day", utc_day("sent_at"))
        existing_counts_df = counts_table.read_near(dated_df)
        new_counts_df = value_counts(dated_df, CATEGORICAL, by=["sent_day"]).join(
            existing_counts_df.filter(F.col("last_batch") == batch.number),
            "sent_day",
            "left_anti",
        )
        combined_df = existing_counts_df.drop("last_batch").unionByName(new_counts_df)
        totals_df = materialize(
            combined_df.groupBy(*counts_table.key).agg(F.sum("count").alias("count"))
        )
        counts_table.overwrite_partitions(
            totals_df.withColumn("last_batch", F.lit(batch.number))
        )
        scores_df = with_verdict(
            jensen_shannon_by_period(totals_df, baseline_df, "sent_day"), "score"
        )
        distances_df = materialize(scores_df.withColumnRenamed("score", "js_distance"))
        store.partitioned(CATEGORY_DRIFT).upsert(distances_df)

    messages_df = filter_well_formed(decode(topic.read_stream())).select(
        *SEND_ORDER, *CATEGORICAL
    )
    return start_stream(store, CATEGORY_DRIFT, messages_df, write_batch, every)


def _start_predictions_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    every: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a stream whose checkpoint is valid as long as the predictions table is append-only.

    Compacting or restoring the table rewrites the same rows to new files. A running query then
    fails before writing any output, and the next run recomputes from a fresh checkpoint.
    """
    predictions_table = store.table("predictions")
    table_identity = predictions_table.identity()

    def write_if_unchanged(batch_df: DataFrame, batch: MicroBatch) -> None:
        if predictions_table.identity() != table_identity:
            raise RuntimeError(
                "The predictions have been rewritten; start the stream again"
            )
        batch_writer(batch_df, batch)

    return start_stream(
        store,
        f"{name}-{table_identity}",
        stream_df,
        write_if_unchanged,
        every,
        output_mode,
    )
