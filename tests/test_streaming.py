"""Streaming tests for out-of-order data, small batches and crash recovery, on synthetic data."""

import random
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparison import assert_same_rows, sorted_column_values, run_sql
from tests.samples import (
    make_dataframe,
    make_message,
    payload,
    make_prediction,
    make_transaction,
)
from tillwatch.jobs.backup import restore_snapshot, take_snapshot
from tillwatch.operators.messages import decode
from tillwatch.plans import sql
from tillwatch.schema import MODEL_TABLES, SCHEMAS
from tillwatch.sources.store import Store
from tillwatch.sources.table import Table
from tillwatch.sources.topic import FolderTopic, stream_folder
from tillwatch.streaming import monitors, runner, scorer
from tillwatch.streaming.publisher import Publisher, drain_backlog


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Stream an edge-case table out of order in three micro-batches, crashing after the first.

    The crash occurs after the batch is written but before Spark commits it to the checkpoint, so
    the restarted query replays it.
    """

    def run(table_name, start_stream):
        rows = samples.edge_case_tables()[table_name]
        random.Random(4).shuffle(rows)

        def write_input_batch(batch_index):
            batch_df = make_dataframe(spark, table_name, rows[batch_index::3]).coalesce(
                1
            )
            batch_df.write.mode("append").parquet(str(tmp_path))

        def make_source():
            if table_name == "topic_messages":
                return FolderTopic(spark, str(tmp_path), files_per_batch=1)
            return stream_folder(
                spark, str(tmp_path), SCHEMAS[table_name], files_per_batch=1
            )

        def write_then_crash(write, _):
            write()
            raise OSError("crashed")

        write_input_batch(0)
        with monkeypatch.context() as patch:
            patch.setattr(runner, "retry", write_then_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                start_stream(make_source()).awaitTermination()
        write_input_batch(1)
        write_input_batch(2)
        restarted = start_stream(make_source())
        restarted.awaitTermination()
        assert [progress.batchId for progress in restarted.recentProgress] == [0, 1, 2]

    return run


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.mark.parametrize(
    ("start", "source", "seeds", "outputs"),
    [
        (
            scorer.start_scorer,
            "topic_messages",
            [],
            {
                "predictions": "stream_score_messages",
                scorer.ALERTS: "stream_fraud_alerts",
                scorer.QUARANTINE: "stream_quarantine",
            },
        ),
        (
            scorer.start_first_scorer,
            "topic_messages",
            ["predictions"],
            {scorer.FIRST_SCORES: "stream_score_once"},
        ),
        (
            monitors.start_category_drift,
            "topic_messages",
            ["raw_transactions"],
            {monitors.CATEGORY_DRIFT: "stream_feature_drift"},
        ),
        (
            monitors.start_outcome_counters,
            "predictions",
            [],
            {monitors.OUTCOME_COUNTS: "stream_outcome_counters"},
        ),
        (
            monitors.start_latest_predictions,
            "predictions",
            [],
            {monitors.LATEST_PREDICTIONS: "stream_latest_prediction"},
        ),
        (
            monitors.start_request_histogram,
            "api_requests",
            [],
            {monitors.REQUEST_HISTOGRAM: "stream_probability_histogram"},
        ),
    ],
)
def test_output_is_unaffected_by_arrival_order_batching_and_crash(
    spark, folders, run_with_crash, start, source, seeds, outputs
):
    store = Store.working_copy(spark, folders["odd"], *MODEL_TABLES, *seeds)
    run_with_crash(source, lambda stream_source: start(store, stream_source))
    for table, query in outputs.items():
        expected = run_sql(sql.render_sql(query), folders["odd"])
        assert expected.num_rows > 0
        actual_df = spark.read.parquet((store.root / table).path)
        assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_late_arriving_earlier_message_replaces_score_and_replay_is_idempotent(
    spark, new_store, topic
):
    store = new_store()
    for offset, day, amount in [(0, 5, 300.0), (1, 1, 50.0)]:
        message = make_message(offset, payload(1, transaction_amount=amount), day=day)
        topic.replay(make_dataframe(spark, "topic_messages", [message]))
        scorer.start_first_scorer(store, topic).awaitTermination()
    first_scores = store.read(scorer.FIRST_SCORES).collect()
    assert [(row.topic_offset, row.predicted_fraud) for row in first_scores] == [
        (1, False)
    ]

    scorer.start_first_scorer(
        store, topic, model="Staging", name="replay"
    ).awaitTermination()
    assert store.read(scorer.FIRST_SCORES).collect() == first_scores


def test_totals_match_source_table_after_compaction_and_restore(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    table = store.table("predictions")

    def start_monitor(start_fn, trigger_interval=None):
        return start_fn(
            store,
            stream_folder(spark, table.location.path, table.declared),
            trigger_interval,
        )

    def refresh_totals():
        start_fns = monitors.start_outcome_counters, monitors.start_latest_predictions
        for stream in list(map(start_monitor, start_fns)):
            stream.awaitTermination()
        names = monitors.OUTCOME_COUNTS, monitors.LATEST_PREDICTIONS
        return [
            sum(sorted_column_values(store.read(name), "n_predictions"))
            for name in names
        ]

    table.append(
        make_dataframe(
            spark, "predictions", [make_prediction(1, 1), make_prediction(2, 1)]
        )
    )
    snapshot = take_snapshot(store, str(tmp_path))
    table.append(make_dataframe(spark, "predictions", [make_prediction(3, 2**40)]))
    assert refresh_totals() == [3, 3]
    active_stream = start_monitor(monitors.start_outcome_counters, "100 milliseconds")
    table.compact()
    with pytest.raises(StreamingQueryException, match="rewritten"):
        active_stream.awaitTermination(60)
    assert refresh_totals() == [3, 3]
    restore_snapshot(store, snapshot)
    assert refresh_totals() == [2, 2]


def test_redeliveries_are_deduplicated_by_day_partition_without_state_store(
    spark, new_store, topic
):
    store = new_store(raw_transactions=[make_transaction(1)])
    for day in (0, 1, 1):
        topic.replay(
            make_dataframe(
                spark, "topic_messages", [make_message(day, payload(1), day=day)]
            )
        )
        stream = monitors.start_category_drift(store, topic)
        stream.awaitTermination()
        assert stream.lastProgress.stateOperators == []
        # Corrupt the first day's deduplication keys to verify that later days do not read them.
        for file in Path(store.root.path).glob(
            "_streams/*/seen/day=2025-03-01/*/*.parquet"
        ):
            file.write_bytes(b"not parquet")
    assert file.exists()
    assert (
        sorted_column_values(store.read(monitors.CATEGORY_DRIFT), "n_current")
        == [1] * 12
    )


@pytest.mark.parametrize(("n_failures", "n_stored"), [(2, 1), (3, 0)])
def test_write_is_attempted_up_to_three_times(
    spark, new_store, topic, monkeypatch, n_failures, n_stored
):
    store = new_store()
    failures = [OSError("disk full")] * n_failures
    original_append = Table.append
    topic.replay(make_dataframe(spark, "topic_messages", [make_message(0, "ping")]))

    def flaky_append(*args, **kwargs):
        if failures:
            raise failures.pop()
        return original_append(*args, **kwargs)

    monkeypatch.setattr(Table, "append", flaky_append)
    stream = scorer.start_quarantine(store, topic)
    if n_stored:
        stream.awaitTermination()
    else:
        with pytest.raises(StreamingQueryException, match="disk full"):
            stream.awaitTermination()
    assert store.read(scorer.QUARANTINE).count() == n_stored


def test_running_scorer_processes_newly_published_messages(
    new_store, topic, monkeypatch
):
    monkeypatch.setattr(FolderTopic, "redelivers", False)
    store = new_store(raw_transactions=[make_transaction(1, transaction_amount=999.0)])
    stream = scorer.start_scorer(store, topic, every="100 milliseconds")
    assert Publisher(store, topic).publish() == 1
    stream.processAllAvailable()
    stream.stop()
    assert store.read("predictions").first().predicted_at is not None
    assert sorted_column_values(store.read(scorer.ALERTS), "alert_text") == [
        "FRAUD DETECTED id=1 proba=0.8808"
    ]
    assert Publisher(store, topic).publish() == 0


def test_republished_transaction_gets_one_prediction(new_store, topic):
    transactions = [make_transaction(n) for n in (1, 2, 3)]
    store = new_store(
        raw_transactions=transactions, predictions=[make_prediction(5, 1)]
    )
    Publisher(store, topic).publish()
    new_predictions_df = drain_backlog(
        store, FolderTopic(store.spark, topic.path, files_per_batch=1)
    )
    assert topic.read().count() == 4
    assert sorted_column_values(new_predictions_df, "transaction_id") == [2, 3]
    assert sorted_column_values(store.read("predictions"), "id") == [5, 6, 7]


def test_subsequent_polls_detect_appends_and_overwrites(spark, new_store, topic):
    store = new_store(
        raw_transactions=[make_transaction(1), make_transaction(2)], predictions=[]
    )
    publisher = Publisher(store, topic)
    assert publisher.publish() == 2

    transactions = [make_transaction(3), make_transaction(4)]
    predictions = [make_prediction(1, 1), make_prediction(2, 4)]
    store.table("raw_transactions").append(
        make_dataframe(spark, "raw_transactions", transactions)
    )
    store.table("predictions").append(make_dataframe(spark, "predictions", predictions))
    assert publisher.publish() == 2

    store.save(
        "predictions", make_dataframe(spark, "predictions", [make_prediction(1, 3)])
    )
    assert publisher.publish() == 3
    assert sorted_column_values(decode(topic.read()), "transaction_id") == [
        1,
        1,
        2,
        2,
        2,
        3,
        4,
    ]


def test_polling_continues_after_failure_until_stop_event(
    new_store, topic, monkeypatch, caplog
):
    stop_event = Event()
    side_effects = [stop_event.set, lambda: 1 / 0]
    monkeypatch.setattr(Publisher, "publish", lambda _: side_effects.pop()())
    Publisher(new_store(), topic).poll(stop_event, seconds=0)
    assert not side_effects
    assert "Publishing failed" in caplog.text
