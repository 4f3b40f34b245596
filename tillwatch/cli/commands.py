"""CLI command handlers. Each passes its parsed arguments to a job."""

import signal
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.cli import options
from tillwatch.cli.options import (
    Options,
    drift_check_from_args,
    search_from_args,
    topic_from_args,
    option,
)
from tillwatch.jobs import (
    backup,
    chains,
    loading,
    migrations,
    monitoring,
    preparation,
    profiling,
    run_log,
    scoring,
    training,
)
from tillwatch.jobs.study import run_study
from tillwatch.jobs.sync import synchronize
from tillwatch.models.boosting import Settings
from tillwatch.models.registry import LIVE, STAGES, Registry
from tillwatch.models.search import STUDY_SPACE, TUNING_SPACE
from tillwatch.plans.catalog import QUERIES
from tillwatch.schema import API_REQUESTS, CORE_TABLES, MODEL_TABLES, PREDICTIONS
from tillwatch.sources.csv_files import read_lines
from tillwatch.sources.database import Database
from tillwatch.sources.files import Location
from tillwatch.sources.store import Store, read_transactions, table_path
from tillwatch.sources.topic import stream_folder
from tillwatch.streaming import monitors, scorer
from tillwatch.streaming.publisher import POLL_SECONDS, Publisher, drain_backlog

CommandHandler = Callable[[Store, Namespace], DataFrame | None]


class Command(NamedTuple):
    """A command's handler, its options, and whether it may create a new store."""

    run: CommandHandler
    options: tuple[Options, ...]
    may_create_store: bool


COMMANDS: dict[str, Command] = {}

_IMPORTABLE_TABLES = (*CORE_TABLES, *MODEL_TABLES)
_REQUESTS_OPTION = option(
    "--requests", "the Parquet files of scoring requests", required=True
)
_SCORERS = {
    "per-message": scorer.start_scorer,
    "per-transaction": scorer.start_backlog_scorer,
    "earliest-message": scorer.start_first_scorer,
    "alerts-only": scorer.start_alerts,
}


def _command(
    *option_groups: Options, may_create_store: bool = False
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(
            handler, option_groups, may_create_store
        )
        return handler

    return register


@_command(
    option("--revision", "by default the newest", choices=migrations.REVISIONS),
    may_create_store=True,
)
def migrate(store: Store, args: Namespace) -> None:
    """Migrate the store to a schema revision; downgrading drops tables added by later revisions."""
    migrations.migrate(store, args.revision or migrations.NEWEST_REVISION)


@_command(
    option("--source", "a folder of <table>.parquet exports", required=True),
    option(
        "--tables",
        "by default all",
        nargs="+",
        choices=_IMPORTABLE_TABLES,
        default=_IMPORTABLE_TABLES,
    ),
    may_create_store=True,
)
def import_tables(store: Store, args: Namespace) -> None:
    """Copy exported tables into the store."""
    loading.import_tables(store, args.source, args.tables)


@_command(
    option("--source", "a folder of CSV files", required=True), may_create_store=True
)
def load(store: Store, args: Namespace) -> DataFrame:
    """Load transactions from CSV exports and quarantine invalid lines."""
    return loading.load_folder(store, args.source)


@_command(
    option("--source", "a folder of CSV files", required=True), may_create_store=True
)
def set_up(store: Store, args: Namespace) -> None:
    """Create the tables, load CSV exports, train the first model and score every transaction."""
    source = Location(store.spark, args.source)
    chains.set_up(store, read_lines(store.spark, source.path), source.uri())


@_command(
    option(
        "--connection", "a JSON file with url, options and table_names", required=True
    ),
    option("--audit", "compare all rows, to find corrected ones", action="store_true"),
    may_create_store=True,
)
def sync(store: Store, args: Namespace) -> DataFrame:
    """Pull new rows from the operational database and push new predictions and reports."""
    connection_config = Location(store.spark, args.connection).read_json()
    return synchronize(store, Database(store.spark, **connection_config), args.audit)


@_command(
    option("--backup-folder", "where the snapshots are kept", required=True),
    option(
        "--time",
        "what to name the snapshot after; by default now",
        type=options.instant,
    ),
)
def snapshot(store: Store, args: Namespace) -> None:
    """Write and verify a timestamped snapshot of the core tables."""
    backup.take_snapshot(store, args.backup_folder, args.time)


@_command(
    option("--snapshot", "the snapshot's folder", required=True), may_create_store=True
)
def restore(store: Store, args: Namespace) -> None:
    """Restore the core tables from a snapshot."""
    backup.restore_snapshot(store, args.snapshot)


@_command(option("--table", "a table that no job is appending to", required=True))
def compact(store: Store, args: Namespace) -> None:
    """Compact a table's small files to speed up reads."""
    store.table(args.table).compact()


@_command()
def validate(store: Store, _: Namespace) -> DataFrame:
    """Split the transactions into valid and quarantine tables."""
    return preparation.quarantine_invalid(store).groupBy("is_valid").count()


@_command(
    option("--report-folder", "where to write the report's tables", required=True)
)
def profile(store: Store, args: Namespace) -> DataFrame:
    """Write a data profiling report for the transactions."""
    transactions = read_transactions(store.spark, store.root.path)
    return profiling.write_profile(transactions, args.report_folder)


@_command(option("--relearn", "ignore the saved fill values", action="store_true"))
def features(store: Store, args: Namespace) -> None:
    """Write the model-ready feature table."""
    preparation.write_features(store, args.relearn)


@_command()
def split(store: Store, _: Namespace) -> DataFrame:
    """Write the 70/15/15 train, validation and test splits."""
    return preparation.write_splits(store)


@_command(options.search)
def tune(store: Store, args: Namespace) -> DataFrame:
    """Tune the boosting hyperparameters and save the best set for training."""
    trials = training.tune(store, *search_from_args(args, TUNING_SPACE))
    return trials.orderBy("mean_roc_auc", ascending=False)


@_command(
    option("--settings", "a JSON file; by default the last tuning's"), options.run_id
)
def train(store: Store, args: Namespace) -> None:
    """Train, evaluate and register a new model version."""
    settings = None
    if args.settings:
        settings = Settings.from_json(Location(store.spark, args.settings).read_json())
    training.train(store, settings, args.run_id)


@_command()
def compare_runs(store: Store, _: Namespace) -> DataFrame:
    """Compare hyperparameters and holdout metrics of all logged training runs, newest first."""
    return run_log.compare_runs(store).orderBy("version_no", ascending=False)


@_command(options.search, options.run_id)
def weekly(store: Store, args: Namespace) -> DataFrame:
    """Tune, train, and score the backlog with the new model version."""
    return chains.tune_train_score(
        store, *search_from_args(args, TUNING_SPACE), args.run_id
    )


@_command(options.search)
def study(store: Store, args: Namespace) -> None:
    """Run the exploratory three-way experiment without registering a model."""
    run_study(store, *search_from_args(args, STUDY_SPACE))


@_command(
    option("--version", "the version number", type=int, required=True),
    option("--stage", "by default it goes live", choices=STAGES, default=LIVE),
)
def promote(store: Store, args: Namespace) -> None:
    """Transition a model version to a registry stage."""
    Registry(store).promote(args.version, args.stage)


@_command(options.model, option("--limit", "score only this many", type=options.count))
def score(store: Store, args: Namespace) -> DataFrame:
    """Score the transactions that have no prediction yet."""
    return scoring.score_backlog(store, args.model, args.threshold, args.limit)


@_command(options.model)
def rescore(store: Store, args: Namespace) -> DataFrame:
    """Rescore all transactions and merge the results into the current scores table."""
    merged = scoring.rescore(store, args.model, args.threshold)
    return merged.groupBy("action", "decision_changed").count()


@_command(_REQUESTS_OPTION, options.model)
def answer(store: Store, args: Namespace) -> DataFrame:
    """Validate and score a batch of requests."""
    requests = store.spark.read.schema(API_REQUESTS).parquet(args.requests)
    return scoring.answer_requests(store, requests, args.model, args.threshold)


@_command(options.drift, options.run_id)
def check_drift(store: Store, args: Namespace) -> DataFrame:
    """Check recent traffic for drift against all transactions and save the report."""
    return monitoring.check_drift(store, drift_check_from_args(args), args.run_id)


@_command(options.drift, options.run_id)
def retrain_on_drift(store: Store, args: Namespace) -> None:
    """Run a drift check and train a new model version only if drift is detected."""
    chains.retrain_on_drift(store, drift_check_from_args(args), args.run_id)


@_command()
def backfill_drift(store: Store, _: Namespace) -> None:
    """Backfill daily drift scores for each feature."""
    monitoring.backfill_drift(store)


@_command(
    options.topic,
    option(
        "--poll-seconds", "the pause between polls", type=float, default=POLL_SECONDS
    ),
    option("--once", "stop after one poll", action="store_true"),
)
def publish(store: Store, args: Namespace) -> None:
    """Poll for unscored transactions and publish them to the topic."""
    publisher = Publisher(store, topic_from_args(store, args))
    if args.once:
        publisher.publish()
    else:
        with _shutdown_event() as stop_event:
            publisher.poll(stop_event, args.poll_seconds)


@_command(options.topic, options.model)
def drain(store: Store, args: Namespace) -> DataFrame:
    """Publish and score transactions through the topic until the backlog is empty."""
    return drain_backlog(
        store, topic_from_args(store, args), args.model, args.threshold
    )


@_command(
    options.topic,
    options.model,
    options.trigger,
    option("--mode", "what gets a score", choices=_SCORERS, default="per-message"),
)
def stream_scores(store: Store, args: Namespace) -> None:
    """Score the topic's messages in a streaming query."""
    start_scorer = _SCORERS[args.mode]
    _await_stream(
        start_scorer(
            store, topic_from_args(store, args), args.model, args.threshold, args.every
        )
    )


@_command(options.topic, options.trigger, may_create_store=True)
def stream_quarantine(store: Store, args: Namespace) -> None:
    """Quarantine invalid messages from the topic."""
    _await_stream(
        scorer.start_quarantine(store, topic_from_args(store, args), args.every)
    )


@_command(options.topic, options.trigger)
def stream_drift(store: Store, args: Namespace) -> None:
    """Track daily drift in the topic's categorical features."""
    _await_stream(
        monitors.start_category_drift(store, topic_from_args(store, args), args.every)
    )


@_command(_REQUESTS_OPTION, options.model, options.trigger)
def stream_requests(store: Store, args: Namespace) -> None:
    """Maintain a running histogram of scores for incoming requests."""
    requests = stream_folder(store.spark, args.requests, API_REQUESTS)
    _await_stream(
        monitors.start_request_histogram(
            store, requests, args.model, args.threshold, args.every
        )
    )


@_command(options.trigger)
def stream_outcomes(store: Store, args: Namespace) -> None:
    """Maintain running prediction counts by decision."""
    _await_stream(
        monitors.start_outcome_counters(store, _prediction_stream(store), args.every)
    )


@_command(options.trigger)
def stream_latest(store: Store, args: Namespace) -> None:
    """Maintain a table of the latest prediction per transaction."""
    _await_stream(
        monitors.start_latest_predictions(store, _prediction_stream(store), args.every)
    )


@_command(
    options.query, option("--output", "a new folder for the whole result as Parquet")
)
def query(store: Store, args: Namespace) -> DataFrame | None:
    """Run a predefined read-only query on a store, snapshot or export folder."""
    result = QUERIES[args.query](store.spark, store.root.path)
    return result.write.parquet(args.output) if args.output else result


def _prediction_stream(store: Store) -> DataFrame:
    path = table_path(store.spark, store.root.path, "predictions")
    return stream_folder(store.spark, path, PREDICTIONS)


def _await_stream(stream: StreamingQuery) -> None:
    with _shutdown_event() as stop_event:
        while not stream.awaitTermination(1):
            if stop_event.is_set():
                stream.stop()


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
