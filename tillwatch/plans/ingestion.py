"""Queries for raw feed ingestion, input validation and table maintenance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.backup import open_snapshot, take_snapshot
from tillwatch.jobs.loading import REJECTED_LINES, import_tables, load_lines
from tillwatch.jobs.migrations import REVISIONS, current_revision, migrate
from tillwatch.jobs.preparation import quarantine_invalid
from tillwatch.operators.csv_lines import parse_lines, rejected_lines
from tillwatch.operators.messages import (
    decode,
    deduplicate_messages,
    filter_well_formed,
)
from tillwatch.operators.profile import count_values, describe_schema
from tillwatch.operators.reshape import create_local_df, repartition_if_small
from tillwatch.operators.validation import parse_requests
from tillwatch.schema import CORE_TABLES
from tillwatch.session import new_scratch_path
from tillwatch.sources.store import Store, read_table

ROLL_BACK_TARGETS = ("002", "001", "001", "002", "base", "002")


def load_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the new transactions with their assigned ids and source."""
    store = Store.working_copy(spark, data_dir, "raw_transactions")
    return load_lines(store, read_table(spark, data_dir, "csv_lines"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines for repair and return them with their rejection reasons."""
    rejected_df = rejected_lines(parse_lines(read_table(spark, data_dir, "csv_lines")))
    return Store.working_copy(spark, data_dir).save(REJECTED_LINES, rejected_df)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the topic archive's well-formed messages for replay and analysis."""
    raw_messages = repartition_if_small(read_table(spark, data_dir, "topic_messages"))
    return deduplicate_messages(filter_well_formed(decode(raw_messages)))


def validate_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field-level validation error in the scoring requests."""
    requests = parse_requests(
        repartition_if_small(read_table(spark, data_dir, "api_requests"))
    )
    return requests.select("request_id", F.inline("errors"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored transaction against the scoring request rules and list violations."""
    return quarantine_invalid(Store.working_copy(spark, data_dir, "raw_transactions"))


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and restore the core tables, then return row, null and value counts per column."""
    source = Store.working_copy(spark, data_dir, *CORE_TABLES)
    restored = open_snapshot(
        spark, take_snapshot(source, new_scratch_path(spark, "backups"))
    )
    return _union_table_reports(
        {name: count_values(restored.read(name)) for name in CORE_TABLES}
    )


def migrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each migration to a new store, import the data, migrate again and list the columns."""
    store = Store.working_copy(spark, data_dir)
    for revision in REVISIONS:
        migrate(store, revision)
    import_tables(store, data_dir, CORE_TABLES)
    migrate(store)
    tables = {name: store.table(name) for name in CORE_TABLES}
    return _union_table_reports(
        {name: describe_schema(t.read(), t.declared) for name, t in tables.items()}
    )


def roll_back_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a store, run downgrades and upgrades, and report row counts after each step."""
    store = Store.working_copy(spark, data_dir)
    steps = []
    migrate(store, ROLL_BACK_TARGETS[0])
    import_tables(store, data_dir, CORE_TABLES)
    for step_no, target in enumerate(ROLL_BACK_TARGETS, 1):
        migrate(store, target)
        for name in CORE_TABLES:
            n_rows = store.read(name).count() if store.table(name).exists() else None
            steps.append(
                (step_no, name, current_revision(store), n_rows is not None, n_rows)
            )
    schema = "step_no int, table_name string, revision string, table_exists boolean, n_rows bigint"
    return create_local_df(spark, steps, schema)


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
