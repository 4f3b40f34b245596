"""Ingest transaction CSV files and full table exports into a store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.control import run_in_parallel
from tillwatch.operators.csv_lines import (
    LINE_KEY,
    filter_accepted_lines,
    parse_lines,
    rejected_lines,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.session import materialize
from tillwatch.sources.csv_files import read_lines
from tillwatch.sources.files import Location
from tillwatch.sources.store import Store, read_table

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"


def load_folder(store: Store, source: str) -> DataFrame:
    """Load the CSV files in the `source` folder; see `load_lines`."""
    return load_lines(
        store, read_lines(store.spark, source), Location(store.spark, source).uri()
    )


def load_lines(store: Store, lines: DataFrame, source: str = "") -> DataFrame:
    """Append valid lines as transactions, quarantine invalid ones, and return the new rows.

    IDs continue from the maximum stored ID, in file and line order. A file is identified by its
    `source` folder, name and content hash, so reloading it is idempotent. A modified file, or
    one with the same name in another folder, is loaded in full.
    """
    transactions = store.table("raw_transactions")
    dedup_key = ["file_id", "line_no"]
    transactions.create()
    parsed_df = materialize(
        lookup_join(parse_lines(lines), _file_ids(lines, source), *LINE_KEY)
    )
    writes = (
        lambda: store.table(REJECTED_LINES).append_new(
            rejected_lines(parsed_df), dedup_key
        ),
        lambda: transactions.append_new(
            filter_accepted_lines(parsed_df), dedup_key, id_order=LINE_KEY
        ),
    )
    _, loaded_df = run_in_parallel(store.spark, lambda write: write(), writes)
    log.info("Loaded %d transactions", loaded_df.count())
    return loaded_df.drop("file_id")


def import_tables(store: Store, folder: str, table_names: Sequence[str]) -> None:
    """Import rows not yet in the store from the tables in `folder`, preserving their IDs."""

    def import_table(name: str) -> None:
        df = read_table(store.spark, folder, name)
        store.table(name).append_new(df, df.columns[:1])

    run_in_parallel(store.spark, import_table, table_names)


def _file_ids(lines: DataFrame, source: str) -> DataFrame:
    content_hash = F.sum(F.xxhash64("line_no", "line_text").cast("decimal(38)"))
    file_id = F.md5(F.concat_ws("/", F.lit(source), "file_name", content_hash)).alias(
        "file_id"
    )
    return lines.groupBy("file_name").agg(file_id)
