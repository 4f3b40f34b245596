"""Create and restore timestamped snapshots of the core tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.control import run_in_parallel
from tillwatch.schema import CORE_TABLES
from tillwatch.sources.files import Location
from tillwatch.sources.store import Store, read_table

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"


def take_snapshot(
    store: Store, backup_folder: str, taken_at: datetime | None = None
) -> str:
    """Write the core tables to a new timestamped folder and return its path.

    Tables are written to a staging folder, which is renamed only after each has been read back
    and verified against its source, so an interrupted run never publishes a partial snapshot.
    """
    taken_at = (taken_at or datetime.now(UTC)).astimezone(UTC)
    snapshot = (
        Location(store.spark, backup_folder) / f"snapshot_{taken_at:%Y%m%d_%H%M%S}"
    )
    if snapshot.exists():
        raise FileExistsError(snapshot.path)
    staging_dir = snapshot.draft()

    def copy_table(name: str) -> str:
        source_df = store.table(name).read(with_origin=True)
        source_df.write.parquet((staging_dir / f"{name}.parquet").path)
        expected = fingerprint(source_df)
        _verify_fingerprint(
            name,
            read_table(store.spark, staging_dir.path, name, with_origin=True),
            expected,
        )
        return expected

    fingerprints = run_in_parallel(store.spark, copy_table, CORE_TABLES)
    (staging_dir / _MANIFEST).write_json(
        dict(zip(CORE_TABLES, fingerprints, strict=True))
    )
    staging_dir.rename_to(snapshot)
    log.info("Wrote and verified %s", snapshot)
    return snapshot.path


def open_snapshot(spark: SparkSession, snapshot: str) -> Store:
    """Return a store that reads the snapshot in place without modifying it."""
    return Store.working_copy(spark, snapshot, *_manifest(spark, snapshot))


def restore_snapshot(store: Store, snapshot: str) -> None:
    """Verify every table in a snapshot, then restore the store's core tables from it.

    Streams that read the predictions table recount from the beginning on their next run.
    """
    manifest = _manifest(store.spark, snapshot)
    tables = {
        name: read_table(store.spark, snapshot, name, with_origin=True)
        for name in manifest
    }
    run_in_parallel(
        store.spark,
        lambda name: _verify_fingerprint(name, tables[name], manifest[name]),
        manifest,
    )
    store.save_all(**tables)


def fingerprint(df: DataFrame) -> str:
    """Compute the row count and an order-independent checksum in one scan, shuffling no rows."""
    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    n_rows, checksum = df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    return f"{n_rows} rows, checksum {checksum or 0}"


def _verify_fingerprint(name: str, df: DataFrame, expected: str) -> None:
    if (actual := fingerprint(df)) != expected:
        raise RuntimeError(f"The copy of {name} has {actual} instead of {expected}")


def _manifest(spark: SparkSession, snapshot: str) -> dict[str, str]:
    manifest_file = Location(spark, snapshot) / _MANIFEST
    if not manifest_file.exists():
        raise FileNotFoundError(f"{snapshot} is not a complete snapshot")
    return manifest_file.read_json()
