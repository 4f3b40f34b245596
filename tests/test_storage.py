"""Tests for tables, migrations, snapshots and CSV ingestion. All CSV files are synthetic."""

import gzip
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows, sorted_column_values, sorted_tuples
from tests.samples import (
    CSV_HEADER,
    make_csv_line,
    make_dataframe,
    make_prediction,
    make_transaction,
)
from tillwatch.jobs import backup, loading, migrations
from tillwatch.operators.reshape import create_local_df
from tillwatch.schema import CATEGORY_DRIFT, CORE_TABLES
from tillwatch.session import new_scratch_path, get_shared_folder
from tillwatch.sources.csv_files import read_lines
from tillwatch.sources.files import Location
from tillwatch.sources.store import Store, read_table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "note.json"
    file.write_json({"n": 1})
    with pytest.raises(FileExistsError):
        file.write_json({"n": 2})
    assert file.read_json() == {"n": 1}


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.append(spark.range(3))
    failing_df = spark.range(100).select(
        F.expr("if(id = 99, raise_error('stop'), id) AS id")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert sorted_column_values(table.read(), "id") == [0, 1, 2]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = make_dataframe(
        spark, "predictions", [make_prediction(0, n) for n in range(40)]
    ).drop("id")
    store.table("predictions").append(df.mapInArrow(fail_first_attempt, df.schema))
    assert sorted_column_values(store.read("predictions"), "transaction_id") == list(
        range(40)
    )
    assert sorted_column_values(store.read("predictions"), "id") == list(range(1, 41))


def test_append_once_is_idempotent_per_run(spark, store):
    table = store.table("numbers")
    stored_dfs = [
        table.append_once(spark.range(n, n + 1), run_id)
        for n, run_id in enumerate("aab")
    ]
    assert [sorted_column_values(df, "id") for df in stored_dfs] == [[0], [0], [2]]
    assert sorted_column_values(table.read(), "id") == [0, 2]


def test_rejects_conflicting_append_from_stale_writer(spark, store):
    table = store.table("numbers")
    base_batch = table.newest()
    table.append(spark.range(1), after=base_batch)
    with pytest.raises(FileExistsError):
        table.append(spark.range(5), after=base_batch)
    assert table.read().count() == 1


def test_table_is_plain_parquet_and_append_reads_only_latest_batch(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillwatch.sources.table.BATCHES_PER_BLOCK", 2)
    table = store.table("predictions")
    df = make_dataframe(spark, "predictions", [make_prediction(0, 1)])
    for explicit_id in (50, 7):
        table.append(df.withColumn("id", F.lit(explicit_id)))
    base_batch = table.newest()
    table.append(df.drop("id"))
    assert sorted_column_values(spark.read.parquet(table.location.path), "id") == [
        7,
        50,
        51,
    ]

    # Corrupt the two older batches to verify that they are not read again.
    for folder in sorted(Path(table.location.path).glob("block=*/batch=*"))[:2]:
        for file in folder.glob("*.parquet"):
            file.write_bytes(b"not parquet")
    table.append(df.drop("id"))
    assert sorted_column_values(table.appended_since(base_batch), "id") == [51, 52]


@pytest.mark.parametrize("n_renames", [1, 2, 3])
def test_replace_interrupted_between_renames_leaves_table_consistent(
    spark, store, monkeypatch, n_renames
):
    table = store.table("numbers")
    remaining_calls = [Location.rename_to] * n_renames
    table.replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Location, "rename_to", lambda *paths: remaining_calls.pop()(*paths)
        )
        table.replace(spark.range(5, 7))
    expected_ids = [0] if n_renames == 1 else [5, 6]
    assert sorted_column_values(table.read(), "id") == expected_ids
    table.append(spark.range(9, 10))
    assert sorted_column_values(table.read(), "id") == [*expected_ids, 9]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def make_drift_df(n_current, *years):
        rows = [
            (date(year, 1, day), "x", n_current, 0.0, False)
            for year in years
            for day in (n_current, 9)
        ]
        return create_local_df(spark, rows, CATEGORY_DRIFT.toDDL())

    table = store.partitioned("category_drift")
    table.upsert(make_drift_df(1, 2024, 2025))
    files_before = sorted(Path(table.location.path).glob("part=2024/*"))
    table.upsert(make_drift_df(2, 2025))
    assert (
        files_before
        and sorted(Path(table.location.path).glob("part=2024/*")) == files_before
    )
    for df in (table.read(), spark.read.parquet(table.location.path)):
        assert [n for _, n in sorted_tuples(df, "sent_day", "n_current")] == [
            1,
            1,
            1,
            2,
            2,
        ]


def test_working_copy_does_not_modify_source(spark, tmp_path):
    folder = samples.write_source_tables(
        tmp_path, {"predictions": [make_prediction(8, 1)]}
    )
    files_before = sorted(tmp_path.rglob("*"))
    copy = Store.working_copy(spark, folder, "predictions")
    copy.table("predictions").append(
        make_dataframe(spark, "predictions", [make_prediction(0, 2)]).drop("id")
    )
    assert sorted_tuples(copy.read("predictions"), "id", "transaction_id") == [
        (8, 1),
        (9, 2),
    ]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_revisions_are_applied_once_and_in_order(store):
    assert migrations.current_revision(store) == "base"
    assert migrations.migrate(store, "001") == ["001"]
    assert [store.table(name).exists() for name in CORE_TABLES] == [True, True, False]
    assert migrations.migrate(store) == ["002"]
    assert migrations.migrate(store) == []
    with pytest.raises(ValueError, match="one of base, 001, 002"):
        migrations.migrate(store, "003")
    assert migrations.current_revision(store) == "002"


def test_interrupted_downgrade_resumes_and_dropped_rows_are_not_restored(
    spark, store, monkeypatch
):
    migrations.migrate(store)
    store.table("predictions").append(
        make_dataframe(spark, "predictions", [make_prediction(1, 1)])
    )
    remaining_calls = [Location.retire] * 2
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Location, "retire", lambda folder: remaining_calls.pop()(folder))
        migrations.migrate(store, "base")
    assert (migrations.current_revision(store), store.read("predictions").count()) == (
        "001",
        1,
    )
    assert migrations.migrate(store, "base") == ["base"]
    assert not any(store.table(name).exists() for name in CORE_TABLES)
    assert migrations.migrate(store) == ["001", "002"]
    assert store.read("predictions").isEmpty()


def test_declared_tables_enforce_schema_and_default_omitted_timestamp(spark, store):
    migrations.migrate(store)
    table = store.table("predictions")
    df = make_dataframe(spark, "predictions", [make_prediction(1, 1)])
    with pytest.raises(Exception, match="Required column threshold"):
        table.append(
            make_dataframe(
                spark, "predictions", [make_prediction(1, 1, threshold=None)]
            )
        )
    with pytest.raises(ValueError, match="no column comment"):
        table.append(df.withColumn("comment", F.lit("")))

    table.append(df.drop("predicted_at"))
    table.append(
        make_dataframe(spark, "predictions", [make_prediction(2, 1, predicted_at=None)])
    )
    (_, default_timestamp), (_, explicit_null) = sorted_tuples(
        table.read(), "id", "predicted_at"
    )
    assert abs(default_timestamp.astimezone() - datetime.now(UTC)) < timedelta(
        minutes=5
    )
    assert explicit_null is None


def test_snapshot_restores_exactly_after_later_snapshots(
    spark, folders, store, tmp_path
):
    source = Store.working_copy(spark, folders["odd"], *CORE_TABLES)
    first_snapshot = backup.take_snapshot(source, str(tmp_path), samples.at(0.5))
    assert Path(first_snapshot).name == "snapshot_20250301_120000"
    source.save("predictions", source.read("predictions").limit(1))
    backup.take_snapshot(source, str(tmp_path), samples.at(1.5))
    with pytest.raises(FileExistsError):
        backup.take_snapshot(source, str(tmp_path), samples.at(0.5))

    backup.restore_snapshot(store, first_snapshot)
    for name in CORE_TABLES:
        assert_same_rows(store.read(name), read_table(spark, folders["odd"], name))

    source.read("predictions").write.mode("append").parquet(
        f"{first_snapshot}/predictions.parquet"
    )
    with pytest.raises(RuntimeError, match="The copy of predictions"):
        backup.restore_snapshot(store, first_snapshot)


def test_interrupted_backup_leaves_no_valid_snapshot(
    spark, new_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(backup, "fingerprint", lambda df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        backup.take_snapshot(
            new_store(raw_transactions=[make_transaction(1)]), str(tmp_path)
        )
    (staging_dir,) = tmp_path.iterdir()
    assert not staging_dir.name.startswith("snapshot")
    with pytest.raises(FileNotFoundError, match="not a complete snapshot"):
        backup.open_snapshot(spark, str(staging_dir))


def test_line_numbers_are_preserved_across_file_splits(spark, setting, tmp_path):
    lines = [f"line {n}" if n % 50 else "" for n in range(1, 500)]
    (tmp_path / "a b+ü%20.csv").write_text("\r\n".join(lines))
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "notes.txt").write_text("not an export")
    setting("spark.sql.files.maxPartitionBytes", 700)
    assert sorted_tuples(read_lines(spark, str(tmp_path))) == [
        *(("a b+ü%20.csv", *numbered_line) for numbered_line in enumerate(lines, 1)),
        ("day=1/packed.csv.gz", 1, "one"),
        ("day=1/packed.csv.gz", 2, "two"),
    ]


def test_reloading_folder_appends_only_new_lines(store, tmp_path):
    def write_csv(name, *lines):
        (tmp_path / name).write_text("\n".join([CSV_HEADER, *lines]))

    write_csv(
        "b.csv", make_csv_line(), make_csv_line(num_items="many"), make_csv_line()
    )
    loaded_df = loading.load_folder(store, str(tmp_path))
    assert sorted_tuples(loaded_df, "id", "file_name", "line_no") == [
        (1, "b.csv", 2),
        (2, "b.csv", 4),
    ]

    write_csv("a.csv", make_csv_line())
    assert sorted_tuples(
        loading.load_folder(store, str(tmp_path)), "id", "file_name"
    ) == [(3, "a.csv")]
    assert sorted_column_values(store.read("raw_transactions"), "id") == [1, 2, 3]
    assert sorted_tuples(store.read(loading.REJECTED_LINES), "line_no", "reason") == [
        (3, "junk_value")
    ]


def test_files_are_deduplicated_by_folder_and_content_not_name(store, tmp_path):
    def write_and_load(day, *amounts):
        (tmp_path / day).mkdir(exist_ok=True)
        lines = [make_csv_line(transaction_amount=amount) for amount in amounts]
        (tmp_path / day / "export.csv").write_text("\n".join([CSV_HEADER, *lines]))
        return sorted_column_values(
            loading.load_folder(store, str(tmp_path / day)), "transaction_amount"
        )

    assert write_and_load("monday", 1, 2) == write_and_load("tuesday", 1, 2) == [1, 2]
    assert write_and_load("tuesday", 101, 102, 103) == [101, 102, 103]
    assert write_and_load("tuesday", 101, 102, 103) == []
    assert sorted_column_values(store.read("raw_transactions"), "id") == list(
        range(1, 8)
    )
