"""CLI tests, from argument parsing to an end-to-end run with scoring, reporting and restore."""

import json
from unittest import mock

import pytest

from tests import samples
from tests.comparison import assert_same_rows, sorted_column_values, sorted_tuples
from tillwatch.cli import build_parser, main
from tillwatch.cli.commands import COMMANDS
from tillwatch.sources.store import Store


def parse_command_line(line):
    return build_parser().parse_args(line.split())


@pytest.mark.parametrize("name", COMMANDS)
def test_help_shows_command_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_command_line(f"{name} --help")
    assert COMMANDS[name].run.__doc__[:30] in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "score s --threshold 50",
        "tune s --trials 0",
        "tune s --range depth=1:2",
        "query s nothing",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        parse_command_line(line)


@pytest.mark.parametrize(
    ("line", "job"),
    [
        ("import-tables --source exports", "loading.import_tables"),
        ("sync --connection {0}/connection.json", "synchronize"),
        ("set-up --source {0}", "chains.set_up"),
        ("validate", "preparation.quarantine_invalid"),
        ("profile --report-folder report", "profiling.write_profile"),
        ("features --relearn", "preparation.write_features"),
        ("split", "preparation.write_splits"),
        ("tune --trials 3", "training.tune"),
        ("weekly --run-id week-9", "chains.tune_train_score"),
        ("study", "run_study"),
        ("rescore --model Staging", "scoring.rescore"),
        ("answer --requests {0}/api_requests.parquet", "scoring.answer_requests"),
        ("retrain-on-drift --lookback-days 1", "chains.retrain_on_drift"),
        ("backfill-drift", "monitoring.backfill_drift"),
        ("publish --topic payments --kafka broker.invalid:9092", "Publisher.poll"),
        ("drain --topic topic", "drain_backlog"),
        ("stream-quarantine --topic topic", "scorer.start_quarantine"),
        ("stream-drift --topic topic", "monitors.start_category_drift"),
        (
            "stream-requests --requests {0}/api_requests.parquet",
            "monitors.start_request_histogram",
        ),
        ("stream-latest", "monitors.start_latest_predictions"),
    ],
)
def test_command_calls_job_with_matching_signature(spark, tmp_path, line, job):
    source_dir = samples.write_source_tables(tmp_path, {})
    (tmp_path / "connection.json").write_text(json.dumps({"url": "jdbc:made-up"}))
    command, *options = line.format(source_dir).split()
    with mock.patch(f"tillwatch.cli.commands.{job}", autospec=True) as mock_job:
        main([command, source_dir, *options])
    mock_job.assert_called_once()


def test_rejects_nonexistent_store_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["snapshot", str(tmp_path / "typo"), "--backup-folder", str(tmp_path)])
    assert "there is no store" in capsys.readouterr().err


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    store, restored_store = (
        Store(spark, str(tmp_path / name)) for name in ("store", "restored")
    )

    def run(command, options="", on=store):
        main([command, on.root.path, *options.format(tmp_path).split()])

    # Generate synthetic transactions.
    csv_lines = [
        samples.make_csv_line(
            **{name: json.dumps(row[name]) for name in row if name != "id"}
        )
        for row in samples.random_transactions(200)
    ]
    (tmp_path / "export.csv").write_text("\n".join([samples.CSV_HEADER, *csv_lines]))
    (tmp_path / "settings.json").write_text(
        json.dumps({"n_estimators": 2, "max_depth": 2})
    )

    run("migrate")
    run("load", "--source {0}")
    run("train", "--settings {0}/settings.json")
    run("compare-runs")
    assert "roc_auc_change" in capsys.readouterr().out
    run("promote", "--version 1")
    run("score", "--limit 50 --threshold 0.6")
    run("publish", "--topic {0}/topic --once")
    run("stream-scores", "--topic {0}/topic")
    run("stream-outcomes")
    run("check-drift")
    run("snapshot", "--backup-folder {0} --time 2025-03-01")
    run("restore", "--snapshot {0}/snapshot_20250301_000000", on=restored_store)
    run("compact", "--table predictions")
    run("query", "confusion_matrix --output {0}/matrix", on=restored_store)

    predictions = store.read("predictions")
    assert sorted_column_values(predictions, "transaction_id") == list(range(1, 201))
    assert sorted_tuples(predictions.groupBy("threshold").count()) == [
        (0.5, 150),
        (0.6, 50),
    ]
    assert (
        sum(sorted_column_values(store.read("outcome_counts"), "n_predictions")) == 200
    )
    assert (
        sum(
            sorted_column_values(
                spark.read.parquet(f"{tmp_path}/matrix"), "n_transactions"
            )
        )
        == 200
    )
    assert "needs_retrain" in capsys.readouterr().out
    assert_same_rows(restored_store.read("predictions"), predictions)
