"""Tests for audit queries on a small synthetic dataset with hand-computed expected results."""

from datetime import date

import pytest

from tests import samples
from tests.comparison import sorted_tuples
from tests.samples import at, make_message, payload, make_prediction, make_transaction
from tillwatch.plans.catalog import QUERIES

# sigmoid(2) and sigmoid(1): the live and staging model probabilities for a flagged amount.
LIVE = 0.8807970779778823
STAGING = 0.7310585786300049


def make_drift_report(report_id, day, data_drift, prediction_drift):
    flags = {
        "data_drift_detected": data_drift,
        "prediction_drift_detected": prediction_drift,
    }
    return {"id": report_id, "check_date": None if day is None else at(day), **flags}


TABLES = {
    "raw_transactions": [
        make_transaction(1, 1, transaction_amount=250.0, device_type=1),
        make_transaction(2, 0, transaction_amount=120.0, device_type=1),
        make_transaction(3, 1, transaction_amount=110.0, device_type=1),
        make_transaction(4, 0, transaction_amount=20.0, device_type=None),
        make_transaction(5, 0, transaction_amount=30.0, device_type=None),
    ],
    "predictions": [
        make_prediction(10, 1, 0.2, predicted_at=at(0)),
        make_prediction(11, 1, 0.9, predicted_at=at(1), model_version="v2"),
        make_prediction(12, 1, 0.1, predicted_at=None),
        make_prediction(13, 2, 0.6, predicted_at=at(1)),
        make_prediction(14, 3, 0.3, predicted_at=at(1)),
        make_prediction(15, 99, 0.8, predicted_at=at(2)),
    ],
    "topic_messages": [
        *[make_message(0, payload(4, transaction_amount=120.0), day=1)] * 2,
        make_message(1, payload(4, transaction_amount=120.0), day=2),
        make_message(2, payload(5)[:-1], day=3),
    ],
    "drift_reports": [
        make_drift_report(1, 0.5, False, None),
        make_drift_report(2, 0.25, True, True),
        make_drift_report(3, 2, False, False),
        make_drift_report(4, 2, False, True),
        make_drift_report(5, None, True, True),
    ],
    **samples.simple_registry(),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = samples.write_source_tables(tmp_path_factory.mktemp("worked"), TABLES)
    return lambda name: QUERIES[name](spark, folder)


def test_reconciliation(run):
    assert sorted_tuples(run("scoring_reconciliation")) == [
        (1, True, 0, 3, "scored"),
        (2, True, 0, 1, "scored"),
        (3, True, 0, 1, "scored"),
        (4, True, 2, 0, "lost"),
        (5, True, 0, 0, "waiting"),
        (99, False, 0, 1, "unknown"),
    ]


def test_threshold_curve(run):
    assert sorted_tuples(run("threshold_curve")) == [
        (0.3, 2, 1, 2 / 3, 1.0, 1.0),
        (0.6, 1, 1, 0.5, 0.5, 1.0),
        (0.9, 1, 0, 1.0, 0.5, 0.0),
    ]


def test_retrain_gate_uses_latest_report_per_day(run):
    assert sorted_tuples(run("retrain_gate")) == [
        (date(2025, 3, 1), 2, 1, False),
        (date(2025, 3, 2), 0, None, False),
        (date(2025, 3, 3), 2, 4, True),
    ]


def test_repeated_predictions(run):
    (row,) = run("repeated_prediction_audit").collect()
    assert (*row[:3], *row[5:]) == (1, 3, 2, 0.1, 0.9, True, 11)
    assert (row.first_at.astimezone(), row.last_at.astimezone()) == (at(0), at(1))


def test_rate_gap_at_threshold_is_not_prediction_drift(run):
    assert sorted_tuples(run("prediction_drift_by_day")) == [
        (date(2025, 3, 1), 1, 0.4, 0.0, 0.4, True),
        (date(2025, 3, 2), 4, 0.4, 0.5, pytest.approx(0.1), False),
        (date(2025, 3, 3), 4, 0.4, 0.5, pytest.approx(0.1), False),
    ]


def test_compare_staging_with_live(run):
    assert sorted_tuples(run("compare_staging_with_live")) == [
        pytest.approx((False, False, 2, 0, 1 - LIVE, 1 - STAGING, LIVE - STAGING)),
        pytest.approx((False, True, 2, 1, 1 - LIVE, STAGING, STAGING + LIVE - 1)),
        (True, False, 0, 0, None, None, None),
        pytest.approx((True, True, 1, 1, LIVE, STAGING, LIVE - STAGING)),
    ]


def test_message_at_switch_time_uses_new_model(run):
    assert sorted_tuples(run("stream_model_switch")) == [
        (0, 0, 4, 0.1192, False, 0.5, "1"),
        (0, 1, 4, 0.7311, True, 0.5, "2"),
    ]


def test_fraud_by_device(run):
    assert sorted_tuples(run("fraud_by_segment").filter("feature = 'device_type'")) == [
        ("device_type", 1.0, 3, 2, 2 / 3, 3, 1, 1, 1),
        ("device_type", None, 2, 0, 0.0, 0, 0, 0, 0),
    ]
