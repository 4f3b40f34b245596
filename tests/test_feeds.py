"""Test JSON and CSV parsing. All payloads and corrupted texts are synthetic."""

import json
import math
import random

from pyspark.sql import functions as F

from tests import samples
from tests.comparison import sorted_tuples
from tests.samples import (
    PAYMENT,
    make_dataframe,
    make_message,
    payload,
    make_transaction,
)
from tillwatch.functions.feeds import csv_fields, feed_number
from tillwatch.operators.messages import decode, encode
from tillwatch.operators.reshape import create_local_df
from tillwatch.operators.validation import parse_requests
from tillwatch.plans.streams import publish_unscored
from tillwatch.schema import FEATURES, TRANSACTIONS
from tillwatch.sources.topic import from_kafka_records, to_kafka_records


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def decode_texts(spark, texts):
    messages_df = make_dataframe(
        spark,
        "topic_messages",
        [make_message(*offset_and_text) for offset_and_text in enumerate(texts)],
    )
    return decode(messages_df).orderBy("topic_offset").collect()


def test_feed_number_parses_only_finite_decimals_and_booleans(spark):
    valid = {
        "3": 3.0,
        "-.5": -0.5,
        "+4.": 4.0,
        "1.25E2": 125.0,
        "True": 1.0,
        "FALSE": 0.0,
    }
    invalid = dict.fromkeys(
        ["", "NaN", "1e999", "0x1p3", "5d", "1_000", "1,5", "٣", "1\n", "."]
    )
    assert apply_to_texts(spark, feed_number, valid | invalid) == valid | invalid


def test_csv_fields_follow_quoting_rules(spark):
    fields_by_line = {
        "a, b ,": ["a", "b", ""],
        '"a,b"," say ""hi"" ",""': ["a,b", 'say "hi"', ""],
        'a"b,c': None,
        '"a,b': None,
        '"a"b,c': None,
    }
    assert apply_to_texts(spark, csv_fields, fields_by_line) == fields_by_line


def test_message_is_rejected_with_first_applicable_reason(spark):
    reason_by_payload = {
        payload(2**63 - 1, num_items=math.nan): None,
        payload(1)[:-1]: "not_an_object",
        payload(1) + "{}": "not_an_object",
        payload(1.0, num_items="many"): "bad_id",
        json.dumps({"id": 1, "num_items": "many"}): "absent_feature",
        payload(1, num_items=[3]): "junk_value",
    }
    rows = decode_texts(spark, reason_by_payload)
    assert [row.reason for row in rows] == list(reason_by_payload.values())
    assert (rows[0].transaction_id, rows[0].num_items) == (2**63 - 1, None)


def test_object_detection_matches_json_loads_on_corrupted_messages(spark):
    rng = random.Random(3)

    def corrupt(text):
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", "NaN", "Infinity", "null", *'{}[],:"\\ \n-+.e0N'])
        return text[:position] + insertion + text[position + rng.randrange(3) :]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    originals = payload(1, customer_age=math.nan), payload(
        1, note=["a, NaN", {"b": -math.inf}]
    )
    texts = [corrupt(rng.choice(originals)) for _ in range(3_000)]
    rows = decode_texts(spark, texts)
    assert [row.reason != "not_an_object" for row in rows] == list(
        map(is_json_object, texts)
    )

    # A leading space bypasses the fast path for the standard payload layout.
    slow_path_rows = decode_texts(spark, [f" {text}" for text in texts])
    assert [row[:-1] for row in slow_path_rows] == [row[:-1] for row in rows]


def test_requests_are_validated_against_inclusive_ranges(spark):
    without_amount = {
        name: PAYMENT[name] for name in PAYMENT if name != "transaction_amount"
    }
    bodies = [
        PAYMENT,
        PAYMENT | {"hour_of_day": 23, "customer_age": "120", "velocity_score": -1},
        PAYMENT | {"transaction_amount": -10},
        PAYMENT | {"hour_of_day": 25, "customer_age": 200},
        without_amount,
        PAYMENT | {"store_type": None},
        [PAYMENT],
    ]
    requests = [
        samples.make_request(n, json.dumps(body)) for n, body in enumerate(bodies)
    ]
    parsed_df = parse_requests(make_dataframe(spark, "api_requests", requests))
    assert sorted_tuples(parsed_df.select("request_id", F.inline("errors"))) == [
        (2, "transaction_amount", "too_small", -10.0),
        (3, "customer_age", "too_large", 200.0),
        (3, "hour_of_day", "too_large", 25.0),
        (4, "transaction_amount", "absent", None),
        (5, "store_type", "not_a_number", None),
        (6, "body", "not_an_object", None),
    ]


def test_published_messages_match_unscored_rows(spark, folders):
    tables = samples.edge_case_tables()
    scored_ids = {row["transaction_id"] for row in tables["predictions"]}
    expected = {
        row["id"]: {
            k: v if v is not None and math.isfinite(v) else None for k, v in row.items()
        }
        for row in tables["raw_transactions"]
        if row["id"] not in scored_ids
    }
    published = [
        row.asDict() for row in publish_unscored(spark, folders["odd"]).collect()
    ]
    payloads = [row.pop("payload") for row in published]
    assert len(published) == len(expected) > 0
    assert {row["id"]: row for row in published} == expected
    assert list(map(json.loads, payloads)) == published
    assert all(row.reason is None for row in decode_texts(spark, payloads))


def test_publishes_nothing_for_empty_input(spark, folders):
    published_df = publish_unscored(spark, folders["empty"])
    assert published_df.columns == [*TRANSACTIONS.names, "payload"]
    assert published_df.isEmpty()


def test_extreme_values_round_trip_through_kafka_records(spark):
    sent = make_transaction(
        2**63 - 1, transaction_amount=0.1 + 0.2, velocity_score=5e-324
    )
    records_df = to_kafka_records(
        encode(make_dataframe(spark, "raw_transactions", [sent]))
    ).selectExpr(
        "*", "5L AS offset", "2 AS partition", "current_timestamp() AS timestamp"
    )
    received = decode(from_kafka_records(records_df)).first()
    assert (received.topic_partition, received.topic_offset) == (2, 5)
    assert received.transaction_id == sent["id"]
    assert [received[name] for name in FEATURES] == [sent[name] for name in FEATURES]
