"""Builders for small test tables. All payments, messages and corrupted texts are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.models.kernels import LEAF, Tree
from tillwatch.schema import FEATURES, LABEL, MODEL_INPUTS, SCHEMAS, STORED_FEATURES
from tillwatch.sources.store import Store

SOURCE_TABLES = (
    "raw_transactions",
    "predictions",
    "drift_reports",
    "csv_lines",
    "topic_messages",
    "api_requests",
    "model_versions",
    "model_trees",
)
START = datetime(2025, 3, 1, tzinfo=UTC)
HOT_ID = 7

PAYMENT = {
    "transaction_amount": 132.0,
    "hour_of_day": 14.0,
    "is_weekend": True,
    "num_items": 2,
    "customer_age": 47.0,
    "prev_transactions": 4.0,
    "distance_from_home": 12.5,
    "device_type": 2,
    "network_quality": 61.0,
    "is_first_transaction": False,
    "store_type": 3,
    "velocity_score": 3.5,
}
CSV_HEADER = ",".join([*STORED_FEATURES, LABEL])


def at(days: float) -> datetime:
    return START + timedelta(days=days)


def make_transaction(id: int, is_fraud: int = 0, **overrides) -> dict:
    return {"id": id, **PAYMENT, "is_fraud": is_fraud, **overrides}


def make_prediction(
    id: int, transaction_id: int, probability: float = 0.1, **overrides
) -> dict:
    return {
        "id": id,
        "transaction_id": transaction_id,
        "fraud_probability": probability,
        "predicted_fraud": probability >= 0.5,
        "threshold": 0.5,
        "model_version": "v1",
        "predicted_at": START,
        **overrides,
    }


def payload(id: object, **overrides) -> str:
    return json.dumps(make_transaction(id, **overrides))


def make_message(
    offset: int, text: str | None, partition: int = 0, day: float = 0
) -> dict:
    return dict(
        topic_offset=offset, topic_partition=partition, sent_at=at(day), payload=text
    )


def make_request(id: int, body: str | None) -> dict:
    return {"request_id": id, "received_at": at(id % 3), "body": body}


def make_csv_line(**overrides) -> str:
    return ",".join(str(value) for value in (PAYMENT | {LABEL: 0} | overrides).values())


def make_csv_file_rows(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    numbered_lines = enumerate(lines, first)
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]


def make_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> Tree:
    return Tree(
        [feature, "", ""],
        [threshold, 0.0, 0.0],
        [1, LEAF, LEAF],
        [2, LEAF, LEAF],
        [False] * 3,
        [0.0, left_value, right_value],
        [4.0, 3.0, 1.0],
    )


def random_tree(
    rng: random.Random, depth: int, features: Iterable[str] = MODEL_INPUTS
) -> Tree:
    """Build a random unbalanced tree that may split on the same feature more than once.

    Leaf values are multiples of 1/8, so floating-point sums are exact.
    """
    nodes, features = [], list(features)

    def build_subtree(levels: int, cover: float) -> int:
        index = len(nodes)
        nodes.append(("", 0.0, LEAF, LEAF, False, rng.randint(-8, 8) / 8, cover))
        if levels and (levels == depth or rng.random() < 0.8):
            feature = rng.choice(features)
            left_fraction = rng.uniform(0.1, 0.9)
            threshold = (
                round(max(0.5, PAYMENT.get(feature, 1)) * rng.uniform(0.6, 1.6)) or 1
            )
            children = build_subtree(levels - 1, cover * left_fraction), build_subtree(
                levels - 1, cover * (1 - left_fraction)
            )
            nodes[index] = (
                feature,
                float(threshold),
                *children,
                rng.random() < 0.5,
                0.0,
                cover,
            )
        return index

    build_subtree(depth, 100.0)
    return Tree(*map(list, zip(*nodes, strict=True)))


def registry(*models: tuple[str, list[Tree]]) -> dict[str, list[dict]]:
    """Build both model registry tables from (stage, trees) pairs, numbering versions from 1."""
    version_rows, tree_rows = [], []
    for version_no, (stage, forest) in enumerate(models, 1):
        version_rows.append(
            {
                "version_no": version_no,
                "stage": stage,
                "registered_at": at(version_no),
                "base_margin": 0.0,
                "fill_values": [PAYMENT[name] + version_no - 1.0 for name in FEATURES],
            }
        )
        for tree in forest:
            tree_rows.append(
                {
                    "tree_id": len(tree_rows) + 1,
                    "version_no": version_no,
                    **tree._asdict(),
                }
            )
    return {"model_versions": version_rows, "model_trees": tree_rows}


def simple_registry() -> dict[str, list[dict]]:
    """Build a registry whose models flag amounts >= 200 in production and >= 100 in staging."""
    return registry(
        ("Production", [make_stump("transaction_amount", 200.0, -2.0, 2.0)]),
        ("Staging", [make_stump("transaction_amount", 100.0, -1.0, 1.0)]),
    )


def random_transactions(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate transactions with ID gaps and null, NaN and infinite feature values.

    The fraud label is correlated with amount and velocity.
    """
    rng, rows = random.Random(seed), []
    for n in range(1, n_rows + 1):
        amount = round(rng.lognormvariate(4.8, 0.7), 2)
        velocity = rng.randint(-2, 18) / 2
        features = {
            "transaction_amount": amount,
            "hour_of_day": float(rng.randint(0, 25)),
            "is_weekend": rng.random() < 0.3,
            "num_items": rng.randint(-1, 6),
            "customer_age": rng.randint(30, 140) / 2,
            "prev_transactions": float(rng.randint(0, 9)),
            "distance_from_home": rng.expovariate(1 / 20),
            "device_type": rng.randint(0, 3),
            "network_quality": round(rng.uniform(20, 105), 1),
            "is_first_transaction": rng.random() < 0.15,
            "store_type": rng.randint(0, 4),
            "velocity_score": velocity,
        }
        for name, value in features.items():
            if rng.random() < 0.06:
                missing_values = (
                    [None, math.nan, math.inf, -math.inf]
                    if isinstance(value, float)
                    else [None]
                )
                features[name] = rng.choice(missing_values)
        is_fraud = amount / 100 + velocity / 3 + rng.gauss(0, 0.7) > 4
        rows.append(make_transaction(n + n // 9, int(is_fraud), **features))
    return rows


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all source tables with edge cases, skewing a third of the traffic to one hot key."""
    rng = random.Random(1)
    transactions = [
        *random_transactions(230),
        make_transaction(-5, 2, **dict.fromkeys(FEATURES)),
        make_transaction(
            2**53 + 1, 1, transaction_amount=-1e5, customer_age=17.0, hour_of_day=-0.0
        ),
        make_transaction(
            2**53 + 2, transaction_amount=340.0, customer_age=199.0, hour_of_day=2.5
        ),
        make_transaction(2**53 + 3, transaction_amount=200.0, distance_from_home=-0.0),
    ]
    ids = [row["id"] for row in transactions] + [9_001, 9_002]

    def sample_skewed_id() -> int:
        return HOT_ID if rng.random() < 1 / 3 else rng.choice(ids)

    timestamps = [
        None,
        *map(at, (0, 0.999999, 1, 2.5, 12.49, 12.5, 13, 17, 19.25, 19.5)),
    ]
    predictions = [
        make_prediction(
            n * 37 % 499,
            sample_skewed_id(),
            rng.randint(0, 20) / 20,
            predicted_at=rng.choice(timestamps),
            model_version=rng.choice(["v1", "V1", "v1 ", ""]),
        )
        for n in range(450)
    ]
    reports = [
        {
            "id": n * 7 % 31,
            "check_date": rng.choice(timestamps),
            "data_drift_detected": rng.random() < 0.3,
            "drift_share": rng.choice([None, math.nan, 0.0, -0.0, 0.25]),
            "prediction_drift_detected": rng.choice([None, False, True]),
        }
        for n in range(20)
    ]
    resent_payloads = [
        json.dumps(rng.choice(transactions) | {"id": sample_skewed_id()})
        for _ in range(150)
    ]
    documents = [*edge_case_json_documents(), *resent_payloads]
    messages = [
        make_message(n // 3, text, n % 3, rng.choice([1, 2.999, 3, 5.5]))
        for n, text in enumerate(documents)
    ]
    forests = (
        [random_tree(rng, depth) for depth in (1, 4, 0, 3, 5, 2)] for _ in range(4)
    )
    stages = ("Production", "Staging", "Staging", "Production")
    return {
        "raw_transactions": transactions,
        "predictions": predictions,
        "drift_reports": reports,
        "csv_lines": edge_case_csv_lines(),
        "topic_messages": messages + messages[::4],
        "api_requests": [make_request(n, text) for n, text in enumerate(documents)],
        **registry(*zip(stages, forests, strict=True), ("production", [])),
    }


def degenerate_tables() -> dict[str, list[dict]]:
    """Build tables where most statistics are undefined: one class, constant and null features."""
    return {
        "raw_transactions": [
            make_transaction(
                n,
                transaction_amount=0.1,
                customer_age=None,
                store_type=None,
                num_items=n,
            )
            for n in (1, 2, 3)
        ],
        "predictions": [
            make_prediction(1, 1),
            make_prediction(2, 1, predicted_at=None),
        ],
        "topic_messages": [make_message(0, payload(1, device_type=None))],
        "api_requests": [make_request(1, None)],
        "csv_lines": make_csv_file_rows("only_header.csv", CSV_HEADER),
        **simple_registry(),
    }


def edge_case_json_documents() -> list[str | None]:
    """Return valid and invalid JSON payloads for every message and request validation rule."""
    valid = payload(1)
    ids = (
        2**63 - 1,
        2**63,
        -3,
        "12",
        " 12 ",
        "1.0",
        1.0,
        1e3,
        None,
        True,
        "",
        [1],
        "١٢",
    )
    ages = (
        *(
            "NaN",
            "-Infinity",
            "null",
            "true",
            "1e2",
            "1e999",
            "-0.0",
            "120",
            "120.001",
            "-1",
        ),
        *("nan", "+1", ".5", "01", "0x1F", "1" * 30, "[35]", "{}", "-NaN"),
        *map(json.dumps, (" 35 ", "+.5", "5.", "TRUE", "n/A", "")),
        *map(json.dumps, ("inf", "35f", "3 5", "35\n", "٣")),
    )
    return [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            "[]",
            "{",
            f"[{valid}]",
            valid[:-1],
            valid[:40],
        ),
        *(
            f" \n{valid}\r\n",
            valid + " x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]",
            valid + ",",
        ),
        valid.replace('"', "'"),
        valid.replace(", ", ",\n\t"),
        valid.replace(" ", ""),
        valid.replace("}", ",}"),
        valid.replace("num_items", "Num_Items"),
        valid.replace("num_items", "num\\u005fitems"),
        valid.replace("}", ', "customer_age": "junk"}'),
        valid.replace("{", '{"customer_age": "junk", "id": "junk", '),
        valid.replace("}", ', "note": "a raw\ttab"}'),
        payload(
            2, note='"id": 3, NaN }' * 2_000, nested={"id": 4, "num_items": "junk"}
        ),
        json.dumps({"outer": json.loads(valid)}),
        json.dumps(dict(reversed(json.loads(valid).items()))),
        json.dumps(PAYMENT),
        *map(payload, ids),
        *(
            text.replace("47.0", age)
            for text in (valid, json.dumps(PAYMENT))
            for age in ages
        ),
    ]


def edge_case_csv_lines() -> list[dict]:
    """Return valid and invalid CSV input for every header and line validation rule."""
    valid = make_csv_line()
    counts = (
        "3.0",
        "3.5",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e2",
        "1e30",
        "true",
        "NA",
    )
    amounts = (
        " 1.5 ",
        '" 1.5 "',
        '"1,5"',
        '"1""5"',
        '1"5',
        '"1.5',
        "1e999",
        "-Infinity",
        "1d",
    )
    lines = [
        *(valid, valid, "", "   ", CSV_HEADER, valid + ",", valid[:-2], "," * 12),
        *(make_csv_line(num_items=text) for text in counts),
        *(make_csv_line(transaction_amount=text) for text in amounts),
        *(
            make_csv_line(is_weekend=text)
            for text in ("1.0", "-0", "2", "-1", "0.5", "yes", "")
        ),
        *(make_csv_line(is_fraud=text) for text in ("", "null", "2", "0.5", "True")),
        make_csv_line(customer_age='"' + 'x,""' * 6_000 + '"'),
    ]

    def reverse_and_quote(line: str) -> str:
        return ",".join(f'" {field}"' for field in reversed(line.split(",")))

    return [
        *make_csv_file_rows("a.csv", CSV_HEADER, *lines),
        *make_csv_file_rows(
            "B.csv", reverse_and_quote(CSV_HEADER), reverse_and_quote(valid), valid
        ),
        *make_csv_file_rows("\U0001f9fe.csv", CSV_HEADER, valid),
        *make_csv_file_rows("Ａ.csv", CSV_HEADER, valid),
        *make_csv_file_rows(
            "no_label.csv", CSV_HEADER.removesuffix(",is_fraud"), valid[:-2], ""
        ),
        *make_csv_file_rows("upper.csv", CSV_HEADER.upper(), valid),
        *make_csv_file_rows("twice.csv", CSV_HEADER + ",is_fraud", valid + ",0"),
        *make_csv_file_rows("headless.csv", CSV_HEADER, valid, first=2),
    ]


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_source_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all source tables as Parquet exports, using an empty table for any not provided."""
    for name in SOURCE_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_store(spark: SparkSession, data_dir: Path, **tables: list[dict]) -> Store:
    """Create a store seeded with the given tables; model tables default to `simple_registry()`."""
    export_dir = write_source_tables(data_dir, simple_registry() | tables)
    return Store.working_copy(spark, export_dir, *simple_registry(), *tables)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name].toNullable()))
