"""Declared schemas of the tables and feeds, and the column lists that models rely on."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

TRANSACTIONS = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("transaction_amount", DoubleType())
    .add("hour_of_day", DoubleType())
    .add("is_weekend", BooleanType())
    .add("num_items", IntegerType())
    .add("customer_age", DoubleType())
    .add("prev_transactions", DoubleType())
    .add("distance_from_home", DoubleType())
    .add("device_type", IntegerType())
    .add("network_quality", DoubleType())
    .add("is_first_transaction", BooleanType())
    .add("store_type", IntegerType())
    .add("velocity_score", DoubleType())
    .add("is_fraud", IntegerType(), nullable=False)
)

PREDICTIONS = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("transaction_id", LongType(), nullable=False)
    .add("fraud_probability", DoubleType(), nullable=False)
    .add("predicted_fraud", BooleanType(), nullable=False)
    .add("threshold", DoubleType(), nullable=False)
    .add("model_version", StringType(), nullable=False)
    .add("predicted_at", TimestampType())
)

DRIFT_REPORTS = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("check_date", TimestampType())
    .add("data_drift_detected", BooleanType(), nullable=False)
    .add("drift_share", DoubleType())
    .add("n_drifted_columns", IntegerType())
    .add("prediction_drift_detected", BooleanType())
    .add("reference_fraud_rate", DoubleType())
    .add("current_fraud_rate", DoubleType())
)

CSV_LINES = (
    StructType()
    .add("file_name", StringType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("line_text", StringType(), nullable=False)
)

TOPIC_MESSAGES = (
    StructType()
    .add("topic_offset", LongType(), nullable=False)
    .add("topic_partition", IntegerType(), nullable=False)
    .add("sent_at", TimestampType(), nullable=False)
    .add("payload", StringType())
)

API_REQUESTS = (
    StructType()
    .add("request_id", LongType(), nullable=False)
    .add("received_at", TimestampType(), nullable=False)
    .add("body", StringType())
)

MODEL_VERSIONS = (
    StructType()
    .add("version_no", LongType(), nullable=False)
    .add("stage", StringType(), nullable=False)
    .add("registered_at", TimestampType(), nullable=False)
    .add("base_margin", DoubleType(), nullable=False)
    .add("fill_values", ArrayType(DoubleType()), nullable=False)
)

MODEL_TREES = (
    StructType()
    .add("tree_id", LongType(), nullable=False)
    .add("version_no", LongType(), nullable=False)
    .add("split_inputs", ArrayType(StringType()), nullable=False)
    .add("split_values", ArrayType(DoubleType()), nullable=False)
    .add("left_nodes", ArrayType(IntegerType()), nullable=False)
    .add("right_nodes", ArrayType(IntegerType()), nullable=False)
    .add("missing_left", ArrayType(BooleanType()), nullable=False)
    .add("leaf_values", ArrayType(DoubleType()), nullable=False)
    .add("covers", ArrayType(DoubleType()), nullable=False)
)

MODEL_RUNS = (
    StructType()
    .add("run_id", StringType(), nullable=False)
    .add("version_no", LongType(), nullable=False)
    .add("kind", StringType(), nullable=False)
    .add("key", StringType(), nullable=False)
    .add("value", StringType())
)

QUARANTINED_MESSAGES = (
    StructType()
    .add("topic_partition", IntegerType(), nullable=False)
    .add("topic_offset", LongType(), nullable=False)
    .add("sent_at", TimestampType(), nullable=False)
    .add("reason", StringType(), nullable=False)
    .add("transaction_id", LongType())
    .add("payload", StringType())
)

FRAUD_ALERTS = (
    StructType()
    .add("topic_partition", IntegerType(), nullable=False)
    .add("topic_offset", LongType(), nullable=False)
    .add("sent_at", TimestampType(), nullable=False)
    .add("transaction_id", LongType(), nullable=False)
    .add("fraud_probability", DoubleType(), nullable=False)
    .add("alert_text", StringType(), nullable=False)
)

FIRST_SCORES = (
    StructType()
    .add("transaction_id", LongType(), nullable=False)
    .add("topic_partition", IntegerType(), nullable=False)
    .add("topic_offset", LongType(), nullable=False)
    .add("sent_at", TimestampType(), nullable=False)
    .add("fraud_probability", DoubleType(), nullable=False)
    .add("predicted_fraud", BooleanType(), nullable=False)
    .add("threshold", DoubleType(), nullable=False)
    .add("model_version", StringType(), nullable=False)
)

CATEGORY_DRIFT = (
    StructType()
    .add("sent_day", DateType(), nullable=False)
    .add("feature", StringType(), nullable=False)
    .add("n_current", LongType(), nullable=False)
    .add("js_distance", DoubleType())
    .add("drifted", BooleanType(), nullable=False)
)

CATEGORY_COUNTS = (
    StructType()
    .add("sent_day", DateType(), nullable=False)
    .add("feature", StringType(), nullable=False)
    .add("value", DoubleType())
    .add("count", LongType(), nullable=False)
    .add("last_batch", LongType(), nullable=False)
)

LATEST_PREDICTIONS = (
    StructType()
    .add("transaction_id", LongType(), nullable=False)
    .add("prediction_id", LongType(), nullable=False)
    .add("fraud_probability", DoubleType(), nullable=False)
    .add("predicted_fraud", BooleanType(), nullable=False)
    .add("threshold", DoubleType(), nullable=False)
    .add("model_version", StringType(), nullable=False)
    .add("predicted_at", TimestampType())
    .add("n_predictions", LongType(), nullable=False)
)

DRIFT_HISTORY = (
    StructType()
    .add("check_day", DateType(), nullable=False)
    .add("feature", StringType(), nullable=False)
    .add("n_current", LongType(), nullable=False)
    .add("score", DoubleType())
    .add("drifted", BooleanType(), nullable=False)
    .add("data_drift_detected", BooleanType(), nullable=False)
)

SCHEMAS = {
    "raw_transactions": TRANSACTIONS,
    "predictions": PREDICTIONS,
    "drift_reports": DRIFT_REPORTS,
    "csv_lines": CSV_LINES,
    "topic_messages": TOPIC_MESSAGES,
    "api_requests": API_REQUESTS,
    "model_versions": MODEL_VERSIONS,
    "model_trees": MODEL_TREES,
    "model_runs": MODEL_RUNS,
    "quarantined_messages": QUARANTINED_MESSAGES,
    "fraud_alerts": FRAUD_ALERTS,
    "first_scores": FIRST_SCORES,
    "category_drift": CATEGORY_DRIFT,
    "category_counts": CATEGORY_COUNTS,
    "latest_predictions": LATEST_PREDICTIONS,
    "drift_history": DRIFT_HISTORY,
}

# The system-of-record tables, which are migrated, backed up and stored in the database.
CORE_TABLES = ("raw_transactions", "predictions", "drift_reports")
MODEL_TABLES = ("model_versions", "model_trees")

LABEL = "is_fraud"

# Feature names in the order in which stored models list their fill values and inputs.
CONTINUOUS = (
    "transaction_amount",
    "customer_age",
    "distance_from_home",
    "network_quality",
    "prev_transactions",
    "velocity_score",
)
FLAGS = ("is_weekend", "is_first_transaction")
CATEGORICAL = ("hour_of_day", "device_type", "num_items", "store_type", *FLAGS)
FEATURES = (*CONTINUOUS, *CATEGORICAL)
DERIVED = ("amount_per_item", "high_amount", "distance_velocity_ratio", "is_young")
MODEL_INPUTS = (*FEATURES, *DERIVED)

# Exploratory reports treat `num_items` as numeric, whereas training treats it as categorical.
QUANTITIES = (*CONTINUOUS, "num_items")

STORED_FEATURES = tuple(name for name in TRANSACTIONS.names if name in FEATURES)
NON_FLAG_FEATURES = tuple(name for name in STORED_FEATURES if name not in FLAGS)
