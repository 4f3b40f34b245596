"""Serialize and deserialize transactions as JSON messages, in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.feeds import (
    parse_feed_id,
    feed_number,
    has_invalid_number,
    extract_json_fields,
)
from tillwatch.functions.values import stored_value
from tillwatch.operators.reshape import with_columns_evaluated_once
from tillwatch.schema import FEATURES, TRANSACTIONS

MESSAGE_KEY = ["topic_partition", "topic_offset"]
SEND_ORDER = ["sent_at", *MESSAGE_KEY]


def encode(transactions_df: DataFrame) -> DataFrame:
    """Serialize each transaction to a JSON `payload`, with explicit nulls for missing values."""
    row = F.struct(*map(stored_value, TRANSACTIONS.names))
    return transactions_df.select(
        "id", F.to_json(row, {"ignoreNullFields": "false"}).alias("payload")
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each message into its `transaction_id` and features, with a `reason` if it is invalid.

    Only invalid messages keep their `payload`, which reduces the size of downstream shuffles.
    """
    fields = extract_json_fields(
        F.col("payload"), [*FEATURES, "id"], TRANSACTIONS.names
    )
    raw_features = F.slice("texts", 1, len(FEATURES))
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(messages_df, texts=fields),
        transaction_id=parse_feed_id(F.element_at("texts", -1)),
        numbers=F.transform(raw_features, feed_number),
    )
    reason = (
        F.when(F.col("texts").isNull(), "not_an_object")
        .when(F.col("transaction_id").isNull(), "bad_id")
        .when(F.exists(raw_features, lambda text: text.isNull()), "absent_feature")
        .when(has_invalid_number(raw_features, F.col("numbers")), "junk_value")
    )
    return with_columns_evaluated_once(parsed_df, reason=reason).selectExpr(
        *MESSAGE_KEY,
        "sent_at",
        "transaction_id",
        *(f"numbers[{index}] AS {name}" for index, name in enumerate(FEATURES)),
        "reason",
        "if(reason IS NULL, NULL, payload) AS payload",
    )


def filter_well_formed(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that are valid for scoring."""
    return decoded_df.filter("reason IS NULL").drop("reason", "payload")


def unusable(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages to quarantine."""
    rejected_df = decoded_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        *MESSAGE_KEY, "sent_at", "reason", "transaction_id", "payload"
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by topic partition and offset."""
    return messages_df.dropDuplicates(MESSAGE_KEY)


def get_earliest_per_transaction(messages_df: DataFrame) -> DataFrame:
    """Return the earliest sent message for each transaction. Expects well-formed messages."""
    earliest = F.min(F.struct(*SEND_ORDER, *FEATURES)).alias("first")
    return (
        messages_df.groupBy("transaction_id")
        .agg(earliest)
        .select("transaction_id", "first.*")
    )
