"""Deduplicate redelivered messages without Spark streaming state, which could never be evicted.

A redelivery has the same send timestamp as the original message. Processed keys are therefore
stored as Parquet under `day=<day>/batch=<number>`, and each micro-batch reads only the partitions
for the days it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import utc_day
from tillwatch.operators.joins import anti_join_history
from tillwatch.operators.messages import MESSAGE_KEY, deduplicate_messages
from tillwatch.session import materialize
from tillwatch.sources.parquet import read_folders
from tillwatch.sources.topic import Topic
from tillwatch.streaming.runner import MicroBatch


def drop_redeliveries(
    batch_df: DataFrame, topic: Topic, batch: MicroBatch
) -> DataFrame:
    """Materialize and return messages not seen in earlier batches. Replays return the same rows."""
    if not topic.redelivers:
        return materialize(batch_df)
    messages_df = materialize(deduplicate_messages(batch_df))
    seen_keys_dir = batch.folder / "seen"
    staging_dir = seen_keys_dir.draft()
    batch_id_col = F.lit(batch.number).cast("long").alias("seen_in")
    keys_df = messages_df.select(
        *MESSAGE_KEY, batch_id_col, utc_day("sent_at").alias("day")
    )
    keys_df.hint("rebalance", "day").write.partitionBy("day").parquet(staging_dir.path)

    existing_day_dirs = []
    for staged_partition in staging_dir.matches("day=*"):
        day_dir = seen_keys_dir / staged_partition.name
        if day_dir.exists():
            existing_day_dirs.append(day_dir)
        if not (batch_dir := day_dir / f"batch={batch.number}").exists():
            staged_partition.rename_to(batch_dir)
    staging_dir.retire()
    if not existing_day_dirs:
        return messages_df
    seen_keys_df = read_folders(
        batch_df.sparkSession, existing_day_dirs, keys_df.drop("day").schema
    )
    seen_keys_df = seen_keys_df.filter(F.col("seen_in") < batch.number)
    return materialize(anti_join_history(messages_df, seen_keys_df, MESSAGE_KEY))
