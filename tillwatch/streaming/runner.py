"""Start streaming queries that write to a store and resume from their checkpoints."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.control import retry
from tillwatch.session import materialize
from tillwatch.sources.files import Location
from tillwatch.sources.store import Store


class MicroBatch(NamedTuple):
    """Micro-batch metadata: ID, whether it may be partially written, and checkpoint directory."""

    number: int
    may_be_replay: bool
    folder: Location


BatchWriter = Callable[[DataFrame, MicroBatch], object]


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `batch_writer`, checkpointing in the store under `name`.

    `every` is the trigger interval, such as "10 seconds". Without it, the query processes all
    available data and stops. A write is attempted up to three times, and Spark may replay the last
    batch after a restart. `batch_writer` only needs to check for already written rows on such a
    retry or replay.
    """
    checkpoint_dir = store.root / "_streams" / name
    last_write_succeeded = False

    def attempt_write(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_write_succeeded
        may_be_replay, last_write_succeeded = not last_write_succeeded, False
        batch_writer(batch_df, MicroBatch(batch_id, may_be_replay, checkpoint_dir))
        last_write_succeeded = True

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_mode != "append":
            # Spark updates state during evaluation, so evaluate each batch once, even on replay.
            batch_df = materialize(batch_df)
        retry(lambda: attempt_write(batch_df, batch_id), f"Batch {batch_id} of {name}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir.path).start()
