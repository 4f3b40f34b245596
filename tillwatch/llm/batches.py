"""Run NumPy code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.ragged import iter_blocks, from_bytes

BATCH_BYTES = 4 << 20
CACHE_SIZED_BYTES = 256 << 10

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64

# Maps column names to NumPy arrays, Arrow arrays or lists.
Columns = dict[str, object]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    """Return the batch's columns keyed by name."""
    return dict(zip(batch.column_names, batch.columns, strict=True))


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CACHE_SIZED_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice a batch into chunks of about `chunk_bytes`, sized by a text or list-of-text column."""
    texts = batch[column]
    if pa.types.is_list(texts.type):
        list_offsets = texts.offsets.to_numpy()
        lengths = np.diff(
            from_bytes(texts.flatten()).offsets[list_offsets - list_offsets[0]]
        )
    else:
        lengths = from_bytes(texts).lengths
    return (
        batch[row_slice] for row_slice in iter_blocks(lengths + _ROW_BYTES, chunk_bytes)
    )


def iter_tables(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of `n_rows` rows; the last may be smaller."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered = [*buffered, batch]
        n_buffered = n_buffered + batch.num_rows
        while n_buffered >= n_rows:
            table = pa.Table.from_batches(buffered)
            yield table[:n_rows]
            buffered = table[n_rows:].to_batches()
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    split_batch: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch, optionally chunked by `split_batch`.

    `func` must return columns that match `schema`.
    """
    limit_arrow_batch_size(df.sparkSession)
    column_names = df.columns
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in split_batch(batch.rename_columns(column_names)):
                yield pa.RecordBatch.from_pydict(func(chunk), output_schema)

    # Use positional column names because `mapInArrow` parses a dot as struct field access.
    return df.toDF(*(f"_{i}" for i in range(len(column_names)))).mapInArrow(
        map_partition, schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = CACHE_SIZED_BYTES,
    column: str = "text",
) -> DataFrame:
    """Run `map_batches` over chunks containing about `chunk_bytes` of text."""
    return map_batches(
        df, func, schema, lambda batch: iter_chunks(batch, chunk_bytes, column)
    )
