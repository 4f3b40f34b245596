"""A Spark shuffle optimized for very small records, such as one per shingle in a corpus.

As individual rows, these records take several times their size and dominate job runtime. This
module packs records with the same destination shard into one compressed packet instead.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, arrow_schema
from tillwatch.llm.frames import shuffle_partitions
from tillwatch.llm.ragged import run_starts

PACKETS_SCHEMA = "route bigint, packet binary"
RECORDS_PER_SHARD = 750_000
FAN_OUT = 512

# Equal-length arrays keyed by field name.
Records = dict[str, np.ndarray]


def select(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[indexer] for name, values in records.items()}


def sort(records: Records, *sort_keys: str) -> Records:
    """Sort records by the given fields in ascending order."""
    return select(records, np.lexsort([records[name] for name in reversed(sort_keys)]))


class Exchange:
    """Groups records by `shard`, scaling the number of shards with the record count.

    Each batch is split into at most `FAN_OUT` packets to avoid small packets. With more shards
    than that, records are routed through multiple shuffle stages.
    """

    def __init__(self, spark: SparkSession, n_records: int, **fields: type) -> None:
        self.fields = {
            name: np.dtype(dtype) for name, dtype in (fields | {"shard": "u4"}).items()
        }
        self.n_shards = max(
            shuffle_partitions(spark), math.ceil(n_records / RECORDS_PER_SHARD)
        )
        self._strides = [1]
        while self._strides[0] * FAN_OUT < self.n_shards:
            self._strides.insert(0, self._strides[0] * FAN_OUT)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a shard using its upper 32 bits."""
        return (hashes >> 32) * np.uint64(self.n_shards) >> 32

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each hash's upper 32 bits with its shard, so it compresses to four bytes."""
        return self.shard_of(hashes) << 32 | hashes & 0xFFFFFFFF

    def scatter(self, records: Records) -> Columns:
        """Pack records into `PACKETS_SCHEMA` rows. Runs inside a Spark task."""
        return self._pack(records, self._strides[0])

    def gather(
        self, packets: DataFrame, func: Callable[[Records], Columns], schema: str
    ) -> DataFrame:
        """Shuffle packets and apply `func` to all records of each shard."""
        for stride, next_stride in pairwise(self._strides):
            salted = packets.withColumn(
                "portion", F.pmod(F.xxhash64("packet"), F.lit(stride))
            )
            repack = self._on_records(
                lambda records, next_stride=next_stride: self._pack(
                    records, next_stride
                ),
                PACKETS_SCHEMA,
            )
            packets = salted.groupBy("route", "portion").applyInArrow(
                repack, PACKETS_SCHEMA
            )
        return packets.groupBy("route").applyInArrow(
            self._on_records(func, schema), schema
        )

    def _on_records(self, func: Callable[[Records], Columns], schema: str) -> Callable:
        output_schema = arrow_schema(schema)
        return lambda table: pa.Table.from_pydict(
            func(self._unpack(table["packet"])), output_schema
        )

    def _pack(self, records: Records, stride: int) -> Columns:
        """Build one packet per route, splitting values into byte planes for better compression."""
        routes = records["shard"].astype(np.uint32) // stride
        order = np.argsort(routes.astype(np.uint16), kind="stable")
        routes = routes[order]
        planes = np.empty((self._width(), len(order)), np.uint8)
        for name, plane_slice in self._planes():
            values = records[name].astype(self.fields[name], copy=False)[order]
            planes[plane_slice] = values.view(np.uint8).reshape(-1, values.itemsize).T
        starts = np.flatnonzero(run_starts(routes))
        compress = zstandard.ZstdCompressor(level=1).compress
        bounds = pairwise([*starts.tolist(), len(order)])
        packets = [compress(planes[:, start:stop].tobytes()) for start, stop in bounds]
        return {"route": routes[starts].astype(np.int64), "packet": packets}

    def _unpack(self, packets: pa.ChunkedArray) -> Records:
        decompress = zstandard.ZstdDecompressor().decompress
        width = self._width()
        buffers = (
            np.frombuffer(decompress(packet), np.uint8)
            for packet in packets.to_pylist()
        )
        planes = np.concatenate(
            [buffer.reshape(width, -1) for buffer in buffers], axis=1
        )
        return {
            name: np.stack(planes[plane_slice], axis=1).view(self.fields[name]).ravel()
            for name, plane_slice in self._planes()
        }

    def _width(self) -> int:
        return sum(dtype.itemsize for dtype in self.fields.values())

    def _planes(self) -> list[tuple[str, slice]]:
        offsets = np.cumsum([0, *(dtype.itemsize for dtype in self.fields.values())])
        return [
            (name, slice(*offsets[i : i + 2])) for i, name in enumerate(self.fields)
        ]
