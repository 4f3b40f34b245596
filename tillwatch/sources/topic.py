"""The transaction topic, backed by either Kafka or a folder of Parquet files.

Both expose messages with the columns of `schema.TOPIC_MESSAGES`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.schema import TOPIC_MESSAGES
from tillwatch.sources.files import Location
from tillwatch.sources.table import Table

FILES_PER_BATCH = 10_000
MESSAGES_PER_BATCH = 100_000_000


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at `path`, such as an append-only table, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class FolderTopic:
    """A topic or its archive stored as Parquet files, which may contain duplicate messages."""

    spark: SparkSession
    path: str
    n_partitions: int = 3
    files_per_batch: int = FILES_PER_BATCH

    redelivers = True

    def read_stream(self) -> DataFrame:
        """Stream all messages from the earliest, including redeliveries."""
        return stream_folder(
            self.spark, self._readable(), TOPIC_MESSAGES, self.files_per_batch
        )

    def read(self) -> DataFrame:
        """Read all messages delivered so far as a batch, including redeliveries."""
        reader = self.spark.read.schema(TOPIC_MESSAGES)
        return reader.parquet(self._readable(), recursiveFileLookup=True)

    def publish(self, payloads: DataFrame) -> int:
        """Publish each `payload`, keyed by `id`, and return the count once all are stored."""
        messages = payloads.select(
            F.pmod(F.hash("id"), self.n_partitions).alias("topic_partition"), "payload"
        )
        return self._table().append(messages).count()

    def replay(self, messages: DataFrame) -> None:
        """Replay archived messages, preserving their partitions, offsets and timestamps."""
        self._table().append(messages)

    def _readable(self) -> str:
        """Return the topic's path, creating an empty topic if it doesn't exist yet."""
        if not Location(self.spark, self.path).exists():
            self._table()
        return self.path

    def _table(self) -> Table:
        table = Table(
            Location(self.spark, self.path), TOPIC_MESSAGES, id_column="topic_offset"
        )
        table.create()
        return table


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Spark reads each offset exactly once."""

    spark: SparkSession
    servers: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict)

    redelivers = False

    def read_stream(self) -> DataFrame:
        """Stream from the earliest offsets, splitting the few Kafka partitions into many tasks."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=MESSAGES_PER_BATCH,
            minPartitions=self.spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(reader.options(**self._connection()).load())

    def publish(self, payloads: DataFrame) -> int:
        """Publish each `payload`, keyed by `id`, and return the count once all are acknowledged."""
        observation = Observation()
        records = to_kafka_records(payloads).observe(
            observation, F.count("*").alias("n")
        )
        writer = records.write.format("kafka").options(
            topic=self.name, **{"kafka.acks": "all"}
        )
        writer.options(**self._connection()).save()
        return observation.get["n"]

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to topic messages."""
    return records.selectExpr(
        "offset AS topic_offset",
        "partition AS topic_partition",
        "timestamp AS sent_at",
        "string(value) AS payload",
    )


def to_kafka_records(payloads: DataFrame) -> DataFrame:
    """Convert payloads to Kafka records, keyed by `id` to preserve per-transaction ordering."""
    return payloads.selectExpr("binary(string(id)) AS key", "binary(payload) AS value")
