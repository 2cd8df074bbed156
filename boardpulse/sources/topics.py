"""Report topics backed by Kafka or, to run without a broker, by a folder of Parquet files.

Both return rows with ``message_id``, ``appended_at`` and the raw ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse import schemas
from boardpulse.sources.files import Folder, stream_parquet

# Messages compress well but are slow to decode, so use small row groups to increase read parallelism.
MESSAGE_FILE_OPTIONS = {"parquet.block.size": str(2 << 20)}

_KNOWN_ID = "_known_id"
_KAFKA_PREFIX = "kafka://"
_PARTITION_BITS = 16


class Topic(Protocol):
    """A message source and sink. ``batch_size`` limits each micro-batch, in files (folder) or messages (Kafka)."""

    batch_size: int | None

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Append the ``message`` column, one unkeyed message per row."""


@dataclass(frozen=True)
class MessageFolder:
    """A topic backed by Parquet files, which preserve null, multi-line and binary payloads."""

    spark: SparkSession
    path: str
    batch_size: int | None = None

    def create(self) -> "MessageFolder":
        """Create the folder if it is missing, so that streams can start before the first message."""
        Folder(self.spark, self.path).create()
        return self

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, schemas.MESSAGES, self.batch_size)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with IDs greater than all existing ones. Concurrent publishers are not supported."""
        messages.select(
            (F.monotonically_increasing_id() + self._last_id() + 1).alias("message_id"),
            F.current_timestamp().alias("appended_at"),
            F.col("message").cast("binary").alias("payload"),
        ).write.options(**MESSAGE_FILE_OPTIONS).mode("append").parquet(self.path)

    def _last_id(self) -> int:
        """Return the max ID and persist it, so the next scan can skip older files using Parquet statistics."""
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            return 0
        saved_id = int(folder.try_read_text(_KNOWN_ID) or 0)
        max_id = (
            self.read()
            .filter(F.col("message_id") > saved_id)
            .agg(F.max("message_id"))
            .first()[0]
            or saved_id
        )
        folder.overwrite_text(_KNOWN_ID, str(max_id))
        return max_id


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` unchanged."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    batch_size: int | None = None

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with at-least-once delivery: a retried task resends its messages."""
        records = messages.select(F.col("message").alias("value"))
        records.write.save(format="kafka", mode="append", **self.write_options())

    def read_options(self) -> dict[str, str]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        if self.batch_size:
            subscription["maxOffsetsPerTrigger"] = str(self.batch_size)
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID encodes offset and partition, so it is stable and unique."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def open_topic(
    spark: SparkSession,
    location: str,
    batch_size: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Open ``kafka://host:port[,host:port]/topic`` as a Kafka topic, and any other location as a message folder."""
    if not location.startswith(_KAFKA_PREFIX):
        if kafka_options:
            raise ValueError("a message folder takes no Kafka options")
        return MessageFolder(spark, location, batch_size)
    servers, _, name = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
    return KafkaTopic(spark, servers, name, dict(kafka_options or {}), batch_size)
