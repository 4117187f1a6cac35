"""Kafka- and file-backed order lifecycle topics, read as ``(msg_offset, received_at, value)``."""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from doorstep import schemas
from doorstep.sources.files import Folder

StartingPosition = Literal["latest", "earliest"]

_MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, starting from the earliest offset."""

    def stream(
        self, spark: SparkSession, position: StartingPosition, checkpoint: str
    ) -> DataFrame:
        """Read messages as a stream. ``position`` applies only when ``checkpoint`` is new."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Messages must be keyed by order id to preserve their ordering.
    """

    bootstrap_servers: str
    name: str
    max_batch_messages: int = 50_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(self.records(spark))

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all retained records from all partitions, in the Kafka connector's schema."""
        return spark.read.load(format="kafka", **self.source_options("earliest"))

    def stream(
        self, spark: SparkSession, position: StartingPosition, checkpoint: str
    ) -> DataFrame:
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", self.max_batch_messages
        )
        return from_kafka_records(
            reader.load(format="kafka", **self.source_options(position))
        )

    def send(self, messages: DataFrame) -> None:
        """Publish each row's ``value``, keyed by its ``order_id``."""
        records = messages.select(F.col("order_id").alias("key"), "value")
        writer = records.write.option("kafka.bootstrap.servers", self.bootstrap_servers)
        writer.save(format="kafka", topic=self.name)

    def source_options(self, position: StartingPosition) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": position,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, which a producer appends with increasing offsets."""

    path: str
    # Optional micro-batch size limit. Files are read oldest first, at least one per batch.
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(
        self, spark: SparkSession, position: StartingPosition, checkpoint: str
    ) -> DataFrame:
        reader = spark.readStream
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        messages = self._load(reader)
        last_offset, last_arrival = self._backlog_end(
            spark, position, Folder(spark, checkpoint)
        )
        if last_offset is None:
            return messages
        arrived_after_backlog = F.col("received_at") > F.timestamp_micros(
            F.lit(last_arrival)
        )
        return messages.filter(
            (F.col("msg_offset") > last_offset) | arrived_after_backlog
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        messages = reader.schema(schemas.MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.select(schemas.MESSAGE.names)

    def _backlog_end(
        self, spark: SparkSession, position: str, checkpoint: Folder
    ) -> list:
        """Return the last offset and arrival time to skip, as checkpointed on the first start."""
        file_name = "backlog_end.json"
        if not checkpoint.exists(file_name):
            backlog_end = None, None
            if position == "latest":
                max_exprs = [F.max("msg_offset"), F.max(F.unix_micros("received_at"))]
                backlog_end = self.read(spark).agg(*max_exprs).first()
            checkpoint.create_json(file_name, backlog_end)
        return checkpoint.read_json(file_name)


class LinesTopic(FolderTopic):
    """A topic backed by JSON Lines files, as written by republishing.

    Lines are unordered. The offset is a hash of the message text and the arrival time is the file's
    modification time, so this suits jobs that don't depend on message ordering, such as stitching.
    """

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.path, recursiveFileLookup=True).select(
            F.xxhash64("value").alias("msg_offset"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "value",
        )


def topic_at(address: str) -> Topic:
    """Resolve ``kafka://HOST:PORT/NAME``, ``lines:FOLDER`` or a Parquet folder path to a topic."""
    if address.startswith("lines:"):
        return LinesTopic(address.removeprefix("lines:"))
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"{address} is not of the form kafka://HOST:PORT/NAME")
    return KafkaTopic(servers, name)


@dataclass(frozen=True)
class OffsetSpan:
    """The count and the minimum and maximum offsets of a set of messages."""

    messages: int
    first: int | None
    last: int | None

    @classmethod
    def of(cls, messages: DataFrame) -> "OffsetSpan":
        return cls(
            *messages.agg(
                F.count("*"), F.min("msg_offset"), F.max("msg_offset")
            ).first()
        )

    def ranges(self, num_buckets: int) -> Column:
        """Return a message's zero-based bucket among ``num_buckets`` equal-width offset ranges."""
        bucket = F.width_bucket(
            "msg_offset", F.lit(self.first or 0), F.lit(self.last or 0), num_buckets
        )
        return F.least(bucket, F.lit(num_buckets)) - 1


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``msg_offset`` encodes both partition and offset, preserving ordering within each partition.
    """
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string"),
    )
