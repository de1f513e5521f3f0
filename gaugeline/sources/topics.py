"""Message sources and sinks: Kafka topics, file-based topics and the console.

Jobs read *records*: ``record_id``, ``partition_no``, ``msg_key``, ``payload``, ``received_at``,
``origin`` and ``complete_until``. ``received_at`` and ``record_id`` together identify a record.
Jobs write *messages*: ``msg_key``, ``payload`` and optionally ``origin``, a header that identifies
the message's source record.
"""

from __future__ import annotations

import math
import re
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
)

from gaugeline.functions.payloads import OUTBOUND_JSON
from gaugeline.session import get_settings_by_prefix
from gaugeline.settings import Run
from gaugeline.sources.feeds import COMPLETE_UNTIL, ReplayFeed
from gaugeline.sources.tables import SCHEMAS

# Default topic names, which jobs can override.
SENSOR_INPUT_TOPIC = "iot-sensor-payloads"
SENSOR_OUTPUT_TOPIC = "sensors-clean-metrics"
SENSOR_DEAD_LETTER_TOPIC = "sensors-dead-letter"
DEVICE_INPUT_TOPIC = "iot-sensor-stream"
DEVICE_DEAD_LETTER_TOPIC = "dead-letter-queue"
CONSOLE_SINK_NAME = "console"

# Session settings with this prefix are passed to the Kafka connector as options.
KAFKA_OPTION_PREFIX = "spark.gaugeline.broker."

ORIGIN_TYPE = "struct<record_id bigint, partition_no int, received_at timestamp>"
RECORD_SCHEMA = f"{SCHEMAS['sensor_messages']}, origin {ORIGIN_TYPE}"

_BROKER_LIST_PATTERN = re.compile(r"[^/,\s]+:\d+(,\s*[^/,\s]+:\d+)*")
_OFFSET_BITS = 48


class MessageSink(Protocol):
    """A destination for a job's output messages."""

    def send(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish one batch; ``batch_name`` is stable across retries."""


class Topic(MessageSink, Protocol):
    """A sink whose messages can be read back as records."""

    def subscribe(self, run: Run) -> DataFrame:
        """Read the records as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Read the retained records as a batch DataFrame."""


class FolderTopic(ReplayFeed):
    """A file-based topic. Publishing is idempotent across batch retries."""

    def __init__(
        self, spark: SparkSession, path: str, batch_rows: float = math.inf
    ) -> None:
        super().__init__(spark, path, RECORD_SCHEMA, "record_id", batch_rows)

    def send(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish one batch, giving its records unique IDs and the same ``received_at``."""
        envelope = {
            "record_id": monotonically_increasing_id(),
            "partition_no": spark_partition_id(),
            "received_at": lit(datetime.now(UTC)),
        }
        records = messages.withColumns(envelope).withColumn(
            COMPLETE_UNTIL, col("received_at")
        )
        self.append(records, batch_name)


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the Spark Kafka connector.

    The topic should be configured to use broker timestamps (``LogAppendTime``).
    """

    def __init__(self, spark: SparkSession, brokers: str, name: str) -> None:
        self.spark, self.name = spark, name
        self.options = {"kafka.bootstrap.servers": brokers}
        self.options |= get_settings_by_prefix(spark, KAFKA_OPTION_PREFIX)

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for reading from ``starting_offsets``.

        Each batch reads every partition to its latest offset, which keeps their timestamps
        aligned. If the session caps batches with ``maxOffsetsPerTrigger``, set
        ``LatenessPolicy.partitions`` for the job.
        """
        subscription = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        return self.options | subscription

    def subscribe(self, run: Run) -> DataFrame:
        """Read the records as a streaming DataFrame."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(run.start)
        )
        return from_kafka_rows(reader.load())

    def read(self) -> DataFrame:
        """Read the retained records as a batch DataFrame."""
        reader = self.spark.read.format("kafka").options(
            **self.read_options("earliest")
        )
        return from_kafka_rows(reader.load())

    def send(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Publish one batch. Kafka cannot detect a retried batch, so ``batch_name`` is unused."""
        writer = to_kafka_rows(messages).write.format("kafka")
        writer.options(**self.options, topic=self.name).mode("append").save()


class ConsoleSink:
    """A sink that prints messages instead of publishing them."""

    def send(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Print one batch."""
        string_columns = [col(name).cast("string") for name in ("msg_key", "payload")]
        print_batch(messages.select(*string_columns), batch_name)


def print_batch(df: DataFrame, batch_name: str | None) -> None:
    """Print the first rows of a batch to the console, for debugging."""
    print(f"Batch: {batch_name}")
    df.show(truncate=False)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from the Kafka source schema to records."""
    header = get(F.filter("headers", lambda header: header.key == "origin"), 0)["value"]
    partition = col("partition")
    return kafka_df.select(
        (shiftleft(partition.cast("bigint"), _OFFSET_BITS) + col("offset")).alias(
            "record_id"
        ),
        partition.alias("partition_no"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("received_at"),
        from_json(header.cast("string"), ORIGIN_TYPE, OUTBOUND_JSON).alias("origin"),
        col("timestamp").alias(COMPLETE_UNTIL),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    columns = [col("msg_key").alias("key"), col("payload").alias("value")]
    if "origin" in messages.columns:
        value = to_json("origin", OUTBOUND_JSON).cast("binary").alias("value")
        columns.append(
            array(struct(lit("origin").alias("key"), value)).alias("headers")
        )
    return messages.select(*columns)


def open_topic(spark: SparkSession, address: str, name: str) -> Topic:
    """Open topic ``name`` at ``address``, either a list of ``host:port`` brokers or a directory."""
    if _BROKER_LIST_PATTERN.fullmatch(address):
        return KafkaTopic(spark, address, name)
    return FolderTopic(spark, f"{address}/{name}")


def open_sink(spark: SparkSession, address: str, name: str) -> MessageSink:
    """Open a topic as in ``open_topic``, or a console sink if ``name`` is ``console``."""
    return (
        ConsoleSink() if name == CONSOLE_SINK_NAME else open_topic(spark, address, name)
    )
