"""Message topics backed by Kafka or by a directory of Parquet files that emulates it.

Both return messages with the columns of ``schemas.ENVELOPE_SCHEMA``, so jobs are independent of the backend.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tillvoice.operators.frames import create_local_df
from tillvoice.schemas import BINARY, ENVELOPE_SCHEMA, INT, LONG, STRING, build_schema
from tillvoice.sources.folders import Folder

Offsets = Mapping[int, int]

HEADERS_TYPE = ArrayType(build_schema(key=STRING, value=BINARY))
_STORAGE_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField("headers", HEADERS_TYPE)])

_KAFKA_COLUMN_MAPPING = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}
_KAFKA_EARLIEST_OFFSET = -2
# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    def read(self, after_offsets: Offsets | None = None) -> DataFrame:
        """Batch-read up to the latest offsets, starting each partition after ``after_offsets`` if given."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the earliest offsets."""

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish rows of topic, msg_value, msg_timestamp and headers as a batch identified by ``delivery_id``."""

    def has_delivery(self, delivery_id: str) -> bool:
        """Return whether the batch with this delivery ID is known to have been published."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as compressed Parquet files. Each batch is published atomically as a numbered directory."""

    spark: SparkSession
    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, after_offsets: Offsets | None = None) -> DataFrame:
        messages = self.spark.read.schema(_STORAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return filter_after_offsets(messages, after_offsets)

    def stream(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        reader = self.spark.readStream.schema(_STORAGE_SCHEMA).options(
            **self.stream_options
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish a batch with one topic partition per write task. Offsets increase across batches."""
        folder = Folder(self.spark, self.path)
        latest_dir = folder.last_name("[0-9]*-*")
        sequence_number = int(latest_dir.partition("-")[0]) + 1 if latest_dir else 0
        row_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK
        envelope_df = messages.withColumns(
            {
                "msg_partition": F.spark_partition_id(),
                "msg_offset": row_in_task + sequence_number * _ROWS_PER_TASK,
                "msg_key": F.lit(None).cast("binary"),
                "timestamp_type": F.lit(0),
            }
        )
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        envelope_df.select(*_STORAGE_SCHEMA.names).write.parquet(
            f"{folder.path}/{staging_dir}", compression="zstd"
        )
        folder.rename(
            staging_dir, f"{sequence_number:09d}-{delivery_id or uuid.uuid4().hex}"
        )

    def has_delivery(self, delivery_id: str) -> bool:
        return (
            Folder(self.spark, self.path).last_name(f"{'[0-9]' * 9}-{delivery_id}")
            is not None
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the spark-sql-kafka-0-10 package on the classpath.

    With ``partition_count``, a resumed batch read seeks to the stored offsets. Without it, the read starts at
    the earliest offsets and filters out processed messages, because ``startingOffsets`` must list every partition.
    """

    spark: SparkSession
    servers: str
    name: str
    partition_count: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, after_offsets: Offsets | None = None) -> dict[str, str]:
        starting_offsets = "earliest"
        if after_offsets and self.partition_count:
            defaults = dict.fromkeys(
                range(self.partition_count), _KAFKA_EARLIEST_OFFSET
            )
            starting_offsets = json.dumps(
                {
                    self.name: defaults
                    | {p: offset + 1 for p, offset in after_offsets.items()}
                }
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            **self.options,
        }

    def read(self, after_offsets: Offsets | None = None) -> DataFrame:
        records = (
            self.spark.read.format("kafka")
            .options(**self.read_options(after_offsets))
            .load()
        )
        return filter_after_offsets(from_kafka_records(records), after_offsets)

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish with at-least-once delivery; the silver layer deduplicates retries. Kafka assigns the timestamps."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "gzip",
            **self.options,
        }
        records = messages.select(F.col("msg_value").alias("value"), "headers")
        records.write.format("kafka").options(topic=self.name, **options).save()

    def has_delivery(self, delivery_id: str) -> bool:
        return False


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the envelope schema, keeping their headers."""
    return records.withColumnsRenamed(_KAFKA_COLUMN_MAPPING).select(
        *_STORAGE_SCHEMA.names
    )


def get_header_value(name: str) -> Column:
    """Return the value of a message header as a string, or null if the header is missing."""
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return F.get(matching_headers, 0)["value"].cast("string")


def get_max_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the maximum offset of each partition."""
    return dict(messages.groupBy("msg_partition").agg(F.max("msg_offset")).collect())


def filter_after_offsets(messages: DataFrame, offsets: Offsets | None) -> DataFrame:
    """Return the messages after the given offsets. Partitions missing from ``offsets`` are returned in full."""
    if not offsets:
        return messages
    # This coarse predicate is pushed down to the Parquet scan, which can then skip old batches.
    pushdown_filter = (F.col("msg_offset") > min(offsets.values())) | ~F.col(
        "msg_partition"
    ).isin(*offsets)
    return _join_on_offsets(messages.filter(pushdown_filter), offsets, "anti")


def filter_through_offsets(messages: DataFrame, offsets: Offsets) -> DataFrame:
    """Return the messages up to and including the given offsets."""
    return _join_on_offsets(messages, offsets, "semi")


def get_messages_as_of(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each partition's messages up to and including the last one timestamped before ``cutoff``."""
    return filter_through_offsets(
        messages, get_max_offsets(messages.filter(F.col("msg_timestamp") < cutoff))
    )


def _join_on_offsets(messages: DataFrame, offsets: Offsets, how: str) -> DataFrame:
    offsets_df = create_local_df(
        messages.sparkSession,
        offsets.items(),
        build_schema(partition=INT, reached=LONG),
    )
    join_condition = (F.col("msg_partition") == F.col("partition")) & (
        F.col("msg_offset") <= F.col("reached")
    )
    return messages.join(offsets_df, join_condition, how)
