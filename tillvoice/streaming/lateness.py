"""Detect late (out-of-order) messages in a topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvoice.operators.frames import create_local_df
from tillvoice.operators.time_windows import MICROSECOND
from tillvoice.schemas import INT, LONG, POSITION_COLUMNS, build_schema
from tillvoice.sources.lake import Lake, CommitMetadata, Table
from tillvoice.streaming.sinks import stream_to_table

LATE_MESSAGES_TABLE = "live.late_messages"

LATENESS_TOLERANCE = timedelta(hours=1)
OFFSET_BLOCK_BITS = 16

# Per-partition high watermark: the maximum offset and maximum timestamp (in microseconds) seen so far.
_WATERMARK_SCHEMA = build_schema(msg_partition=INT, msg_offset=LONG, micros=LONG)


def stream_late_messages(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamingQuery:
    """Append each message that is more than ``tolerance`` older than a preceding message in its partition.

    The only state is one watermark per partition, committed atomically with the rows. Micro-batches must
    consume each partition in offset order, as they do from Kafka; otherwise the query fails.
    """

    def write_batch(
        table: Table, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        snapshot = table.current()
        watermarks = snapshot.notes.get("marks", [])
        combined_df = create_local_df(
            lake.spark, watermarks, _WATERMARK_SCHEMA
        ).unionByName(batch_df)
        snapshot.amend(
            _find_late_messages(combined_df, tolerance),
            notes={**metadata, "marks": _advance_watermarks(watermarks, batch_df)},
        ).commit()

    timestamps_df = messages.select(
        *POSITION_COLUMNS, F.unix_micros("msg_timestamp").alias("micros")
    )
    return stream_to_table(timestamps_df, lake, LATE_MESSAGES_TABLE, every, write_batch)


def _advance_watermarks(
    watermarks: list[list[int]], batch_df: DataFrame
) -> list[list[int]]:
    by_partition = {
        partition: (offset, micros) for partition, offset, micros in watermarks
    }
    bounds_df = batch_df.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset"), F.max("micros")
    )
    for partition, min_offset, max_offset, max_micros in bounds_df.collect():
        prev_offset, prev_micros = by_partition.get(
            partition, (min_offset - 1, max_micros)
        )
        if min_offset <= prev_offset:
            raise ValueError(
                f"partition {partition} went back from offset {prev_offset} to {min_offset}"
            )
        by_partition[partition] = (max_offset, max(prev_micros, max_micros))
    return [
        [partition, *watermark] for partition, watermark in sorted(by_partition.items())
    ]


def _find_late_messages(df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the messages that lag their partition's running maximum timestamp by more than ``tolerance``.

    Partitions may be heavily skewed, so the running maximum is computed in blocks of offsets.
    """
    blocks_df = df.withColumn("block", F.shiftright("msg_offset", OFFSET_BLOCK_BITS))
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy("msg_partition")
        .orderBy("block")
        .rowsBetween(*preceding_frame)
    )
    in_block_window = (
        Window.partitionBy("msg_partition", "block")
        .orderBy("msg_offset")
        .rowsBetween(*preceding_frame)
    )
    prior_blocks_max_df = (
        blocks_df.groupBy("msg_partition", "block")
        .agg(F.max("micros").alias("peak"))
        .select(
            "msg_partition",
            "block",
            F.max("peak").over(cross_block_window).alias("carried"),
        )
    )
    return (
        blocks_df.join(prior_blocks_max_df, ["msg_partition", "block"])
        .withColumn(
            "mark", F.greatest("carried", F.max("micros").over(in_block_window))
        )
        .filter(F.col("mark") - F.col("micros") > tolerance // MICROSECOND)
        .select(
            *POSITION_COLUMNS,
            F.timestamp_micros("micros").alias("msg_timestamp"),
            F.timestamp_micros("mark").alias("high_mark"),
            F.expr("(mark - micros) div 1000000").alias("late_seconds"),
        )
    )
