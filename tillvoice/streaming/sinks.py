"""Idempotent ``foreachBatch`` sinks that write to lake tables exactly once.

After a failure, Spark replays the last micro-batch. Each table records the batch ID in the same commit
as the data, so an already committed batch is skipped. A stream also compacts its tables periodically,
because no other writer may do so while it is running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillvoice.sources.lake import Lake, CommitMetadata, Table

BatchWriter = Callable[[Table, DataFrame, CommitMetadata], object]

BATCHES_PER_COMPACTION = 50


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch by its query ID and batch ID.

    The query ID is tied to the checkpoint, so batches from a fresh checkpoint are not mistaken for retries.
    """

    stream_id: str
    number: int

    def apply_once(
        self, table: Table, rows: DataFrame, write_fn: BatchWriter = Table.append
    ) -> bool:
        """Write the rows unless this micro-batch is already committed to the table. Return whether they were written."""
        metadata_key = f"stream {self.stream_id}"
        if (snapshot := table.current()).notes.get(metadata_key, -1) >= self.number:
            snapshot.show_in_catalog()
            return False
        write_fn(table, rows, {metadata_key: self.number})
        if (self.number + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact()
        return True


def start_foreach_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the lake's checkpoint for ``name`` if it exists.

    ``every`` is the trigger interval, such as '1 minute'. If set, the query runs until stopped;
    otherwise it processes the available data and terminates.
    """

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(rows, MicroBatch(query_id or name, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    return writer.option("checkpointLocation", lake.path(f"checkpoints.{name}")).start()


def stream_to_table(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    every: str | None,
    write_fn: BatchWriter = Table.append,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to a single table, appending by default."""
    table = lake.table(name)

    def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
        if not batch.apply_once(table, rows, write_fn):
            # Stateful operators commit their state only when their output is consumed.
            rows.write.format("noop").mode("append").save()

    return start_foreach_batch(stream_df, lake, name, process_batch, every, output_mode)
