"""Replay archived messages or files through a streaming job in chunks.

The job is stopped after each chunk and restarted from its checkpoint. This bounds the micro-batch size
when replaying years of history and exercises recovery on real data. Rows are replayed unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvoice.operators.frames import create_local_df
from tillvoice.session import run_concurrently
from tillvoice.sources.folders import Folder
from tillvoice.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class ReplayArchive:
    """Archived rows, with ``lane`` naming the partition column and ``position`` giving each partition's arrival order."""

    rows: DataFrame
    lane: str
    position: Column

    @classmethod
    def of_topic(cls, messages: DataFrame) -> ReplayArchive:
        return cls(messages, "msg_partition", F.col("msg_offset"))

    @classmethod
    def of_files(cls, files: DataFrame) -> ReplayArchive:
        return cls(files, "feed", F.unix_seconds("arrived_at"))

    def split(self, num_chunks: int) -> Folder:
        """Split each partition into equal ``position`` ranges and write them to a new directory as ``leg=<n>``."""
        spark = self.rows.sparkSession
        bounds_df = self.rows.groupBy(self.lane).agg(
            F.min(self.position).alias("_first"), F.max(self.position).alias("_last")
        )
        # Collect only one row per partition, as Spark does for topic offsets. The known size allows a broadcast join.
        bounds_df = create_local_df(spark, bounds_df.collect(), bounds_df.schema)
        relative_position = (self.position - F.col("_first")) / (
            F.col("_last") - F.col("_first") + 1.0
        )
        chunk_id = F.least(
            F.floor(relative_position * num_chunks), F.lit(num_chunks - 1)
        ).alias("leg")
        folder = Folder(spark, new_scratch_path(spark, "replay"))
        chunked_df = self.rows.join(bounds_df, self.lane).select(
            *self.rows.columns, chunk_id
        )
        chunked_df.write.partitionBy("leg").parquet(folder.path)
        return folder


def replay(
    start_job: Callable[..., StreamingQuery],
    *archives: ReplayArchive,
    num_chunks: int = 2,
) -> None:
    """Deliver each chunk in turn, call ``start_job`` with one stream per archive, and await its termination."""
    spark = archives[0].rows.sparkSession
    folders = run_concurrently(
        spark, lambda archive: archive.split(num_chunks), archives
    )
    streams = []
    for archive, folder in zip(archives, folders, strict=True):
        if not folder.has("leg=0"):
            # Trigger one micro-batch even for an empty archive, so that the job creates its tables.
            archive.rows.write.parquet(f"{folder.path}/leg=0")
        input_dir = Folder(spark, f"{folder.path}/inbox")
        input_dir.create()
        streams.append(
            spark.readStream.schema(archive.rows.schema).parquet(
                input_dir.path, recursiveFileLookup=True
            )
        )

    for chunk_id in range(num_chunks):
        for folder in folders:
            if folder.has(f"leg={chunk_id}"):
                folder.rename(f"leg={chunk_id}", f"inbox/{chunk_id}")
        start_job(*streams).awaitTermination()
