"""Streaming complaint monitors: sliding-window counts, sessionization and defect alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers.bronze import decode
from tillvoice.layers.labels import is_defect, is_negative, with_labels
from tillvoice.layers.silver import has_enough_text
from tillvoice.operators.frames import null_safe_join
from tillvoice.operators.time_windows import MICROSECOND, merge_sessions
from tillvoice.schemas import TWEETS
from tillvoice.sources.lake import Lake, CommitMetadata, Table
from tillvoice.sources.merge import merging
from tillvoice.sources.scratch import materialised
from tillvoice.streaming.sinks import stream_to_table

HOURLY_COMPLAINTS_TABLE = "live.hourly_complaints"
COMPLAINT_SESSIONS_TABLE = "live.complaint_sessions"
DEFECT_ALERTS_TABLE = "live.defect_alerts"

SESSION_GAP = timedelta(minutes=30)


def _decode_and_label_tweets(messages: DataFrame, rules: KeywordRules) -> DataFrame:
    return with_labels(decode(messages, TWEETS).filter(has_enough_text()), rules)


def stream_hourly_complaints(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> StreamingQuery:
    """Count messages per complaint category in one-hour windows that slide every 15 minutes.

    There is no watermark, so late messages are never dropped, but state grows by 96 rows per category per day.
    """
    counts_df = (
        _decode_and_label_tweets(messages, rules)
        .groupBy(
            F.window("kafka_timestamp", "1 hour", "15 minutes"), "complaint_category"
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_negative()).alias("negative_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "complaint_category",
            "message_count",
            "negative_count",
        )
    )

    def write_batch(
        table: Table, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with (
            materialised(batch_df.hint("rebalance"), "window-batch") as updates_df,
            merging(table, updates_df, ["window_start", "complaint_category"]) as merge,
        ):
            merge.upsert(updates_df, metadata)

    return stream_to_table(
        counts_df,
        lake,
        HOURLY_COMPLAINTS_TABLE,
        every,
        write_batch,
        output_mode="update",
    )


def stream_complaint_sessions(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each author's messages, ending a session after inactivity longer than ``gap``.

    A late message can merge two stored sessions, which Spark's session windows could report only by
    re-emitting all sessions. Instead, each micro-batch is merged with the stored sessions within ``gap`` of it.
    """
    intervals_df = (
        _decode_and_label_tweets(messages, rules)
        .filter(F.col("author_id").isNotNull())
        .select(
            "author_id",
            F.col("kafka_timestamp").alias("first_time"),
            F.col("kafka_timestamp").alias("last_time"),
            F.lit(1).cast("long").alias("message_count"),
            is_negative().cast("long").alias("negative_count"),
        )
    )

    def sessionize(df: DataFrame) -> DataFrame:
        return merge_sessions(
            df, "author_id", gap, sums=["message_count", "negative_count"]
        )

    def write_batch(
        table: Table, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with materialised(sessionize(batch_df), "session-batch") as new_df:
            # This bound is pushed down to the scan, which can then skip the files of older sessions.
            cutoff_micros = (
                new_df.agg(F.min(F.unix_micros("first_time"))).first()[0] or 0
            ) - gap // MICROSECOND

            def find_sessions_within_gap(existing_df: DataFrame) -> DataFrame:
                gaps = [
                    F.unix_micros(later["first_time"])
                    - F.unix_micros(earlier["last_time"])
                    for earlier, later in ((existing_df, new_df), (new_df, existing_df))
                ]
                join_condition = (existing_df["author_id"] == new_df["author_id"]) & (
                    F.greatest(*gaps) <= gap // MICROSECOND
                )
                recent_df = existing_df.filter(
                    F.col("last_time") >= F.timestamp_micros(F.lit(cutoff_micros))
                )
                return recent_df.join(new_df, join_condition, "semi")

            with merging(
                table, new_df, ["author_id", "first_time"], find_sessions_within_gap
            ) as merge:
                merge.replace_with(
                    (
                        sessionize(merge.matched.union(new_df))
                        if merge.has_matches
                        else new_df
                    ),
                    metadata,
                )

    return stream_to_table(
        intervals_df, lake, COMPLAINT_SESSIONS_TABLE, every, write_batch
    )


def stream_defect_alerts(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> StreamingQuery:
    """Append one alert per negative defect tweet, deduplicated by tweet ID and text with no time limit.

    Alerts are deduplicated against the target table, so the stream is stateless. Partial aggregation collapses
    bursts of duplicates before the shuffle, and only the distinct keys of a micro-batch are looked up.
    """
    dedup_keys = ["tweet_id", "text"]
    defects_df = _decode_and_label_tweets(messages, rules).filter(
        F.col("tweet_id").isNotNull() & is_defect() & is_negative()
    )

    def write_batch(
        table: Table, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with (
            materialised(batch_df.distinct(), "alert-batch") as alerts_df,
            merging(table, alerts_df, dedup_keys) as merge,
        ):
            merge.upsert(
                null_safe_join(
                    alerts_df, merge.matched.select(*dedup_keys), dedup_keys, "anti"
                ),
                metadata,
            )

    return stream_to_table(
        defects_df.select(*dedup_keys, "product_category"),
        lake,
        DEFECT_ALERTS_TABLE,
        every,
        write_batch,
    )
