"""Incrementally update the topics and the bronze, silver and gold tables as files and messages arrive.

These jobs use no watermark, so corrections are applied however late they arrive. The silver tables
already hold the current row for each key, so nothing is kept in Spark's state store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers import gold
from tillvoice.layers.bronze import decode
from tillvoice.plans.build import BRONZE_VERSION_KEY
from tillvoice.plans.merges import merge_sales, merge_tweets
from tillvoice.plans.publish import (
    build_outgoing_messages,
    get_quarantine_table,
    select_invalid_records,
    classify_records,
)
from tillvoice.schemas import POSITION_COLUMNS, SALES, TWEETS, Feed
from tillvoice.session import run_concurrently
from tillvoice.sources.lake import Lake, Table
from tillvoice.sources.scratch import materialised
from tillvoice.sources.topics import Topic
from tillvoice.streaming import totals
from tillvoice.streaming.sinks import (
    BatchWriter,
    MicroBatch,
    start_foreach_batch,
    stream_to_table,
)


def stream_files(
    records: DataFrame, feed: Feed, topic: Topic, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish valid records from incoming CSV files and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        delivery_id = f"{batch.stream_id}-{batch.number}"
        with materialised(batch_df, "file-batch") as classified_df:
            if not topic.has_delivery(delivery_id):
                topic.publish(build_outgoing_messages(classified_df, feed), delivery_id)
            batch.apply_once(
                get_quarantine_table(lake, feed),
                select_invalid_records(classified_df, feed),
            )

    return start_foreach_batch(
        classify_records(records, feed),
        lake,
        f"files.{feed.name}",
        process_batch,
        every,
    )


def stream_bronze_sales(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append one bronze order line per message, including its partition and offset."""
    return stream_to_table(
        decode(messages, SALES, keep=POSITION_COLUMNS), lake, "bronze.sales", every
    )


def stream_bronze_tweets(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append one bronze tweet per message, including its partition and offset."""
    return stream_to_table(
        decode(messages, TWEETS, keep=POSITION_COLUMNS), lake, "bronze.tweets", every
    )


def stream_silver_sales(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge messages into silver sales so that it matches a full rebuild from all messages so far."""
    return stream_to_table(
        decode(messages, SALES), lake, "silver.sales", every, _make_sales_merger(lake)
    )


def stream_silver_tweets(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> StreamingQuery:
    """Merge messages into silver tweets so that it matches a full rebuild from all messages so far."""
    return stream_to_table(
        decode(messages, TWEETS),
        lake,
        "silver.tweets",
        every,
        partial(merge_tweets, rules=rules),
    )


def stream_sales_vs_complaints(
    sales: DataFrame,
    tweets: DataFrame,
    lake: Lake,
    every: str | None = None,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> StreamingQuery:
    """Update both silver tables and the main gold table from the sales and tweet topics.

    Gold is updated incrementally from each micro-batch's changes to silver; see ``totals``.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def merge_and_aggregate(feed: Feed) -> DataFrame:
            table = lake.table(f"silver.{feed.name}")
            decoded_df = decode(batch_df.filter(F.col("feed") == feed.name), feed)
            if feed is SALES:
                batch.apply_once(table, decoded_df, _make_sales_merger(lake))
                return totals.sold_by_category(lake)
            batch.apply_once(table, decoded_df, partial(merge_tweets, rules=rules))
            return totals.aggregate_complaints_by_category(lake)

        comparison_df = gold.compare_categories(
            *run_concurrently(lake.spark, merge_and_aggregate, [SALES, TWEETS])
        )
        batch.apply_once(
            lake.table("gold.sales_vs_complaints"), comparison_df, Table.overwrite
        )

    def tag_with_feed(messages: DataFrame, feed: Feed) -> DataFrame:
        return messages.select(
            F.lit(feed.name).alias("feed"), "msg_value", "msg_timestamp"
        )

    combined_df = tag_with_feed(sales, SALES).union(tag_with_feed(tweets, TWEETS))
    return start_foreach_batch(
        combined_df, lake, "gold.sales_vs_complaints", process_batch, every
    )


def _make_sales_merger(lake: Lake) -> BatchWriter:
    """Return a batch writer that merges into silver sales.

    A stream may resume from a batch build, whose raw order lines are available only in bronze.
    """
    bronze_version = lake.table("silver.sales").current().notes.get(BRONZE_VERSION_KEY)
    return partial(
        merge_sales,
        built_from=(
            lake.table("bronze.sales").version(bronze_version).read()
            if bronze_version
            else None
        ),
    )
