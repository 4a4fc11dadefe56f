"""Streaming job queries, replayed over the retained topics and files with a stop and restart midway."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvoice.plans.merges import RAW_VALUES_COLUMN
from tillvoice.plans.publish import get_quarantine_table
from tillvoice.queries.inputs import create_lake
from tillvoice.reports.runs import sales_file_outcomes
from tillvoice.schemas import SALES
from tillvoice.sources.csv_files import unpack_archive
from tillvoice.sources.dataset import read_table
from tillvoice.sources.topics import FolderTopic
from tillvoice.streaming import lateness, layers, mentions, monitors
from tillvoice.streaming.replay import ReplayArchive, replay


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales files as they arrive and report per-file outcomes from the topic and quarantine table."""
    lake = create_lake(spark)
    topic = FolderTopic(spark, lake.path(f"messages.{SALES.topic}"))
    archive = ReplayArchive.of_files(
        read_table(spark, data_dir, "csv_drops").filter(F.col("feed") == SALES.name)
    )
    replay(
        lambda files: layers.stream_files(
            unpack_archive(files, SALES), SALES, topic, lake
        ),
        archive,
    )
    return sales_file_outcomes(topic.read(), get_quarantine_table(lake, SALES).read())


def stream_bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales topic into bronze and return the table."""
    return _replay_stream(
        spark, data_dir, layers.stream_bronze_sales, ["order_topic"], "bronze.sales"
    )


def stream_bronze_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tweet topic into bronze and return the table."""
    return _replay_stream(
        spark, data_dir, layers.stream_bronze_tweets, ["tweet_topic"], "bronze.tweets"
    )


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into silver, upserting corrections as they arrive, and return the table."""
    silver_df = _replay_stream(
        spark, data_dir, layers.stream_silver_sales, ["order_topic"], "silver.sales"
    )
    return silver_df.drop(RAW_VALUES_COLUMN)


def stream_silver_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tweets into silver, labelling and deduplicating them as they arrive, and return the table."""
    return _replay_stream(
        spark, data_dir, layers.stream_silver_tweets, ["tweet_topic"], "silver.tweets"
    )


def stream_sales_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update the main gold table from both topics and return it."""
    job = layers.stream_sales_vs_complaints
    return _replay_stream(
        spark, data_dir, job, ["order_topic", "tweet_topic"], "gold.sales_vs_complaints"
    )


def stream_hourly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaint volume over one-hour sliding windows."""
    job = monitors.stream_hourly_complaints
    return _replay_stream(
        spark, data_dir, job, ["tweet_topic"], monitors.HOURLY_COMPLAINTS_TABLE
    )


def stream_complaint_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's messages into sessions."""
    job = monitors.stream_complaint_sessions
    return _replay_stream(
        spark, data_dir, job, ["tweet_topic"], monitors.COMPLAINT_SESSIONS_TABLE
    )


def stream_defect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for negative defect tweets, deduplicated by tweet and text."""
    return _replay_stream(
        spark,
        data_dir,
        monitors.stream_defect_alerts,
        ["tweet_topic"],
        monitors.DEFECT_ALERTS_TABLE,
    )


def stream_order_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tweet messages to the cited order's sales messages from the preceding week."""
    job = mentions.stream_order_mentions
    return _replay_stream(
        spark,
        data_dir,
        job,
        ["order_topic", "tweet_topic"],
        mentions.ORDER_MENTIONS_TABLE,
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales messages that lag more than an hour behind their partition."""
    return _replay_stream(
        spark,
        data_dir,
        lateness.stream_late_messages,
        ["order_topic"],
        lateness.LATE_MESSAGES_TABLE,
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    topic_tables: list[str],
    output_table: str,
) -> DataFrame:
    lake = create_lake(spark)
    replay(
        partial(job, lake=lake),
        *(
            ReplayArchive.of_topic(read_table(spark, data_dir, name))
            for name in topic_tables
        ),
    )
    return lake.read(output_table)
