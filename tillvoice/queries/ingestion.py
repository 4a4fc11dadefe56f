"""Ingestion queries: publish CSV files and exports to topics, and load topics into bronze."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillvoice.layers.bronze import decode
from tillvoice.plans import load, publish
from tillvoice.queries.inputs import landed_orders, create_lake, topics
from tillvoice.reports import runs
from tillvoice.schemas import FEEDS, SALES, STRING, TWEETS, Feed
from tillvoice.session import run_concurrently
from tillvoice.sources.csv_files import unpack_archive
from tillvoice.sources.dataset import read_table
from tillvoice.sources.scratch import materialise
from tillvoice.sources.topics import FolderTopic, get_messages_as_of

FIRST_LOAD_TIME = datetime(2025, 2, 1, tzinfo=UTC)


def sales_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Latin-1 sales CSV files, quarantining records that do not have 21 fields."""
    return _scan(spark, data_dir, SALES)


def tweet_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the UTF-8 tweet CSV files, quarantining records that do not have seven fields."""
    return _scan(spark, data_dir, TWEETS)


def sales_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales export and return the messages read back from the topic."""
    return _publish(read_table(spark, data_dir, "order_export"), SALES)


def tweet_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer tweets from the support export and return the messages read back from the topic."""
    return _publish(read_table(spark, data_dir, "tweet_export"), TWEETS)


def sales_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export rows that fail type casting and return them with their invalid fields."""
    lake = create_lake(spark)
    publish.quarantine_invalid_records(
        read_table(spark, data_dir, "order_export"), SALES, lake
    )
    output_columns = [
        "row_id",
        "order_id",
        "product_id",
        "sales",
        "quantity",
        "discount",
        "profit",
        "bad_fields",
    ]
    return publish.get_quarantine_table(lake, SALES).read().select(*output_columns)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales topic and return the committed bronze table."""
    lake = create_lake(spark)
    load.load_topic(read_table(spark, data_dir, "order_topic"), SALES, lake)
    return lake.read("bronze.sales")


def bronze_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tweet topic and return the committed bronze table."""
    lake = create_lake(spark)
    load.load_topic(read_table(spark, data_dir, "tweet_topic"), TWEETS, lake)
    return lake.read("bronze.tweets")


def bronze_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both topics twice and summarise the bronze tables to show that the load is idempotent."""
    lake = create_lake(spark)
    messages_by_feed = topics(spark, data_dir)
    load.load_topics(messages_by_feed, lake)
    load.load_topics(messages_by_feed, lake)
    return runs.bronze_summary(lake)


def bronze_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite landed sales from the topic after a schema change that adds sales_channel and drops postal_code."""
    lake = create_lake(spark)
    lake.table("bronze.sales").overwrite(landed_orders(spark, data_dir))
    evolved_feed = SALES.evolve(add={"sales_channel": STRING}, drop=["postal_code"])
    load.load_topic(read_table(spark, data_dir, "order_topic"), evolved_feed, lake)
    return lake.read("bronze.sales")


def bronze_offset_resume(
    spark: SparkSession, data_dir: str, first_load_time: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Load the topics as of ``first_load_time``, then twice in full, and report the rows added by each run."""
    lake = create_lake(spark)
    messages_by_feed = topics(spark, data_dir)

    def run_incremental_loads(feed: Feed) -> None:
        messages = messages_by_feed[feed.name]
        for snapshot_df in (
            get_messages_as_of(messages, first_load_time),
            messages,
            messages,
        ):
            load.load_new_messages(snapshot_df, feed, lake)

    run_concurrently(spark, run_incremental_loads, FEEDS.values())
    return runs.offset_coverage(lake, first_run_rows=1, second_run_rows=2)


def _scan(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = materialise(
        unpack_archive(read_table(spark, data_dir, "csv_drops"), feed), "records"
    )
    return publish.quarantine_malformed(records, feed, create_lake(spark)).select(
        "file_id", *feed.csv_columns
    )


def _publish(export_df: DataFrame, feed: Feed) -> DataFrame:
    lake = create_lake(export_df.sparkSession)
    topic = FolderTopic(lake.spark, lake.path(f"messages.{feed.topic}"))
    publish.publish(export_df, feed, topic, lake)
    return decode(topic.read(), feed, keep=["topic"]).select(
        "topic", *feed.message_schema.names
    )
