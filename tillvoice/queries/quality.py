"""Data quality audits of the exports, topics and bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.layers import silver
from tillvoice.operators.frames import union_by_name
from tillvoice.plans.load import quarantine_messages
from tillvoice.queries.inputs import (
    load_landed_feeds,
    landed_orders,
    create_lake,
    sales,
    topics,
)
from tillvoice.reports import quality
from tillvoice.reports.topics import schema_drift
from tillvoice.schemas import FEEDS
from tillvoice.sources.dataset import read_table


def sales_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export dates that are unparseable or ambiguous under day-first parsing."""
    return quality.date_audit(read_table(spark, data_dir, "order_export"))


def sales_reject_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected export rows are recoverable by normalising number formats, with the repaired values."""
    return quality.reject_repairs(read_table(spark, data_dir, "order_export"))


def sales_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants in region, category and other dimensions that split report groups."""
    return quality.spelling_variants(sales(spark, data_dir))


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from both topics and return them with the rejection reason."""
    return quarantine_messages(topics(spark, data_dir), create_lake(spark)).drop(
        "msg_value"
    )


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by listing the fields and value types observed in both topics."""
    return union_by_name(
        schema_drift(messages, FEEDS[name])
        for name, messages in topics(spark, data_dir).items()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed rows with silver, accounting for the outcome of every row."""
    orders_df, tweets_df = load_landed_feeds(spark, data_dir)
    valid_keys_df = (
        orders_df.filter(silver.is_valid_sale()).select(*silver.SALES_KEY).distinct()
    )
    return quality.layer_reconciliation(
        orders_df, valid_keys_df, tweets_df, silver.clean_tweets(tweets_df)
    )


def sales_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate landed order lines and the sales removed by deduplication."""
    return quality.duplicate_conflicts(
        landed_orders(spark, data_dir), sales(spark, data_dir)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, placeholders, blanks and distinct values for each landed source field."""
    return quality.column_profile(*load_landed_feeds(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise producer-to-topic lag by month for both feeds."""
    return quality.ingestion_lag(*load_landed_feeds(spark, data_dir))
