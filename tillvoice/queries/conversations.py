"""Support conversation and response time queries."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.reports import conversations
from tillvoice.sources.dataset import read_table


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root, depth and thread size for each tweet."""
    return conversations.threads(read_table(spark, data_dir, "tweet_export"))


def thread_product_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer tweet's product, falling back to its conversation's product if it mentions none."""
    return conversations.inherited_products(read_table(spark, data_dir, "tweet_export"))


def conversation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation as a single support case."""
    return conversations.summarize_conversations(
        read_table(spark, data_dir, "tweet_export")
    )


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first company reply and response time for each customer tweet."""
    return _load_first_responses(spark, data_dir).drop("asked_time")


def support_account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise response times by company account and complaint category."""
    return conversations.account_scorecard(_load_first_responses(spark, data_dir))


def support_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tweets awaiting a first reply at the end of each day, by category."""
    return conversations.daily_backlog(_load_first_responses(spark, data_dir))


def _load_first_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations.first_responses(read_table(spark, data_dir, "tweet_export"))
