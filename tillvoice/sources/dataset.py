"""Read input tables from a data folder, which has one Parquet table per pipeline entry point."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice import schemas

TABLES = {
    "csv_drops": schemas.FILE_ARCHIVE_SCHEMA,
    "order_export": schemas.SALES.csv_schema,
    "tweet_export": schemas.TWEET_EXPORT_SCHEMA,
    "order_topic": schemas.ENVELOPE_SCHEMA,
    "tweet_topic": schemas.ENVELOPE_SCHEMA,
    "landed_orders": schemas.SALES.bronze_schema,
    "landed_tweets": schemas.TWEETS.bronze_schema,
    "tweet_reviews": schemas.TWEET_REVIEWS_SCHEMA,
    "keyword_rules": schemas.KEYWORD_RULES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a single file or a folder of files, using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
