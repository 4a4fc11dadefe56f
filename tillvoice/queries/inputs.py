"""Shared input loaders for the queries.

If the data directory is a lake, its committed bronze and silver tables are read directly, so queries benefit
from column and month partition pruning. Otherwise, silver is derived from the landed tables.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillvoice.layers import gold, silver
from tillvoice.plans.build import GOLD_TABLES
from tillvoice.schemas import SALES, TWEETS
from tillvoice.session import run_concurrently
from tillvoice.sources.dataset import read_table
from tillvoice.sources.lake import Lake
from tillvoice.sources.scratch import materialise, new_scratch_path


def landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze order line history."""
    return _read_stored_or_compute(
        spark,
        data_dir,
        "bronze.sales",
        lambda: read_table(spark, data_dir, "landed_orders"),
    )


def landed_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze tweet history."""
    return _read_stored_or_compute(
        spark,
        data_dir,
        "bronze.tweets",
        lambda: read_table(spark, data_dir, "landed_tweets"),
    )


def load_landed_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return landed_orders(spark, data_dir), landed_tweets(spark, data_dir)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver sales."""
    return _read_stored_or_compute(
        spark,
        data_dir,
        "silver.sales",
        lambda: silver.clean_sales(landed_orders(spark, data_dir)),
    )


def load_gold_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load silver sales and tweets, selecting only the columns required by the gold layer."""

    def compute_silver_sales() -> DataFrame:
        return silver.clean_sales_columns(
            landed_orders(spark, data_dir), gold.SALES_COLUMNS
        )

    sales_df = _read_stored_or_compute(
        spark, data_dir, "silver.sales", compute_silver_sales
    )
    return sales_df.select(*gold.SALES_COLUMNS), tweets(spark, data_dir).select(
        *gold.TWEET_COLUMNS
    )


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver tweets."""
    return _read_stored_or_compute(
        spark,
        data_dir,
        "silver.tweets",
        lambda: silver.clean_tweets(landed_tweets(spark, data_dir)),
    )


def load_sales_and_tweets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return sales(spark, data_dir), tweets(spark, data_dir)


def topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the retained topic messages, keyed by feed name."""
    table_by_feed = {SALES.name: "order_topic", TWEETS.name: "tweet_topic"}
    return {
        feed: read_table(spark, data_dir, table)
        for feed, table in table_by_feed.items()
    }


def create_lake(spark: SparkSession, table_format: str | None = None) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"), table_format)


def create_gold_lake(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = GOLD_TABLES
) -> Lake:
    """Create a lake with the given gold tables. Multiple tables share a single scan of the landed rows."""
    silver_dfs = load_gold_inputs(spark, data_dir)
    if len(table_names) > 1:
        silver_dfs = run_concurrently(
            spark, lambda df: materialise(df, "silver"), silver_dfs
        )
    lake = create_lake(spark)
    gold_tables = gold.GoldTables(*silver_dfs)
    run_concurrently(
        spark,
        lambda name: lake.table(name).overwrite(gold_tables.compute(name)),
        table_names,
    )
    return lake


def generate_database_name() -> str:
    """Generate a unique database name per run, so that registration never drops a database that is in use."""
    return f"reporting_{uuid.uuid4().hex}"


def _read_stored_or_compute(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    version = Lake(spark, data_dir).table(table_name).current()
    return version.read() if version.number else compute()
