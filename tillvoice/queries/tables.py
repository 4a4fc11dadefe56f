"""Queries that build, register and maintain the silver and gold tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.layers import gold, silver
from tillvoice.layers.bronze import decode
from tillvoice.operators.frames import null_safe_join
from tillvoice.plans import end_to_end, maintain
from tillvoice.plans.build import BUILT_TABLES, GOLD_TABLES, LakeBuild, commit_all
from tillvoice.queries.inputs import (
    load_gold_inputs,
    create_gold_lake,
    load_landed_feeds,
    landed_orders,
    landed_tweets,
    generate_database_name,
    create_lake,
    sales,
    tweets,
)
from tillvoice.reports import runs
from tillvoice.schemas import SALES, TWEETS
from tillvoice.sources import catalog
from tillvoice.sources.dataset import read_table

FIRST_BUILD_TIME = datetime(2024, 10, 8, tzinfo=UTC)
BACKFILLED_MONTHS = ((2024, 10), (2024, 11), (2024, 12))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver sales from bronze, then commit and return the table, partitioned by order year and month."""
    return _commit_and_read(
        "silver.sales", silver.clean_sales(landed_orders(spark, data_dir))
    )


def silver_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver tweets from bronze, then commit and return the table."""
    return _commit_and_read(
        "silver.tweets", silver.clean_tweets(landed_tweets(spark, data_dir))
    )


def gold_product_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return the product complaints table, ordered by product and descending complaint count."""
    gold_df = _commit_and_read(
        "gold.product_complaints", gold.product_complaints(tweets(spark, data_dir))
    )
    return gold_df.orderBy("product_category", F.desc("total_complaints"))


def gold_regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return regional sales with the complaints assigned to each region."""
    return _commit_and_read(
        "gold.regional_analysis",
        gold.regional_analysis(*load_gold_inputs(spark, data_dir)),
    )


def gold_sales_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return the main gold table, which compares sales and complaints by category."""
    return _commit_and_read(
        "gold.sales_vs_complaints",
        gold.sales_vs_complaints(*load_gold_inputs(spark, data_dir)),
    )


def gold_tweets_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return every tweet with its labels."""
    return _commit_and_read(
        "gold.tweets_detail", gold.tweets_detail(tweets(spark, data_dir))
    )


def silver_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six tables and return their control totals for cross-table reconciliation."""
    lake = create_lake(spark)
    LakeBuild(lake).run(*load_landed_feeds(spark, data_dir))
    return runs.control_totals(lake, BUILT_TABLES)


def silver_gold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a build failure before the first gold commit, retry, and report which attempt committed each table."""
    lake = create_lake(spark)
    bronze_dfs = load_landed_feeds(spark, data_dir)
    aborted_build = LakeBuild(lake)
    commit_all(aborted_build.stage_silver(*bronze_dfs))
    aborted_build.stage_gold(GOLD_TABLES[:1])

    LakeBuild(lake, aborted_build.run_id).run(*bronze_dfs)
    return runs.commit_attempts(lake, BUILT_TABLES)


def catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the gold tables, and return their catalog metadata."""
    database = generate_database_name()
    catalog.register_gold(create_gold_lake(spark, data_dir), database)
    return catalog.describe_database(spark, database)


def files_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the source CSV files and return the registered main gold table."""
    database = generate_database_name()
    end_to_end.run_from_archive(
        read_table(spark, data_dir, "csv_drops"), create_lake(spark), database
    )
    return spark.table(f"{database}.sales_vs_complaints")


def silver_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales topic into silver sales and return every order line with its merge action."""
    lake = create_lake(spark)
    lake.table("silver.sales").overwrite(sales(spark, data_dir))
    actions_df = maintain.upsert_sales(
        decode(read_table(spark, data_dir, "order_topic"), SALES), lake
    )
    merged_df = null_safe_join(
        lake.read("silver.sales"), actions_df, silver.SALES_KEY, "left"
    )
    return merged_df.select(
        *silver.SALES_KEY,
        *(
            "order_date",
            "order_year",
            "order_month",
            "sales",
            "quantity",
            "profit",
            "profit_margin",
        ),
        "kafka_timestamp",
        F.coalesce("merge_action", F.lit("kept")).alias("merge_action"),
    )


def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_build_time: datetime = FIRST_BUILD_TIME,
    months: Sequence[tuple[int, int]] = BACKFILLED_MONTHS,
) -> DataFrame:
    """Write silver sales as of ``first_build_time``, backfill ``months`` from all rows, and return partition totals."""
    lake = create_lake(spark)
    bronze_df = landed_orders(spark, data_dir)
    lake.table("silver.sales").overwrite(
        silver.clean_sales(
            bronze_df.filter(F.col("kafka_timestamp") < first_build_time)
        )
    )
    maintain.backfill_months(bronze_df, lake, months)
    totals_df = runs.monthly_totals(lake.read("silver.sales")).withColumn(
        "rebuilt", maintain.is_in_months(months)
    )
    return totals_df.select(
        "order_year", "order_month", "rebuilt", "line_count", "total_sales"
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tweet topic into silver and compare the product complaints table before and after the refresh."""
    lake = create_lake(spark)
    lake.table("silver.tweets").overwrite(tweets(spark, data_dir))
    maintain.rebuild_product_complaints(lake)
    before_df = lake.read("gold.product_complaints")
    maintain.refresh_product_complaints(
        decode(read_table(spark, data_dir, "tweet_topic"), TWEETS), lake
    )
    return runs.product_complaint_changes(
        before_df, lake.read("gold.product_complaints")
    )


def _commit_and_read(table_name: str, df: DataFrame) -> DataFrame:
    return create_lake(df.sparkSession).table(table_name).overwrite(df).read()
