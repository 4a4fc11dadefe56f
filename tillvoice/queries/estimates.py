"""Sketch-based approximate queries for feeds where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.queries.inputs import create_lake, sales, tweets
from tillvoice.reports import estimates


def approx_product_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product complaints table with approximate distinct author counts."""
    return estimates.product_complaints(tweets(spark, data_dir))


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly customer sketches and estimate distinct customers per region and year from the sketches alone."""
    sketches = estimates.monthly_customer_sketches(sales(spark, data_dir))
    sketch_table = (
        create_lake(spark).table("gold.customer_sketches").overwrite(sketches)
    )
    return estimates.customer_rollup(sketch_table.read())


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five profit margin percentiles per region and category."""
    return estimates.margin_quantiles(sales(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that occur in at least 2% of each complaint category's negative tweets."""
    return estimates.frequent_negative_terms(tweets(spark, data_dir))
