"""Sales, complaint and combined analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.queries.inputs import sales, load_sales_and_tweets, tweets
from tillvoice.reports import citations, comparisons, complaints
from tillvoice.reports import sales as sales_reports
from tillvoice.sources.dataset import read_table


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    return sales_reports.order_totals(sales(spark, data_dir))


def quarterly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales by region and category, with year-to-date totals and year-over-year growth."""
    return sales_reports.quarterly_growth(sales(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise margin and profitable order lines by sub-category and discount band."""
    return sales_reports.discount_profitability(sales(spark, data_dir))


def top_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the largest losses in each region."""
    return sales_reports.top_loss_products(sales(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, recency and rank for each customer."""
    return sales_reports.customer_value(sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for customer cohorts grouped by first purchase quarter."""
    return sales_reports.cohort_retention(sales(spark, data_dir))


def ship_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping times by ship mode and region, to help trace the source of shipping complaints."""
    return sales_reports.ship_mode_performance(sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return sales_reports.product_pairs(sales(spark, data_dir))


def tweet_created_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each silver tweet's ``created_at`` into a UTC timestamp and date."""
    parsed_df = complaints.with_created_time(tweets(spark, data_dir))
    return parsed_df.select("tweet_id", "created_at", "created_time", "created_day")


def complaint_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily complaints per category and flag spikes."""
    return complaints.flag_spike_days(tweets(spark, data_dir))


def repeat_complainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors with three or more negative tweets."""
    return complaints.repeat_complainers(tweets(spark, data_dir))


def complaint_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twenty tweets per product, complaint category and sentiment."""
    return complaints.drilldown(tweets(spark, data_dir))


def monthly_sales_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales and complaints for each category."""
    return comparisons.compare_by_month(*load_sales_and_tweets(spark, data_dir))


def regional_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly complaints by region, inferring the region from place names in the tweets."""
    rules = read_table(spark, data_dir, "keyword_rules")
    return comparisons.compare_by_region_and_quarter(
        *load_sales_and_tweets(spark, data_dir), rules
    )


def subcategory_sales_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and complaints per hundred orders for each sub-category."""
    rules = read_table(spark, data_dir, "keyword_rules")
    return comparisons.compare_by_sub_category(
        *load_sales_and_tweets(spark, data_dir), rules
    )


def shipping_delay_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly shipping times with shipping complaints."""
    return comparisons.compare_shipping_by_week(*load_sales_and_tweets(spark, data_dir))


def order_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tweets to the orders they cite."""
    return citations.order_mentions(*load_sales_and_tweets(spark, data_dir))


def orders_after_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cited order, summarise the customer's purchases in the 90 days before and after the tweet."""
    return citations.orders_around_complaints(*load_sales_and_tweets(spark, data_dir))


def cited_product_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each product's orders are cited in tweets."""
    return citations.product_complaint_rates(*load_sales_and_tweets(spark, data_dir))


def region_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the region inferred from a tweet's product against the region of the cited order."""
    return citations.region_rule_accuracy(*load_sales_and_tweets(spark, data_dir))
