"""Dashboard report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillvoice.layers import gold
from tillvoice.queries.inputs import (
    load_gold_inputs,
    create_gold_lake,
    generate_database_name,
    sales,
    load_sales_and_tweets,
    tweets,
)
from tillvoice.reports import dashboard
from tillvoice.sources.catalog import register_gold

EXAMPLE_FILTERS = dashboard.Filters(
    regions=("West", "Central"),
    categories=("Furniture", "Office Supplies"),
    first_day=date(2024, 2, 15),
    last_day=date(2024, 8, 14),
)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the main gold table and query it through the catalog, ordered by sales descending."""
    database = generate_database_name()
    register_gold(
        create_gold_lake(spark, data_dir, ["gold.sales_vs_complaints"]),
        database,
        ["sales_vs_complaints"],
    )
    return dashboard.category_report(spark, database)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's three gold source tables and return all panel metrics."""
    return dashboard.build_panel_metrics(
        create_gold_lake(spark, data_dir, dashboard.SOURCE_TABLES)
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's top-level KPIs."""
    return dashboard.kpis(gold.sales_vs_complaints(*load_gold_inputs(spark, data_dir)))


def complaint_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product by complaint category matrix for the heatmap."""
    return dashboard.complaint_matrix(gold.product_complaints(tweets(spark, data_dir)))


def region_category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional chart's nodes, with sales both as charted and without double counting."""
    return dashboard.region_hierarchy(
        gold.regional_analysis(*load_gold_inputs(spark, data_dir))
    )


def filtered_sales_report(
    spark: SparkSession, data_dir: str, filters: dashboard.Filters = EXAMPLE_FILTERS
) -> DataFrame:
    """Compare sales and complaints, filtered by region, category and date range."""
    return dashboard.filtered_report(*load_sales_and_tweets(spark, data_dir), filters)


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of region, category, segment and year."""
    return dashboard.filter_cube(sales(spark, data_dir))
