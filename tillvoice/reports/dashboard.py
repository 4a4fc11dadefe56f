"""Dashboard metrics: KPIs, the heatmap, the regional chart, and their filters."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.dates import created_day
from tillvoice.functions.lexicon import COMPLAINT_LEXICON
from tillvoice.layers import gold
from tillvoice.operators.frames import with_pushdown_barrier
from tillvoice.sources.lake import Lake

SOURCE_TABLES = (
    "gold.sales_vs_complaints",
    "gold.product_complaints",
    "gold.regional_analysis",
)
CUBE_COLUMNS = ("region", "category", "segment", "order_year")


def category_report(spark: SparkSession, database: str) -> DataFrame:
    """Return sales and complaint rate per category from the registered gold table, sorted by sales descending."""
    ranked = spark.table(f"{database}.sales_vs_complaints").orderBy(
        F.desc("total_sales")
    )
    sales, rate = (F.round(name, 2) for name in ("total_sales", "complaint_rate"))
    return ranked.select(
        "category",
        sales.alias("sales"),
        "total_complaints",
        rate.alias("complaint_pct"),
    )


def kpis(sales_vs_complaints: DataFrame) -> DataFrame:
    """Return total sales, total complaints and the unweighted mean complaint rate across categories."""
    return sales_vs_complaints.agg(
        F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("total_complaints"), F.lit(0)).alias("total_complaints"),
        F.avg("complaint_rate").alias("avg_complaint_rate"),
    )


def complaint_matrix(
    product_complaints: DataFrame,
    labels: Sequence[str] = tuple(COMPLAINT_LEXICON.labels),
) -> DataFrame:
    """Pivot to one row per product and one snake_case column per complaint label, including labels with no data."""
    pivoted = product_complaints.groupBy("product_category").pivot(
        "complaint_category", list(labels)
    )
    column_names = [re.sub(r"\W+", "_", label.lower()) for label in labels]
    return (
        pivoted.sum("total_complaints")
        .toDF("product_category", *column_names)
        .fillna(0)
    )


def region_hierarchy(regional_analysis: DataFrame) -> DataFrame:
    """Return the region nodes and their child category nodes.

    The gold table repeats a group's sales for each complaint category. ``chart_sales`` and ``chart_color`` include
    those duplicates, matching a sunburst chart built directly from the table; the other metrics count sales once.
    """
    category_totals = regional_analysis.groupBy("region", "category").agg(
        F.max("total_sales").alias("sold"),
        F.sum("total_sales").alias("charted"),
        F.sum("total_complaints").alias("complaints"),
    )
    weighted_sum = F.sum(F.col("sold") * F.col("complaints"))
    nodes = category_totals.groupingSets(
        [["region", "category"], ["region"]], "region", "category"
    ).agg(
        F.when(F.grouping("category") == 1, "region")
        .otherwise("category")
        .alias("node_level"),
        F.sum("sold").alias("total_sales"),
        F.sum("complaints").alias("total_complaints"),
        F.try_divide(weighted_sum, F.sum("sold")).alias("weighted_complaints"),
        F.sum("charted").alias("chart_sales"),
        F.try_divide(weighted_sum, F.sum("charted")).alias("chart_color"),
    )
    return nodes.select("node_level", *nodes.drop("node_level").columns)


def build_panel_metrics(lake: Lake) -> DataFrame:
    """Build one long-format table of all panel metrics from the current versions of the three gold source tables."""
    categories, product_complaints, regional_analysis = map(lake.read, SOURCE_TABLES)
    heatmap = _fill_missing_cells(product_complaints)
    nodes = region_hierarchy(regional_analysis)
    node_panel = F.when(F.col("node_level") == "region", "regions").otherwise(
        "region_categories"
    )
    return (
        _unpivot_panel(
            F.lit("kpi"), kpis(categories), ["total_sales", "total_complaints"]
        )
        .union(
            _unpivot_panel(
                F.lit("categories"),
                categories,
                categories.drop("category").columns,
                "category",
            )
        )
        .union(
            _unpivot_panel(
                F.lit("heatmap"), heatmap, ["total_complaints"], *gold.CATEGORY_KEY
            )
        )
        .union(
            _unpivot_panel(
                node_panel, nodes, ["chart_sales", "chart_color"], "region", "category"
            )
        )
    )


def _unpivot_panel(
    panel: Column,
    df: DataFrame,
    measures: Sequence[str],
    row_key: str | None = None,
    column_key: str | None = None,
) -> DataFrame:
    row_label, column_label = (
        F.col(name) if name else F.lit(None).cast("string")
        for name in (row_key, column_key)
    )
    id_columns = [
        panel.alias("panel"),
        row_label.alias("row_label"),
        column_label.alias("column_label"),
    ]
    value_columns = [F.col(name).cast("double").alias(name) for name in measures]
    return df.unpivot(id_columns, value_columns, "measure", "amount")


def _fill_missing_cells(product_complaints: DataFrame) -> DataFrame:
    """Fill missing heatmap cells with zeros. The axes are keyword labels, so their cardinality is bounded."""
    grid = product_complaints.agg(
        *(F.collect_set(axis).alias(axis) for axis in gold.CATEGORY_KEY)
    )
    for axis in gold.CATEGORY_KEY:
        grid = grid.withColumn(axis, F.explode(axis))
    return grid.join(product_complaints, list(gold.CATEGORY_KEY), "left").fillna(0)


@dataclass(frozen=True)
class Filters:
    """User-selected dashboard filters. An unset filter keeps all rows; a set filter never matches null values."""

    regions: Collection[str] | None = None
    categories: Collection[str] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def passes(self, region: Column, category: Column, day: Column) -> Column:
        predicate = F.lit(True)
        if self.regions is not None:
            predicate &= region.isin(*self.regions)
        if self.categories is not None:
            predicate &= category.isin(*self.categories)
        if self.first_day:
            predicate &= day >= self.first_day
        if self.last_day:
            predicate &= day <= self.last_day
        return predicate

    def touches_month(self) -> Column:
        """Convert the date range to a predicate on the silver partition columns to enable partition pruning."""
        month_index = F.col("order_year") * 12 + F.col("order_month")
        predicate = F.lit(True)
        if self.first_day:
            predicate &= month_index >= self.first_day.year * 12 + self.first_day.month
        if self.last_day:
            predicate &= month_index <= self.last_day.year * 12 + self.last_day.month
        return predicate


def filtered_report(
    sales: DataFrame,
    tweets: DataFrame,
    filters: Filters,
    regions: gold.RegionRule = gold.DEFAULT_REGION_RULE,
) -> DataFrame:
    """Compute the gold ``sales_vs_complaints`` table from the silver rows that match the filters."""
    sales_predicate = filters.passes(
        F.col("region"), F.col("category"), F.col("order_date")
    )
    product = F.col("product_category")
    tweets_predicate = filters.passes(
        regions.region_of(product), product, created_day(F.col("created_at"))
    )
    filtered_tweets = with_pushdown_barrier(tweets, "product_category", product).filter(
        tweets_predicate
    )
    return gold.sales_vs_complaints(
        sales.filter(filters.touches_month() & sales_predicate), filtered_tweets
    )


def filter_cube(sales: DataFrame, columns: Sequence[str] = CUBE_COLUMNS) -> DataFrame:
    """Compute sales metrics for every combination of filters, with exact distinct customer counts.

    ``rolled_up`` is a bitmask of the rolled-up columns, with the first column as the most significant bit. Order
    lines are pre-aggregated to one row per customer and cell before the cube expands them.
    """
    per_customer = sales.groupBy(*columns, "customer_id").agg(
        F.count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    cube = per_customer.cube(*columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("lines").alias("order_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)
