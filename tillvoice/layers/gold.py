"""Gold layer: the four reporting tables computed from silver.

Sales and complaints are aggregated before they are joined. The complaint side then has at most one row
per pair of keyword labels regardless of data volume, so it is safe to collect and broadcast.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.numbers import safe_percentage
from tillvoice.layers.labels import has_known_product, is_defect, is_negative
from tillvoice.operators.frames import create_local_df
from tillvoice.schemas import GOLD_SCHEMAS
from tillvoice.sources.scratch import materialised

CATEGORY_KEY = ("product_category", "complaint_category")

# The silver columns that gold reads.
SALES_COLUMNS = (
    "region",
    "category",
    "customer_id",
    "sales",
    "discount",
    "profit",
    "profit_margin",
)
TWEET_COLUMNS = ("author_id", *GOLD_SCHEMAS["tweets_detail"].names)


@dataclass(frozen=True)
class RegionRule:
    """Maps a tweet's product category to a proxy region, since tweets have no location."""

    by_product: Mapping[str, str]
    default: str

    def region_of(self, product: Column) -> Column:
        region_cases = [
            F.when(product == name, region) for name, region in self.by_product.items()
        ]
        return F.coalesce(*region_cases, F.lit(self.default))


# Default proxy region for each product category.
DEFAULT_REGION_RULE = RegionRule(
    {"Furniture": "West", "Technology": "Central"}, default="East"
)


class SilverAggregates(NamedTuple):
    """Silver data aggregated at the four grains used to build the gold tables."""

    sold_by_region: DataFrame
    sold_by_category: DataFrame
    heard_by_cell: DataFrame
    heard_by_product: DataFrame

    @classmethod
    def of(cls, sales: DataFrame, tweets: DataFrame) -> SilverAggregates:
        """Build lazy aggregates for a single gold table. Each one used runs its own column-pruned scan of silver."""
        tweets_by_product = tweets.groupBy("product_category")
        return cls(
            sales.groupBy("region", "category").agg(*_sales_totals()),
            sales.groupBy("category").agg(*_sales_totals()),
            tweets.groupBy(*CATEGORY_KEY).agg(*_complaint_counts()),
            tweets_by_product.agg(*_complaint_counts(), *severity_counts()),
        )


@contextmanager
def shared_totals(sales: DataFrame, tweets: DataFrame) -> Iterator[SilverAggregates]:
    """Yield ``SilverAggregates`` for reuse across gold tables, valid only inside the ``with`` block.

    Sales are scanned once, and the counts per product and complaint category are computed once.
    """
    lazy_aggregates = SilverAggregates.of(sales, tweets)
    counts_df = lazy_aggregates.heard_by_cell
    counts_df = create_local_df(
        tweets.sparkSession, counts_df.collect(), counts_df.schema
    ).coalesce(1)
    with materialised(
        _aggregate_sales_with_subtotals(sales), "sales-totals"
    ) as sales_agg_df:
        is_subtotal = F.col("is_subtotal")
        yield SilverAggregates(
            sales_agg_df.filter(~is_subtotal),
            sales_agg_df.filter(is_subtotal),
            counts_df,
            lazy_aggregates.heard_by_product,
        )


def product_complaints(
    tweets: DataFrame, aggregates: SilverAggregates | None = None
) -> DataFrame:
    """Count tweets and distinct authors for each known product and complaint category."""
    counts_df = (
        aggregates.heard_by_cell
        if aggregates
        else tweets.groupBy(*CATEGORY_KEY).agg(*_complaint_counts())
    )
    return counts_df.filter(has_known_product()).select(
        *CATEGORY_KEY, "total_complaints", F.col("authors").alias("unique_customers")
    )


def regional_analysis(
    sales: DataFrame,
    tweets: DataFrame,
    regions: RegionRule = DEFAULT_REGION_RULE,
    aggregates: SilverAggregates | None = None,
) -> DataFrame:
    """Join sales by region and category to the complaint counts for each complaint category.

    Sales metrics repeat on every row of a region and category, so summing them over this table double-counts.
    ``total_orders`` counts order lines.
    """
    aggregates = aggregates or SilverAggregates.of(sales, tweets)
    product = F.col("product_category")
    sales_agg_df = aggregates.sold_by_region.withColumnRenamed(
        "order_count", "total_orders"
    ).select(
        "region",
        "category",
        "total_sales",
        "total_profit",
        "total_orders",
        "avg_profit_margin",
    )
    complaints_agg_df = aggregates.heard_by_cell.select(
        regions.region_of(product).alias("region"),
        product.alias("category"),
        "complaint_category",
        "total_complaints",
        F.col("authors").alias("unique_complainers"),
    )
    no_complaint_defaults = {
        "complaint_category": "No Complaints",
        "total_complaints": 0,
        "unique_complainers": 0,
    }
    return sales_agg_df.join(
        F.broadcast(complaints_agg_df), ["region", "category"], "left"
    ).fillna(no_complaint_defaults)


def sales_vs_complaints(
    sales: DataFrame, tweets: DataFrame, aggregates: SilverAggregates | None = None
) -> DataFrame:
    """Compare sales and complaints per category. ``order_count`` and both ratios are based on order lines."""
    aggregates = aggregates or SilverAggregates.of(sales, tweets)
    sales_agg_df = aggregates.sold_by_category.select(
        "category",
        "total_sales",
        "total_profit",
        "order_count",
        "avg_discount",
        "unique_customers",
    )
    complaints_agg_df = aggregates.heard_by_product.filter(has_known_product()).select(
        F.col("product_category").alias("category"),
        "total_complaints",
        F.col("authors").alias("complaint_customers"),
        "negative_complaints",
        "defect_complaints",
    )
    return compare_categories(sales_agg_df, complaints_agg_df)


def compare_categories(
    sales_agg_df: DataFrame, complaints_agg_df: DataFrame
) -> DataFrame:
    """Build the main gold table by joining sales and complaint aggregates, each with one row per category."""
    return (
        sales_agg_df.join(F.broadcast(complaints_agg_df), "category", "left")
        .fillna(0, complaints_agg_df.drop("category").columns)
        .withColumns(
            {
                "complaint_rate": safe_percentage("total_complaints", "order_count"),
                "profit_per_order": F.try_divide("total_profit", "order_count"),
            }
        )
    )


def tweets_detail(tweets: DataFrame) -> DataFrame:
    """Return every tweet with its three labels, for drilling down from the other tables."""
    return tweets.select(*GOLD_SCHEMAS["tweets_detail"].names)


@dataclass(frozen=True)
class GoldTables:
    """Computes the four gold tables from one snapshot of silver."""

    sales: DataFrame
    tweets: DataFrame
    regions: RegionRule = DEFAULT_REGION_RULE
    totals: SilverAggregates | None = None

    @contextmanager
    def prepared_for(self, table_names: Collection[str]) -> Iterator[GoldTables]:
        """Yield these tables, precomputing aggregates if the requested ones would rescan both silver tables."""
        if (
            "gold.regional_analysis" in table_names
            and "gold.sales_vs_complaints" in table_names
        ):
            with shared_totals(self.sales, self.tweets) as aggregates:
                yield replace(self, totals=aggregates)
        else:
            yield self

    def compute(self, table_name: str) -> DataFrame:
        """Compute a gold table by its qualified name in the lake."""
        match table_name:
            case "gold.product_complaints":
                return product_complaints(self.tweets, self.totals)
            case "gold.regional_analysis":
                return regional_analysis(
                    self.sales, self.tweets, self.regions, self.totals
                )
            case "gold.sales_vs_complaints":
                return sales_vs_complaints(self.sales, self.tweets, self.totals)
            case "gold.tweets_detail":
                return tweets_detail(self.tweets)
        raise ValueError(f"{table_name} is not a gold table")


def severity_counts() -> list[Column]:
    """Return aggregate expressions that count negative tweets and defect reports."""
    return [
        F.count_if(is_negative()).alias("negative_complaints"),
        F.count_if(is_defect()).alias("defect_complaints"),
    ]


def _sales_totals(
    margin_col: Column | str = "profit_margin",
    customer_col: Column | str = "customer_id",
) -> list[Column]:
    return [
        *(F.sum(amount).alias(f"total_{amount}") for amount in ("sales", "profit")),
        F.count("*").alias("order_count"),
        F.avg("discount").alias("avg_discount"),
        F.avg(margin_col).alias("avg_profit_margin"),
        F.count_distinct(customer_col).alias("unique_customers"),
    ]


def _complaint_counts() -> list[Column]:
    return [
        F.count("*").alias("total_complaints"),
        F.count_distinct("author_id").alias("authors"),
    ]


def _aggregate_sales_with_subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by region and category (with margins), plus category subtotals (with distinct customers)."""
    is_subtotal = F.col("is_subtotal")
    agg_exprs = _sales_totals(
        F.when(~is_subtotal, F.col("profit_margin")),
        F.when(is_subtotal, F.col("customer_id")),
    )
    # Grouping sets would give subtotals a null region, and Spark aggregates null keys on a slower path.
    region = F.when(is_subtotal, "").otherwise(F.col("region")).alias("region")
    exploded_df = sales.withColumn("is_subtotal", F.explode(F.lit([False, True])))
    return exploded_df.groupBy("is_subtotal", region, "category").agg(*agg_exprs)
