"""Sketch-based approximations of expensive aggregations. Each task shuffles one bounded-size sketch per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.text import terms
from tillvoice.layers.gold import CATEGORY_KEY
from tillvoice.layers.labels import has_known_product, is_negative
from tillvoice.operators.heavy_hitters import find_frequent_items

# Sketches with 2^14 entries have a standard error of about 0.8%, so a 5% error is six standard deviations away.
HLL_PRECISION_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def product_complaints(tweets: DataFrame) -> DataFrame:
    """Compute the product complaints table with approximate distinct author counts.

    A theta sketch gives the same estimate regardless of row order, and is exact for small groups.
    """
    approx_authors = F.theta_sketch_estimate(
        F.theta_sketch_agg("author_id", HLL_PRECISION_BITS)
    )
    by_category = tweets.filter(has_known_product()).groupBy(*CATEGORY_KEY)
    return by_category.agg(
        F.count("*").alias("total_complaints"), approx_authors.alias("approx_customers")
    )


def monthly_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order line count and a HyperLogLog customer sketch (at most 16 kB) per region, category and month.

    Unlike distinct counts, the sketches can be merged across any of those dimensions.
    """
    return (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy("region", "category", "order_year", "order_month")
        .agg(
            F.count("*").alias("order_lines"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION_BITS).alias("customers"),
        )
    )


def customer_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into order line and approximate customer counts by region and year, region, and overall."""
    grain = (
        F.when(F.grouping_id() == 0, "region_year")
        .when(F.grouping_id() == 1, "region")
        .otherwise("all")
    )
    rolled_up = sketches.rollup("region", "order_year").agg(
        grain.alias("grain"),
        F.sum("order_lines").alias("order_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return rolled_up.select(
        "grain", "region", "order_year", "order_lines", "approx_customers"
    )


def margin_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return approximate profit margin percentiles per region and category. Values are never interpolated."""
    margins = F.percentile_approx(
        "profit_margin", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    margins_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), margins)
    return (
        sales.filter(F.col("profit_margin").isNotNull())
        .groupBy("region", "category")
        .agg(F.count("*").alias("line_count"), margins_by_percentile.alias("margins"))
        .select("*", F.explode("margins").alias("pct", "profit_margin"))
        .select("region", "category", "pct", "line_count", "profit_margin")
    )


def frequent_negative_terms(tweets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find the terms that occur in at least a ``min_support`` fraction of each complaint category's negative tweets.

    There are no false negatives, and each count's error is at most ``min_support / 2`` of the category's tweets.
    """
    negative_tweets = tweets.filter(is_negative()).select(
        "complaint_category", terms(F.col("text")).alias("terms")
    )
    frequent_terms = find_frequent_items(
        negative_tweets, "complaint_category", "terms", min_support
    )
    return frequent_terms.toDF(
        "complaint_category", "term", "approx_tweets", "category_tweets"
    )
