"""Reports comparing sales with complaints by month, region, sub-category and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import SHIPPING_ISSUE
from tillvoice.functions.numbers import safe_percentage
from tillvoice.layers.gold import DEFAULT_REGION_RULE, RegionRule, severity_counts
from tillvoice.layers.labels import (
    has_known_product,
    is_negative,
    label_by_rule_set,
    label_by_rule_table,
)
from tillvoice.reports.complaints import filter_dated_tweets
from tillvoice.reports.sales import (
    SLOW_AFTER_DAYS,
    distinct_orders,
    order_lines,
    total,
    with_shipping_delay,
)


def compare_by_month(sales: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return sales, complaints and complaints per 100 order lines for each category and month in either input."""
    sales_agg = (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy("category", F.trunc("order_date", "month").alias("month_start"))
        .agg(order_lines(), distinct_orders(), total("sales"))
    )
    complaints_agg = (
        filter_dated_tweets(tweets.filter(has_known_product()))
        .groupBy(
            F.col("product_category").alias("category"),
            F.trunc("created_day", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("total_complaints"),
            F.count_if(is_negative()).alias("negative_complaints"),
        )
    )
    joined = sales_agg.join(complaints_agg, ["category", "month_start"], "full").fillna(
        0
    )
    return joined.withColumn(
        "complaint_rate", safe_percentage("total_complaints", "order_lines")
    )


def compare_by_region_and_quarter(
    sales: DataFrame,
    tweets: DataFrame,
    rules: DataFrame,
    regions: RegionRule = DEFAULT_REGION_RULE,
) -> DataFrame:
    """Compare complaints with order lines per region, product category and quarter.

    A tweet's region comes from the 'region' rule set if it mentions a location, and from its product otherwise.
    """
    grain = ["region", "product_category", "quarter_start"]
    complaints = filter_dated_tweets(tweets.filter(has_known_product()))
    passthrough_columns = ["product_category", "created_day", "author_id"]
    region = F.coalesce("rule_label", regions.region_of(F.col("product_category")))
    complaints_agg = (
        label_by_rule_set(complaints, rules, "region", passthrough_columns)
        .withColumns(
            {"region": region, "quarter_start": F.trunc("created_day", "quarter")}
        )
        .groupBy(*grain)
        .agg(
            F.count("*").alias("total_complaints"),
            F.count("rule_id").alias("placed_complaints"),
            F.count_distinct("author_id").alias("unique_complainers"),
        )
    )
    lines = sales.select("region", "category", F.trunc("order_date", "quarter")).toDF(
        *grain
    )
    joined = complaints_agg.join(
        lines.groupBy(*grain).agg(order_lines()), grain, "left"
    ).fillna(0)
    return joined.withColumn(
        "complaint_rate", safe_percentage("total_complaints", "order_lines")
    )


def compare_by_sub_category(
    sales: DataFrame, tweets: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compare each sub-category's sales with the tweets that the 'sub_category' rule set assigns to it."""
    sales_agg = sales.groupBy("sub_category").agg(
        total("sales"), order_lines(), distinct_orders()
    )
    sub_category_rules = rules.filter(F.col("rule_set") == "sub_category")
    complaints_agg = (
        label_by_rule_table(
            tweets, sub_category_rules, carry=["sentiment", "complaint_category"]
        )
        .groupBy(F.col("rule_label").alias("sub_category"))
        .agg(F.count("*").alias("total_complaints"), *severity_counts())
    )
    joined = sales_agg.join(complaints_agg, "sub_category", "left").fillna(0)
    return joined.withColumn(
        "complaints_per_100_orders",
        safe_percentage("total_complaints", "distinct_orders"),
    )


def compare_shipping_by_week(
    sales: DataFrame, tweets: DataFrame, slow_after_days: int = SLOW_AFTER_DAYS
) -> DataFrame:
    """Compare each week's shipping delays with the share of that week's tweets that are shipping complaints."""
    delay = F.col("delay")
    shipping_agg = (
        with_shipping_delay(sales)
        .groupBy(F.trunc("order_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("shipped_lines"),
            F.count_if(delay > slow_after_days).alias("slow_lines"),
            F.avg(delay).alias("avg_delay_days"),
        )
    )
    shipping_complaint_count = F.count_if(F.col("complaint_category") == SHIPPING_ISSUE)
    complaints_agg = (
        filter_dated_tweets(tweets)
        .groupBy(F.trunc("created_day", "week").alias("week_start"))
        .agg(
            F.count("*").alias("tweet_count"),
            shipping_complaint_count.alias("shipping_complaints"),
            (shipping_complaint_count / F.count("*")).alias("shipping_share"),
        )
    )
    count_columns = [
        "shipped_lines",
        "slow_lines",
        "tweet_count",
        "shipping_complaints",
    ]
    return shipping_agg.join(complaints_agg, "week_start", "full").fillna(
        0, count_columns
    )
