"""Analyses of silver sales: orders, growth, discounts, products and customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.operators.cooccurrence import find_frequent_pairs
from tillvoice.operators.ranking import (
    percentile,
    top_n_per_group,
    compute_value_distribution,
)
from tillvoice.sources.scratch import materialise

# Inclusive upper bound of each discount band; anything above the last is 'high'.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.2, "medium": 0.4}
SLOW_AFTER_DAYS = 7
SECONDS_PER_DAY = 86_400


def order_lines() -> Column:
    return F.count("*").alias("order_lines")


def distinct_orders() -> Column:
    return F.count_distinct("order_id").alias("distinct_orders")


def total(column: str) -> Column:
    return F.sum(column).alias(f"total_{column}")


def with_shipping_delay(sales: DataFrame) -> DataFrame:
    """Add ``delay``, the days from order to shipment, and drop lines where it is null or negative."""
    return sales.withColumn("delay", F.datediff("ship_date", "order_date")).filter(
        F.col("delay") >= 0
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per order. The margin excludes lines with a null profit, which would dilute it."""
    sales_with_profit = F.sum(F.when(F.col("profit").isNotNull(), F.col("sales")))
    return (
        sales.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            order_lines(),
            F.count_distinct("category").alias("category_count"),
            total("sales"),
            total("profit"),
            total("quantity"),
            (F.sum("profit") / sales_with_profit * 100).alias("order_margin"),
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
        )
        .withColumn("days_to_ship", F.datediff("last_ship_date", "order_date"))
    )


def quarterly_growth(sales: DataFrame) -> DataFrame:
    """Aggregate sales by region, category and quarter, with year-to-date totals and year-over-year growth."""
    quarterly_df = (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy("region", "category", "order_year", "order_quarter")
        .agg(order_lines(), total("sales"))
    )
    ytd_window = Window.partitionBy("region", "category", "order_year").orderBy(
        "order_quarter"
    )
    yoy_window = Window.partitionBy("region", "category", "order_quarter").orderBy(
        "order_year"
    )
    return quarterly_df.withColumns(
        {
            "year_to_date_sales": F.sum("total_sales").over(ytd_window),
            "prior_year_sales": F.sum("total_sales").over(
                yoy_window.rangeBetween(-1, -1)
            ),
        }
    ).withColumn("growth_factor", F.col("total_sales") / F.col("prior_year_sales"))


def discount_profitability(sales: DataFrame) -> DataFrame:
    """Compute the average margin and the share of profitable lines for each sub-category and discount band."""
    band = F.when(F.col("discount").isNull(), "unknown")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(F.col("discount") <= upper_bound, name)
    return sales.groupBy(
        "category", "sub_category", band.otherwise("high").alias("discount_band")
    ).agg(
        order_lines(),
        total("sales"),
        total("profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        (F.count_if("is_profitable") / F.count("*")).alias("profitable_share"),
    )


def top_loss_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the products with the largest losses in each region, breaking ties by ascending product_id."""
    losses_df = (
        sales.dropna(subset=["product_id", "profit"])
        .groupBy("region", "product_id")
        .agg(
            F.round(F.sum("profit"), 2).alias("total_profit"),
            total("sales"),
            order_lines(),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
        )
        .filter(F.col("total_profit") < 0)
    )
    ranked_df = top_n_per_group(
        losses_df,
        ["region"],
        [F.col("total_profit"), F.col("product_id")],
        top_n,
        "loss_rank",
    )
    return ranked_df.select("region", "product_id", "loss_rank", *losses_df.columns[2:])


def customer_value(sales: DataFrame) -> DataFrame:
    """Compute each customer's order count, spend, recency and overall rank by sales.

    Recency is measured from the latest order date in the whole dataset. Customers with equal sales share a rank.
    """
    summary_df = sales.groupBy("customer_id").agg(
        order_lines(),
        distinct_orders(),
        F.round(F.sum("sales"), 2).alias("total_sales"),
        total("profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    all_customers_df = materialise(summary_df, "customers")
    known_customers_df = all_customers_df.filter(F.col("customer_id").isNotNull())
    ranks_df = compute_value_distribution(known_customers_df, [], "total_sales").select(
        "total_sales", (F.col("valued") - F.col("at_most") + 1).alias("sales_rank")
    )
    recency_days = F.datediff(
        all_customers_df.agg(F.max("last_order")).scalar(), "last_order"
    )
    ranked_df = known_customers_df.join(ranks_df, "total_sales", "left")
    return ranked_df.select(
        *known_customers_df.columns,
        recency_days.alias("days_since_order"),
        "sales_rank",
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute quarterly retention for customer cohorts, defined by the quarter of their first order.

    Lines are pre-aggregated to one row per customer and quarter, so the high-volume guest checkout ID
    does not skew the window partitions.
    """
    customer_quarters_df = (
        sales.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter_start"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_start",
            F.min("quarter_start").over(Window.partitionBy("customer_id")),
        )
    )
    quarters_since = (
        (F.months_between("quarter_start", "cohort_start") / 3)
        .cast("int")
        .alias("quarters_since")
    )
    return (
        customer_quarters_df.groupBy("cohort_start", quarters_since)
        .agg(F.count("*").alias("active_customers"), total("sales"))
        .withColumn(
            "cohort_customers",
            F.max("active_customers").over(Window.partitionBy("cohort_start")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))
    )


def ship_mode_performance(
    sales: DataFrame, slow_after_days: int = SLOW_AFTER_DAYS
) -> DataFrame:
    """Summarise the shipping delay in days for each region and ship mode, with exact percentiles."""
    group_cols = ["region", "ship_mode"]
    frequency = F.col("copies")
    slow_line_count = F.sum(
        F.when(F.col("delay") > slow_after_days, frequency).otherwise(0)
    )
    return (
        compute_value_distribution(with_shipping_delay(sales), group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("shipped_lines"),
            percentile("delay", 50).alias("median_delay_days"),
            percentile("delay", 95).alias("p95_delay_days"),
            (slow_line_count / F.sum(frequency)).alias("slow_share"),
        )
    )


def product_pairs(sales: DataFrame, min_shared_orders: int = 3) -> DataFrame:
    """Find products frequently ordered together, with their ``lift`` (observed over expected co-occurrence)."""
    lines_df = materialise(
        sales.select("order_id", "product_id").dropna(), "order-lines"
    )
    # Materialise both sides: AQE splits a join skewed by a best-selling product only if neither side is an aggregate.
    pairs_df = materialise(
        find_frequent_pairs(lines_df, "order_id", "product_id", min_shared_orders),
        "product-pairs",
    )
    product_counts_df = materialise(lines_df.groupBy("product_id").count(), "products")
    total_orders = lines_df.agg(F.count_distinct("order_id")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs_df.toDF("product_a", "product_b", "shared_orders")
        .join(product_counts_df.toDF("product_a", "orders_a"), "product_a")
        .join(product_counts_df.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "shared_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            F.col("shared_orders").cast("double") * total_orders / lift_denominator,
        )
    )


def monthly_restatement(history_df: DataFrame) -> DataFrame:
    """Compare sales per category and month as of month-end close (UTC) with current values, using order line history.

    The difference is broken down into lines added or removed since the close, and amounts raised or lowered.
    """
    month_close = F.timestamp_seconds(
        F.unix_date(F.add_months("month_start", 1)).cast("long") * SECONDS_PER_DAY
    )
    was_reported = (F.col("valid_from") < month_close) & (
        F.col("is_current") | (F.col("valid_to") >= month_close)
    )
    reported = F.col("reported")
    current = F.col("current")

    def sum_sales_if(condition: Column, amount: Column, prefix: str) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0.0)).alias(f"{prefix}_sales")

    return (
        history_df.dropna(subset="order_date")
        .withColumn("month_start", F.trunc("order_date", "month"))
        .filter(was_reported | F.col("is_current"))
        .groupBy("category", "month_start", "order_id", "product_id")
        .agg(
            F.max(F.when(was_reported, F.col("sales"))).alias("reported"),
            F.max(F.when(F.col("is_current"), F.col("sales"))).alias("current"),
        )
        .groupBy("category", "month_start")
        .agg(
            F.count(reported).alias("reported_lines"),
            sum_sales_if(reported.isNotNull(), reported, "reported"),
            F.count(current).alias("current_lines"),
            sum_sales_if(current.isNotNull(), current, "current"),
            sum_sales_if(reported.isNull(), current, "added"),
            sum_sales_if(current.isNull(), reported, "removed"),
            sum_sales_if(current > reported, current - reported, "raised"),
            sum_sales_if(current < reported, reported - current, "lowered"),
        )
    )
