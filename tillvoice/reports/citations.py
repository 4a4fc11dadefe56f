"""Reports that join tweets to sales on the order IDs they cite, the only reliable join key between the two sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.dates import created_day
from tillvoice.functions.numbers import safe_percentage
from tillvoice.functions.text import cited_orders
from tillvoice.layers.gold import DEFAULT_REGION_RULE, RegionRule
from tillvoice.layers.labels import has_known_product, is_defect, is_negative
from tillvoice.operators.salting import salted_left_join
from tillvoice.reports.sales import order_lines
from tillvoice.sources.scratch import materialise


def citations(tweets: DataFrame) -> DataFrame:
    """Explode each tweet into one row per distinct ``order_id`` in its text."""
    return tweets.withColumn("order_id", F.explode(cited_orders(F.col("text"))))


def order_mentions(sales: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return one row per tweet and cited order, with the order's size and age. Unmatched orders have 0 lines."""
    columns = ["tweet_id", "order_id", "complaint_category", "sentiment"]
    cited = materialise(
        citations(tweets).select(
            *columns, created_day(F.col("created_at")).alias("day")
        ),
        "citations",
    )
    orders = sales.groupBy("order_id").agg(
        order_lines(),
        F.sum("sales").alias("order_sales"),
        F.min("order_date").alias("order_date"),
    )
    return salted_left_join(cited, orders, "order_id", spread_by="tweet_id").select(
        *columns,
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        "order_sales",
        "order_date",
        F.datediff("day", "order_date").alias("days_after_order"),
    )


def orders_around_complaints(
    sales: DataFrame, tweets: DataFrame, days: int = 90
) -> DataFrame:
    """Measure churn by aggregating a customer's orders before and after each dated tweet that cites one of them.

    Returns one row per tweet and customer. The "before" window includes the tweet's date, and an order takes the date
    of its earliest line. ``fully_observed`` is true if the sales data extends to the end of the "after" window. Orders
    and tweets are aggregated by day before windowing, so even a hot key like the guest checkout has one row per day.
    """
    lines = materialise(
        sales.select("order_id", "customer_id", "order_date", "sales"), "order-lines"
    )
    by_order = lines.dropna(subset=["order_id", "customer_id"]).groupBy(
        "order_id", "customer_id"
    )
    dated_sales = F.sum(F.when(F.col("order_date").isNotNull(), F.col("sales")))
    orders = materialise(
        by_order.agg(
            F.min("order_date").alias("created_day"), dated_sales.alias("sales")
        ),
        "orders",
    )

    columns = [
        "tweet_id",
        "customer_id",
        "created_day",
        "complaint_category",
        "sentiment",
    ]
    cited = (
        citations(tweets)
        .withColumn("created_day", created_day(F.col("created_at")))
        .dropna(subset="created_day")
    )
    matched = (
        cited.join(orders.select("order_id", "customer_id"), "order_id")
        .select(*columns)
        .distinct()
    )
    complaints = materialise(matched, "customer-complaints")

    grain = ["customer_id", "created_day"]
    day = F.unix_date("created_day")
    daily_activity = (
        orders.dropna(subset="created_day")
        .unionByName(
            complaints.select(*grain, F.lit(True).alias("complained")),
            allowMissingColumns=True,
        )
        .groupBy(*grain)
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("sales").alias("sales"),
            F.max("complained").alias("complained"),
        )
    )
    by_customer = Window.partitionBy("customer_id")
    periods = {"before": (1 - days, 0), "after": (1, days)}
    totals = [
        F.zeroifnull(
            F.sum(metric).over(by_customer.orderBy(day).rangeBetween(*bounds))
        ).alias(f"{metric}_{period}")
        for period, bounds in periods.items()
        for metric in ("orders", "sales")
    ]
    future_window = by_customer.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_to_next = (
        F.min(F.when(F.col("orders") > 0, day)).over(future_window) - day
    ).alias("days_to_next_order")
    metrics = (
        daily_activity.select(*grain, "complained", *totals, days_to_next)
        .filter("complained")
        .drop("complained")
    )
    is_fully_observed = (
        F.datediff(lines.agg(F.max("order_date")).scalar(), "created_day") >= days
    )
    return complaints.join(materialise(metrics, "customer-days"), grain).select(
        *columns,
        *metrics.drop(*grain).columns,
        is_fully_observed.eqNullSafe(True).alias("fully_observed"),
    )


def product_complaint_rates(sales: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count each product's orders, and those cited in any tweet, in a negative tweet, or in a defect complaint.

    Keywords only identify a category, whereas order IDs attribute complaints to individual products. A tweet
    does not identify an order line, so it counts against every product in the order.
    """
    by_order = citations(tweets).groupBy("order_id")
    flags = by_order.agg(
        F.bool_or(is_negative()).alias("negative"),
        F.bool_or(is_defect()).alias("defect"),
    )
    return (
        salted_left_join(
            sales.select("order_id", "product_id").dropna(),
            flags,
            "order_id",
            spread_by="product_id",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("all_orders"),
            F.count("negative").alias("cited_orders"),
            F.count_if("negative").alias("negative_orders"),
            F.count_if("defect").alias("defect_orders"),
        )
        .withColumn(
            "cited_per_100_orders", safe_percentage("cited_orders", "all_orders")
        )
    )


def region_rule_accuracy(
    sales: DataFrame, tweets: DataFrame, regions: RegionRule = DEFAULT_REGION_RULE
) -> DataFrame:
    """Compare the region the gold layer assumes for a product's tweets with the regions of the cited orders.

    On rows where the two match, ``share`` is the rule's accuracy. An order whose lines span several regions is
    assigned the first in alphabetical order.
    """
    citation_counts = (
        citations(tweets.filter(has_known_product()))
        .groupBy("order_id", "product_category")
        .count()
    )
    orders = (
        sales.dropna(subset="region")
        .groupBy("order_id")
        .agg(F.min("region").alias("order_region"))
    )
    assumed_region = regions.region_of(F.col("product_category")).alias(
        "assumed_region"
    )
    return (
        citation_counts.join(orders, "order_id")
        .groupBy("product_category", assumed_region, "order_region")
        .agg(F.sum("count").alias("citations"))
        .withColumn(
            "share",
            F.col("citations")
            / F.sum("citations").over(Window.partitionBy("product_category")),
        )
    )
