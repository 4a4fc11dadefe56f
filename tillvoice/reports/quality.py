"""Data quality reports on the exports and bronze: invalid values, ingestion lag, and rows removed by cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.dates import (
    parse_producer_timestamp,
    slashed_date,
    to_utc_date,
)
from tillvoice.functions.numbers import finite_or_null
from tillvoice.layers.feeds import (
    DATE_FIELDS,
    validate_sales,
    is_valid_row,
    repair_sales,
    type_sales,
)
from tillvoice.layers.labels import has_known_product
from tillvoice.layers.silver import SALES_KEY, has_enough_text, is_valid_sale
from tillvoice.operators.frames import null_safe_join, union_by_name
from tillvoice.operators.ranking import percentile, compute_value_distribution
from tillvoice.schemas import DOUBLE, ORDER_FIELDS, SALES, TWEET_FIELDS, TWEETS

GROUPING_FIELDS = ("region", "category", "sub_category", "segment", "ship_mode")


def date_audit(export_df: DataFrame) -> DataFrame:
    """Count the outcomes of day-first parsing for each date field of a sales export.

    'ambiguous' values parse but may have day and month swapped; 'month_first_only' and 'unreadable' ones fail to parse.
    """
    raw_date = F.col("cell")
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    # Dates have low cardinality, so aggregate first and parse each distinct value only once.
    value_counts_df = (
        export_df.unpivot([], list(DATE_FIELDS), "field_name", "cell")
        .groupBy("field_name", "cell")
        .count()
    )
    parsed_df = value_counts_df.withColumns(
        {
            "day_first": slashed_date(raw_date),
            "month_first": slashed_date(raw_date, day_first=False),
        }
    )
    parse_status = (
        F.when(raw_date.isNull() | (F.trim(raw_date) == ""), "missing")
        .when(day_first != month_first, "ambiguous")
        .when(day_first.isNotNull(), "day_first")
        .when(month_first.isNotNull(), "month_first_only")
        .otherwise("unreadable")
    )
    status_counts_df = parsed_df.groupBy(
        "field_name", parse_status.alias("verdict")
    ).agg(F.sum("count").alias("cell_count"))
    return status_counts_df.withColumn(
        "share",
        F.col("cell_count")
        / F.sum("cell_count").over(Window.partitionBy("field_name")),
    )


def reject_repairs(export_df: DataFrame) -> DataFrame:
    """Return each rejected export row with its repaired numeric values and whether it can be resent.

    ``rejected_for`` lists the fields that were invalid before the repair, and ``bad_fields`` those still invalid after it.
    """
    rejected_df = (
        validate_sales(export_df)
        .filter(~is_valid_row())
        .withColumnRenamed("bad_fields", "rejected_for")
    )
    return type_sales(validate_sales(repair_sales(rejected_df))).select(
        *(
            "row_id",
            "order_id",
            "product_id",
            "sales",
            "quantity",
            "discount",
            "profit",
        ),
        "rejected_for",
        "bad_fields",
        is_valid_row().alias("can_resend"),
    )


def spelling_variants(
    sales: DataFrame, fields: Sequence[str] = GROUPING_FIELDS
) -> DataFrame:
    """Find values that differ from a more frequent value only in case or surrounding spaces.

    Reports group on exact strings, so each variant forms its own group, and its sales are missing from
    the group of its ``usual_spelling``.
    """
    variant_window = Window.partitionBy(
        "field_name", F.lower(F.trim("spelling"))
    ).orderBy(F.desc("order_lines"), "spelling")
    return (
        sales.unpivot("sales", list(fields), "field_name", "spelling")
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("order_lines"), F.sum("sales").alias("total_sales"))
        .withColumn("usual_spelling", F.first("spelling").over(variant_window))
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )


def layer_reconciliation(
    bronze_sales: DataFrame,
    silver_sales: DataFrame,
    bronze_tweets: DataFrame,
    silver_tweets: DataFrame,
) -> DataFrame:
    """Reconcile bronze with silver by counting rows per feed and outcome, including outcomes with a zero count.

    The duplicate count is the number of rows that pass a feed's filter minus the number of rows in silver.
    """

    def count_outcomes(df: DataFrame, feed_name: str, **counts: Column) -> DataFrame:
        wide_df = df.agg(
            F.lit(feed_name).alias("feed"),
            *(count.alias(name) for name, count in counts.items()),
        )
        return wide_df.unpivot("feed", list(counts), "outcome", "row_count")

    amount = finite_or_null(F.col("sales"))
    row_count = F.count("*")
    outcome_dfs = [
        count_outcomes(
            bronze_sales,
            SALES.name,
            no_amount=F.count_if(amount.isNull()),
            not_positive=F.count_if(amount <= 0),
            duplicate=F.count_if(is_valid_sale()),
        ),
        count_outcomes(silver_sales, SALES.name, duplicate=-row_count, kept=row_count),
        count_outcomes(
            bronze_tweets,
            TWEETS.name,
            no_text=F.count_if(F.col("text").isNull()),
            too_short=F.count_if(~has_enough_text()),
            duplicate=F.count_if(has_enough_text()),
        ),
        count_outcomes(
            silver_tweets,
            TWEETS.name,
            duplicate=-row_count,
            kept_unknown_product=F.count_if(~has_known_product()),
            kept=F.count_if(has_known_product()),
        ),
    ]
    return (
        union_by_name(outcome_dfs)
        .groupBy("feed", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )


def duplicate_conflicts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Report order lines duplicated in bronze, whether their amounts conflict, and the sales dropped by deduplication.

    ``source_lines`` greater than 1 means that distinct lines of an order were deduplicated into one.
    """
    amount_cols = [F.col(name) for name in ("sales", "quantity", "discount", "profit")]
    conflict_checks = [
        (F.min(value) != F.max(value)) | F.count(value).between(1, F.count("*") - 1)
        for value in amount_cols
    ]
    duplicates_df = (
        bronze.filter(is_valid_sale())
        .groupBy(*SALES_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("row_id").alias("source_lines"),
            F.greatest(*conflict_checks).alias("amounts_differ"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") > 1)
    )
    retained_df = silver.select(*SALES_KEY, F.col("sales").alias("kept_sales"))
    # Sum amounts in buckets by magnitude, and subtract the retained amount only from its own bucket.
    # Subtracting a large amount from the overall total would lose the small ones to floating-point rounding.
    magnitude_buckets = bronze.filter(is_valid_sale()).groupBy(
        *SALES_KEY, F.floor(F.log2("sales")).alias("magnitude")
    )
    retained_amount = F.when(
        F.col("magnitude") == F.floor(F.log2("kept_sales")), F.col("kept_sales")
    ).otherwise(0.0)
    dropped_df = (
        null_safe_join(
            magnitude_buckets.agg(F.sum("sales").alias("sales")), retained_df, SALES_KEY
        )
        .groupBy(*SALES_KEY, "kept_sales")
        .agg(F.sum(F.col("sales") - retained_amount).alias("dropped_sales"))
    )
    return null_safe_join(
        duplicates_df, dropped_df.filter(F.col("dropped_sales") > 0), SALES_KEY
    ).select(
        *SALES_KEY,
        "copies",
        "source_lines",
        "amounts_differ",
        "kept_sales",
        "dropped_sales",
        "first_seen",
        "last_seen",
    )


def column_profile(bronze_sales: DataFrame, bronze_tweets: DataFrame) -> DataFrame:
    """Count nulls, 'nan' placeholders, blanks and exact distinct values for every source field in bronze.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    sales_profile_df = profile_fields(bronze_sales, SALES.name, ORDER_FIELDS)
    return sales_profile_df.unionByName(
        profile_fields(bronze_tweets, TWEETS.name, TWEET_FIELDS)
    )


def profile_fields(df: DataFrame, feed_name: str, field_types: dict) -> DataFrame:
    """Compute the ``column_profile`` rows for one table, given a mapping of field names to data types."""
    double_fields = [
        name for name, data_type in field_types.items() if data_type == DOUBLE
    ]
    # Adding zero normalises -0.0 to 0.0, so that they count as one distinct value.
    string_cols = [
        (F.col(name) + 0 if name in double_fields else F.col(name))
        .cast("string")
        .alias(name)
        for name in field_types
    ]
    unpivoted_df = df.select(*string_cols).unpivot(
        [], list(field_types), "column_name", "value"
    )
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("copies")
    )
    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(field_types))).alias("column_name")
    )

    def count_rows_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    value = F.col("value")
    nan_placeholder = F.when(F.col("column_name").isin(double_fields), "NaN").otherwise(
        "nan"
    )
    return (
        value_counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(F.lit(feed_name).alias("feed"), "column_name")
        .agg(
            count_rows_if(F.lit(True)).alias("row_count"),
            count_rows_if(value.isNull()).alias("null_count"),
            count_rows_if(value == nan_placeholder).alias("nan_count"),
            count_rows_if(F.trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def ingestion_lag(bronze_sales: DataFrame, bronze_tweets: DataFrame) -> DataFrame:
    """Compute producer-to-topic lag in microseconds by feed and UTC month, with exact percentiles.

    A negative lag means the producer's clock is ahead. Rows without a parseable timestamp are excluded from lag statistics.
    """
    lag = F.unix_micros("kafka_timestamp") - F.unix_micros(
        parse_producer_timestamp(F.col("ingestion_timestamp"))
    )
    month = F.trunc(to_utc_date(F.col("kafka_timestamp")), "month")
    lag_df = union_by_name(
        df.select(
            F.lit(feed.name).alias("feed"), month.alias("month_start"), lag.alias("lag")
        )
        for feed, df in ((SALES, bronze_sales), (TWEETS, bronze_tweets))
    )
    return (
        compute_value_distribution(lag_df, ["feed", "month_start"], "lag")
        .groupBy("feed", "month_start")
        .agg(
            F.sum("copies").alias("message_count"),
            F.max("valued").alias("timed_count"),
            F.sum(F.when(F.col("lag") < 0, F.col("copies")).otherwise(0)).alias(
                "negative_count"
            ),
            percentile("lag", 50).alias("median_lag_us"),
            percentile("lag", 99).alias("p99_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )
