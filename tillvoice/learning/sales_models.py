"""Least-squares sales models, fitted for all groups at once using aggregate functions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.numbers import finite_or_null
from tillvoice.sources.scratch import materialise

MONTHS_PER_YEAR = 12


def fit_discount_margin_model(sales: DataFrame) -> DataFrame:
    """Fit margin = intercept + slope * discount per sub-category, and compute the break-even discount."""
    # With a constant discount, floating-point error could be mistaken for variance and give an extreme slope.
    discount_varies = F.min("discount") < F.max("discount")
    intercept = F.col("intercept")
    slope = F.col("slope")
    return (
        sales.dropna(subset=["discount", "profit_margin"])
        .groupBy("sub_category")
        .agg(
            F.count("*").alias("line_count"),
            F.when(
                discount_varies, F.regr_intercept("profit_margin", "discount")
            ).alias("intercept"),
            F.when(discount_varies, F.regr_slope("profit_margin", "discount")).alias(
                "slope"
            ),
        )
        .withColumn(
            "break_even_discount",
            F.when((slope < 0) & (intercept > 0), -intercept / slope),
        )
    )


def forecast_category_sales(
    sales: DataFrame, first_month: date, horizon: int = 6
) -> DataFrame:
    """Forecast each category's monthly sales from ``first_month`` on, fitting only on earlier order lines.

    The forecast is the category's linear trend times a seasonal index. The index is shared by all categories,
    since small ones have too little data to estimate their own seasonality. ``actual_sales`` and
    ``baseline_sales`` (the mean of the last twelve months) are included for backtesting.
    """
    forecast_start = F.lit(first_month.replace(day=1))
    month_offset = F.col("step")
    monthly_sales = F.col("sold")
    monthly_totals_df = (
        sales.dropna(subset=["category", "order_date"])
        .groupBy(
            "category",
            F.months_between(F.trunc("order_date", "month"), forecast_start)
            .cast("int")
            .alias("step"),
        )
        .agg(F.sum("sales").alias("sold"))
    )
    monthly_totals_df = materialise(monthly_totals_df, "monthly-sales")
    history_df = monthly_totals_df.filter(month_offset < 0)

    # Months before the first sale of any category are unknown rather than zero.
    min_offset = history_df.agg(F.min(month_offset)).first()[0] or 0
    all_offsets = F.explode(F.sequence(F.lit(min_offset), F.lit(horizon - 1))).alias(
        "step"
    )
    series_df = (
        history_df.select("category")
        .distinct()
        .select("category", all_offsets)
        .join(monthly_totals_df, ["category", "step"], "left")
        .fillna(0.0)
        .withColumns(
            {
                "season": F.pmod(month_offset, F.lit(MONTHS_PER_YEAR)),
                "known": month_offset < 0,
            }
        )
    )
    series_df = materialise(series_df, "monthly-sales")

    category_window = Window.partitionBy("category")
    deseasonalized = F.when(F.col("known"), F.try_divide(monthly_sales, "index"))
    trend = (
        F.regr_intercept(deseasonalized, month_offset).over(category_window)
        + F.regr_slope(deseasonalized, month_offset).over(category_window)
        * month_offset
    )
    baseline = (
        F.sum(F.when(month_offset.between(-MONTHS_PER_YEAR, -1), monthly_sales)).over(
            category_window
        )
        / MONTHS_PER_YEAR
    )
    forecast = F.coalesce(
        finite_or_null(F.col("trend") * F.col("index")), "baseline_sales"
    )
    return (
        series_df.join(
            _compute_seasonal_index(series_df.filter("known")), "season", "left"
        )
        .fillna({"index": 1.0})
        .withColumns({"trend": trend, "baseline_sales": baseline})
        .filter(month_offset >= 0)
        .select(
            "category",
            F.add_months(forecast_start, month_offset).alias("month_start"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
            monthly_sales.alias("actual_sales"),
            "baseline_sales",
        )
    )


def _compute_seasonal_index(series_df: DataFrame) -> DataFrame:
    """Return each calendar month's ratio of sales to the centred 12-month moving average, across all categories."""
    monthly_totals_df = series_df.groupBy("step", "season").agg(
        F.sum("sold").alias("sold")
    )
    # The centred window spans thirteen months, with half weight on the first and last.
    shift = F.explode(
        F.sequence(F.lit(-MONTHS_PER_YEAR // 2), F.lit(MONTHS_PER_YEAR // 2))
    )
    weight = F.when(F.abs("shift") == MONTHS_PER_YEAR // 2, 0.5).otherwise(1.0)
    moving_avg_df = (
        monthly_totals_df.withColumn("shift", shift)
        .groupBy((F.col("step") + F.col("shift")).alias("step"))
        .agg(
            (F.sum(F.col("sold") * weight) / MONTHS_PER_YEAR).alias("level"),
            F.sum(weight).alias("covered"),
        )
        .filter(F.col("covered") == MONTHS_PER_YEAR)
    )
    grouped_by_season = monthly_totals_df.join(moving_avg_df, "step").groupBy("season")
    return grouped_by_season.agg(
        F.try_divide(F.sum("sold"), F.sum("level")).alias("index")
    )
