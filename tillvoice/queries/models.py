"""Machine learning queries: classification, topic modelling, segmentation and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillvoice.learning import classifiers, sales_models
from tillvoice.learning.customers import segment_customers
from tillvoice.learning.themes import discover_themes
from tillvoice.queries.inputs import sales, tweets
from tillvoice.sources.dataset import read_table
from tillvoice.sources.scratch import new_scratch_path

FORECAST_START = date(2024, 7, 1)


def learned_complaint_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tweet's complaint category with a classifier trained on the reviewed tweets."""
    reviews = read_table(spark, data_dir, "tweet_reviews")
    model_path = new_scratch_path(spark, "complaint-model")
    return classifiers.learn_complaint_category(
        tweets(spark, data_dir), reviews, model_path
    )


def learned_negative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each tweet is negative, for prioritising the support queue."""
    reviews = read_table(spark, data_dir, "tweet_reviews")
    model_path = new_scratch_path(spark, "sentiment-model")
    return classifiers.learn_negative_score(
        tweets(spark, data_dir), reviews, model_path
    )


def learned_product_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product category of tweets that the keyword rules label as unknown."""
    reviews = read_table(spark, data_dir, "tweet_reviews")
    model_path = new_scratch_path(spark, "product-model")
    return classifiers.learn_missing_products(
        tweets(spark, data_dir), reviews, model_path
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A theme, with its typical terms, for every tweet that falls to 'General Inquiry'."""
    return discover_themes(tweets(spark, data_dir))


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model margin against discount for each sub-category and estimate the break-even discount."""
    return sales_models.fit_discount_margin_model(sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(sales(spark, data_dir))


def category_sales_forecast(
    spark: SparkSession, data_dir: str, start_month: date = FORECAST_START
) -> DataFrame:
    """Return a six-month sales forecast per category, alongside the actuals."""
    return sales_models.forecast_category_sales(sales(spark, data_dir), start_month)
