"""Time-based reports on silver tweets: complaint spikes, repeat complainers and the latest examples."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.dates import created_time, to_utc_date
from tillvoice.layers.labels import is_negative
from tillvoice.operators.frames import with_pushdown_barrier
from tillvoice.operators.ranking import top_n_per_group
from tillvoice.operators.time_windows import with_rolling_count
from tillvoice.sources.scratch import materialise

BASELINE_DAYS = 28


def with_created_time(tweets: DataFrame) -> DataFrame:
    """Add ``created_time`` and its UTC ``created_day``, parsed from any supported timestamp format.

    The silver created_date column is parsed from ISO timestamps only, and most tweets use another format.
    """
    parsed = with_pushdown_barrier(
        tweets, "created_time", created_time(F.col("created_at"))
    )
    return parsed.withColumn("created_day", to_utc_date(F.col("created_time")))


def filter_dated_tweets(tweets: DataFrame) -> DataFrame:
    """Apply ``with_created_time`` and keep only the tweets whose timestamp could be parsed."""
    return with_created_time(tweets).filter(F.col("created_time").isNotNull())


def flag_spike_days(
    tweets: DataFrame, factor: float = 3, min_complaints: int = 5
) -> DataFrame:
    """Count daily tweets per complaint category and flag days that reach ``factor`` times the prior 28-day mean.

    No day is flagged until the data covers a full baseline window.
    """
    counts = (
        filter_dated_tweets(tweets)
        .groupBy("complaint_category", "created_day")
        .agg(F.count("*").alias("complaints"))
    )
    daily_counts = materialise(counts, "daily-complaints")
    window = Window.partitionBy("complaint_category").orderBy(
        F.unix_date("created_day")
    )
    baseline = F.coalesce(
        F.sum("complaints").over(window.rangeBetween(-BASELINE_DAYS, -1)), F.lit(0)
    )
    is_spike = (
        (F.col("complaints") >= min_complaints)
        & (F.col("complaints") * BASELINE_DAYS >= F.col("previous_28_days") * factor)
        & (
            F.datediff("created_day", daily_counts.agg(F.min("created_day")).scalar())
            >= BASELINE_DAYS
        )
    )
    return daily_counts.withColumn("previous_28_days", baseline).withColumn(
        "is_spike", is_spike
    )


def repeat_complainers(tweets: DataFrame, min_tweets: int = 3) -> DataFrame:
    """Return authors of repeated negative tweets, with their top complaint category and peak 7-day rolling count."""
    counts_by_timestamp = (
        with_created_time(tweets.filter(is_negative() & F.col("author_id").isNotNull()))
        .groupBy("author_id", "complaint_category", "created_time")
        .agg(F.count("*").alias("tweets"))
    )
    category_stats = (
        with_rolling_count(
            counts_by_timestamp,
            "author_id",
            "created_time",
            "tweets",
            timedelta(days=7),
        )
        .groupBy("author_id", "complaint_category")
        .agg(
            F.sum("tweets").alias("tweets"),
            F.min("created_time").alias("first_time"),
            F.max("created_time").alias("last_time"),
            F.max("trailing").alias("peak"),
        )
    )
    top_category = F.min_by(
        "complaint_category", F.struct(-F.col("tweets"), "complaint_category")
    )
    return (
        category_stats.groupBy("author_id")
        .agg(
            F.sum("tweets").alias("negative_tweets"),
            top_category.alias("main_complaint"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("peak").alias("most_in_7_days"),
        )
        .filter(F.col("negative_tweets") >= min_tweets)
    )


def drilldown(tweets_detail: DataFrame, newest: int = 20) -> DataFrame:
    """Return the latest tweets for each heatmap cell and sentiment, with the group's total tweet count."""
    group_keys = ["product_category", "complaint_category", "sentiment"]
    sort_order = [F.desc_nulls_last("created_time"), F.asc_nulls_last("tweet_id")]
    latest_tweets = top_n_per_group(
        with_created_time(tweets_detail), group_keys, sort_order, newest, "recency_rank"
    )
    group_sizes = tweets_detail.groupBy(*group_keys).agg(
        F.count("*").alias("group_tweets")
    )
    examples = latest_tweets.select(
        *group_keys, "recency_rank", "tweet_id", "text", "created_time"
    )
    return examples.join(group_sizes, group_keys)
