"""Reports on support conversations, reconstructed from an export of both customer and company tweets.

Replies are linked only by in_response_to_tweet_id, because the lists in response_tweet_id are often incomplete.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.dates import created_time, to_utc_date
from tillvoice.functions.lexicon import UNKNOWN
from tillvoice.layers.labels import has_known_product, with_labels
from tillvoice.operators.ancestry import find_roots
from tillvoice.operators.dedup import deduplicate_by_max
from tillvoice.operators.ranking import percentile, compute_value_distribution
from tillvoice.operators.salting import salted_left_join, with_group_size
from tillvoice.sources.scratch import materialise

PARENT_ID_COLUMN = "in_response_to_tweet_id"
SECONDS_PER_HOUR = 3600


def _deduplicate_tweets(export: DataFrame, *columns: str) -> DataFrame:
    """Materialise one row per tweet_id with its parent ID and ``columns``, which may include labels or ``second``."""
    tweets = deduplicate_by_max(export, ["tweet_id"])
    enriched = with_labels(tweets).withColumn(
        "second", F.unix_seconds(created_time(F.col("created_at")))
    )
    return materialise(
        enriched.select("tweet_id", PARENT_ID_COLUMN, *columns), "conversations"
    )


def threads(export: DataFrame) -> DataFrame:
    """Return each tweet's root, depth and thread size. All are null if a cycle prevents it from reaching a root."""
    ancestry = find_roots(_deduplicate_tweets(export), "tweet_id", PARENT_ID_COLUMN)
    nodes = ancestry.select(
        "tweet_id", F.col("root").alias("root_id"), F.col("depth").cast("int")
    )
    with_sizes = with_group_size(
        materialise(nodes, "threads"),
        "root_id",
        spread_by="tweet_id",
        name="thread_size",
    )
    return with_sizes.select(*nodes.columns, "thread_size")


def inherited_products(export: DataFrame) -> DataFrame:
    """Return each customer tweet's product, falling back to the nearest ancestor customer tweet that names one."""
    tweets = _deduplicate_tweets(export, "inbound", "product_category")
    customer_product = F.when(
        F.col("inbound") & has_known_product(), F.col("product_category")
    )
    ancestry = find_roots(tweets, "tweet_id", PARENT_ID_COLUMN, mark=customer_product)
    # A tweet that names a product is its own source, even if it has no reachable root.
    has_own_product = has_known_product()
    return (
        tweets.filter("inbound")
        .join(ancestry, "tweet_id")
        .select(
            "tweet_id",
            F.col("product_category").alias("own_category"),
            F.coalesce(customer_product, "nearest.value", F.lit(UNKNOWN)).alias(
                "product_category"
            ),
            F.when(has_own_product, F.col("tweet_id"))
            .otherwise(F.col("nearest.node"))
            .alias("source_tweet_id"),
            F.when(has_own_product, 0)
            .otherwise(F.col("nearest.hops").cast("int"))
            .alias("hops"),
        )
    )


def summarize_conversations(export: DataFrame) -> DataFrame:
    """Return the complaint category, length, and first and last sentiment of each conversation with a customer."""
    tweets = _deduplicate_tweets(
        export, "inbound", "second", "complaint_category", "sentiment"
    )
    ancestry = find_roots(tweets, "tweet_id", PARENT_ID_COLUMN).filter(
        F.col("root").isNotNull()
    )
    customer_turn = F.when(
        F.col("inbound"),
        F.struct("depth", "second", "tweet_id", "complaint_category", "sentiment"),
    )
    return (
        tweets.join(ancestry, "tweet_id")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.count_if("inbound").alias("customer_tweets"),
            F.count_if(~F.col("inbound")).alias("company_tweets"),
            F.min(customer_turn)["complaint_category"].alias("complaint_category"),
            F.min(customer_turn)["sentiment"].alias("first_sentiment"),
            F.max(customer_turn)["sentiment"].alias("last_sentiment"),
            (F.max("second") - F.min("second")).alias("duration_seconds"),
        )
        .filter(F.col("customer_tweets") > 0)
    )


def first_responses(export: DataFrame) -> DataFrame:
    """Return each customer tweet's ``asked_time``, company reply count, and first reply at or after that time."""
    tweets = _deduplicate_tweets(
        export, "inbound", "author_id", "second", "complaint_category"
    )
    customer_tweets = tweets.filter("inbound")
    replies = tweets.filter(
        ~F.col("inbound") & F.col(PARENT_ID_COLUMN).isNotNull()
    ).select(
        F.col(PARENT_ID_COLUMN).alias("tweet_id"),
        F.col("tweet_id").alias("reply_id"),
        F.col("author_id").alias("reply_account"),
        F.col("second").alias("replied"),
    )
    wait_seconds = F.col("replied") - F.col("second")
    valid_reply = F.when(
        wait_seconds >= 0,
        F.struct(wait_seconds.alias("wait_seconds"), "reply_id", "reply_account"),
    )
    reply_stats = (
        salted_left_join(
            replies,
            customer_tweets.select("tweet_id", "second"),
            "tweet_id",
            spread_by="reply_id",
        )
        .groupBy("tweet_id")
        .agg(F.count("*").alias("company_replies"), F.min(valid_reply).alias("first"))
    )
    return customer_tweets.join(reply_stats, "tweet_id", "left").select(
        "tweet_id",
        "complaint_category",
        F.coalesce("company_replies", F.lit(0)).alias("company_replies"),
        "first.reply_id",
        "first.reply_account",
        "first.wait_seconds",
        F.timestamp_seconds("second").alias("asked_time"),
    )


def account_scorecard(responses: DataFrame) -> DataFrame:
    """Aggregate ``first_responses`` output into response time metrics per company account and complaint category."""
    group_keys = ["reply_account", "complaint_category"]
    wait_seconds = F.col("wait_seconds")
    frequency = F.col("copies")
    within_hour_count = F.sum(
        F.when(wait_seconds <= SECONDS_PER_HOUR, frequency).otherwise(0)
    )
    return (
        compute_value_distribution(
            responses.filter(F.col("reply_id").isNotNull()), group_keys, "wait_seconds"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("answered_tweets"),
            (within_hour_count / F.sum(frequency)).alias("within_hour_share"),
            (F.sum(wait_seconds.cast("double") * frequency) / F.sum(frequency)).alias(
                "avg_wait_seconds"
            ),
            percentile("wait_seconds", 50).alias("median_wait_seconds"),
            percentile("wait_seconds", 90).alias("p90_wait_seconds"),
        )
    )


def daily_backlog(responses: DataFrame) -> DataFrame:
    """Count opened, answered and waiting tweets per complaint category and UTC day from ``first_responses`` output.

    A tweet that never gets a reply stays in the backlog. Days without events have no row.
    """
    answered_time = F.timestamp_seconds(
        F.unix_seconds("asked_time") + F.col("wait_seconds")
    )
    event_times = [F.col("asked_time").alias("opened"), answered_time.alias("answered")]
    cumulative_window = Window.partitionBy("complaint_category").orderBy("day")
    return (
        responses.unpivot("complaint_category", event_times, "event", "time")
        .filter(F.col("time").isNotNull())
        .groupBy("complaint_category", to_utc_date(F.col("time")).alias("day"))
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "answered")
            )
        )
        .withColumn(
            "waiting",
            F.sum(F.col("opened") - F.col("answered")).over(cumulative_window),
        )
    )
