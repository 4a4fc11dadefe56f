"""Silver layer: one cleaned, typed and labelled row per order line and per tweet.

Deduplication keeps the row with the latest message timestamp per key, and the greatest row on a tie.
Filtering runs before deduplication, and casting and labelling after it, to avoid processing duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.dates import leading_date
from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.functions.numbers import finite_or_null, is_positive_amount
from tillvoice.functions.text import word_count
from tillvoice.layers.labels import LABEL_COLUMNS, with_labels
from tillvoice.operators.dedup import (
    select_deduplicated_columns,
    deduplicate_by_max,
    split_duplicate_candidates,
)
from tillvoice.operators.frames import create_empty_df
from tillvoice.schemas import SALES, TWEETS, Feed

SALES_KEY = ("order_id", "product_id")
TWEET_KEY = ("tweet_id",)
SHORT_TEXT_MAX_LENGTH = 10

# Bronze source columns for each derived column in silver sales.
_SOURCE_COLUMNS = {
    "order_year": ["order_date"],
    "order_month": ["order_date"],
    "order_quarter": ["order_date"],
    "profit_margin": ["sales", "profit"],
    "is_profitable": ["profit"],
}


def is_valid_sale() -> Column:
    """Return whether a bronze order line has a finite, positive sales amount."""
    return is_positive_amount(F.col("sales"))


def has_enough_text() -> Column:
    """Return whether a bronze tweet's untrimmed text is longer than ten code points."""
    return F.length("text") > SHORT_TEXT_MAX_LENGTH


def deduplicate_sales(bronze_df: DataFrame, feed: Feed = SALES) -> DataFrame:
    """Return the latest valid bronze row for each order and product."""
    valid_df = bronze_df.select(*feed.bronze_schema.names).filter(is_valid_sale())
    return deduplicate_by_max(valid_df, SALES_KEY, first_by=["kafka_timestamp"])


def enrich_sales(order_lines_df: DataFrame) -> DataFrame:
    """Parse dates, replace non-finite amounts with null, and add calendar and profit columns."""
    typed_df = order_lines_df.withColumns(
        {
            "order_date": leading_date(F.col("order_date")),
            "ship_date": leading_date(F.col("ship_date")),
            "discount": finite_or_null(F.col("discount")),
            "profit": finite_or_null(F.col("profit")),
        }
    )
    return typed_df.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
            "profit_margin": F.try_divide("profit", "sales") * 100,
            "is_profitable": F.coalesce(F.col("profit") > 0, F.lit(False)),
            "silver_processed_date": F.current_timestamp(),
        }
    )


def clean_sales(
    bronze_df: DataFrame, feed: Feed = SALES, is_stored: bool = False
) -> DataFrame:
    """Build silver sales from bronze order lines.

    If ``is_stored`` is set, bronze is scanned more than once so that rows without duplicates can skip the shuffle.
    """
    if not is_stored:
        return enrich_sales(deduplicate_sales(bronze_df, feed))
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        bronze_df.select(*feed.bronze_schema.names).filter(is_valid_sale()), SALES_KEY
    )
    return enrich_sales(
        unique_df.unionByName(deduplicate_sales(duplicate_candidates_df, feed))
    )


def clean_sales_columns(bronze_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute only the given columns of ``clean_sales``, for reports with no stored silver table to prune."""
    required_columns = dict.fromkeys(
        source for name in columns for source in _SOURCE_COLUMNS.get(name, [name])
    )
    valid_df = bronze_df.select(*SALES.bronze_schema.names).filter(is_valid_sale())
    deduplicated_df = select_deduplicated_columns(
        valid_df, SALES_KEY, ["kafka_timestamp", "row_id"], list(required_columns)
    )
    full_schema_df = deduplicated_df.unionByName(
        create_empty_df(bronze_df.sparkSession, SALES.bronze_schema),
        allowMissingColumns=True,
    )
    return enrich_sales(full_schema_df).select(*columns)


def deduplicate_tweets(bronze_df: DataFrame, feed: Feed = TWEETS) -> DataFrame:
    """Return the latest valid bronze row for each tweet."""
    valid_df = bronze_df.select(*feed.bronze_schema.names).filter(has_enough_text())
    return deduplicate_by_max(valid_df, TWEET_KEY, first_by=["kafka_timestamp"])


def enrich_tweets(
    tweets: DataFrame,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
    to_store: bool = False,
) -> DataFrame:
    """Add the three labels, text length, word count, and the creation date if it is in ISO format."""
    return with_labels(tweets, rules, to_store).select(
        *tweets.columns,
        *LABEL_COLUMNS,
        F.length("text").alias("text_length"),
        word_count(F.col("text")).alias("word_count"),
        leading_date(F.col("created_at")).alias("created_date"),
        F.current_timestamp().alias("silver_processed_date"),
    )


def clean_tweets(
    bronze_df: DataFrame,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
    feed: Feed = TWEETS,
    to_store: bool = False,
) -> DataFrame:
    """Build silver tweets from bronze tweets."""
    return enrich_tweets(deduplicate_tweets(bronze_df, feed), rules, to_store)
