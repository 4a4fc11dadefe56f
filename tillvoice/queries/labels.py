"""Keyword labelling and label quality queries."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.layers.labels import label_by_rule_table, with_labels
from tillvoice.queries.inputs import landed_tweets, tweets
from tillvoice.reports import keywords
from tillvoice.sources.dataset import read_table


def complaint_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed tweet with a complaint category, including duplicates and short texts."""
    labelled_df = with_labels(landed_tweets(spark, data_dir))
    return labelled_df.select("tweet_id", "text", "complaint_category")


def product_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed tweet with a product category, including duplicates and short texts."""
    labelled_df = with_labels(landed_tweets(spark, data_dir))
    return labelled_df.select("tweet_id", "text", "product_category")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed tweet's sentiment and the word counts it is derived from."""
    labelled_df = with_labels(landed_tweets(spark, data_dir))
    return labelled_df.select(
        "tweet_id", "text", "negative_words", "positive_words", "sentiment"
    )


def whole_word_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel silver tweets using whole-word keyword matching."""
    return keywords.whole_word_labels(tweets(spark, data_dir))


def rule_table_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label silver tweets with each rule set in the user-supplied keyword table."""
    return label_by_rule_table(
        tweets(spark, data_dir), read_table(spark, data_dir, "keyword_rules")
    )


def keyword_hit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each built-in keyword matches, matches spuriously, is overridden or determines the label."""
    return keywords.keyword_hit_stats(tweets(spark, data_dir))


def unlabelled_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidate keywords for complaint and product labels."""
    return keywords.unlabelled_terms(tweets(spark, data_dir))


def keyword_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of keyword labels against human-reviewed labels, with precision and recall."""
    return keywords.rule_confusion_matrix(
        tweets(spark, data_dir), read_table(spark, data_dir, "tweet_reviews")
    )
