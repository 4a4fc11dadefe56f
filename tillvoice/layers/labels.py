"""Label rows by their ``text`` column, using keyword lists defined in code or a rule table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions import lexicon
from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.operators.frames import with_pushdown_barrier
from tillvoice.operators.substring_join import substring_join

LABEL_COLUMNS = ("complaint_category", "product_category", "sentiment")


@lru_cache(maxsize=16)
def _build_keyword_columns(rules: KeywordRules) -> dict[str, Column]:
    """Build the label and word count expressions. Cached because each keyword takes several JVM calls."""
    normalized_text = F.col("_folded")
    negative_count, positive_count = (
        rules.words_found(normalized_text, words)
        for words in (rules.negative_words, rules.positive_words)
    )
    return {
        "complaint_category": rules.first_match(normalized_text, rules.complaints),
        "product_category": rules.first_match(normalized_text, rules.products),
        "negative_words": negative_count,
        "positive_words": positive_count,
        # Using each count twice in one projection makes codegen emit it as a separate method. A single method
        # with all keywords would exceed the JIT size limit, and labelling would take twice as long.
        "sentiment": lexicon.sentiment(negative_count, positive_count),
    }


@lru_cache(maxsize=16)
def _build_category_steps(rules: KeywordRules) -> list[tuple[str, Column]]:
    """Build the two category labels as steps, each applying one keyword list to rows that are still unlabelled."""
    steps = []
    for name, category_rules in (
        ("complaint_category", rules.complaints),
        ("product_category", rules.products),
    ):
        step_rules = [
            replace(category_rules, lists=(keyword_list,), default=None)
            for keyword_list in category_rules.lists[:-1]
        ]
        step_rules.append(replace(category_rules, lists=category_rules.lists[-1:]))
        first_label, *fallback_labels = (
            rules.first_match(F.col("_folded"), step_rule) for step_rule in step_rules
        )
        steps += [
            (name, first_label),
            *((name, F.coalesce(name, label)) for label in fallback_labels),
        ]
    return steps


def with_labels(
    df: DataFrame, rules: KeywordRules = DEFAULT_KEYWORD_RULES, to_store: bool = False
) -> DataFrame:
    """Add the three labels and the negative and positive word counts that determine the sentiment.

    Supports batch and streaming DataFrames. Labels that the caller does not select are never computed.

    Set ``to_store`` when writing rows with all labels, to apply one keyword list at a time. Otherwise all searches
    are compiled into one method, and JIT-compiling it can use gigabytes of memory outside the executor heap.
    """
    normalized_df = with_pushdown_barrier(
        df, "_folded", lexicon.normalize_for_matching(F.col("text"))
    )
    labelled_df = normalized_df.withColumns(_build_keyword_columns(rules))
    if to_store:
        for name, step in _build_category_steps(rules):
            labelled_df = with_pushdown_barrier(labelled_df, name, step)
    return labelled_df.drop("_folded")


def label_by_rule_table(
    tweets: DataFrame, rules: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per tweet and matching rule set, using case-insensitive substring matching.

    The label comes from the matching rule with the lowest priority value, with ties broken by lowest rule_id.
    ``matching_rules`` counts all matches. ``tweets`` must be unique on tweet_id. Columns listed in
    ``carry`` are passed through, which avoids joining back to ``tweets``.
    """
    texts_df = tweets.select("tweet_id", *carry, F.lower("text").alias("text"))
    return (
        substring_join(texts_df, _group_rules_by_keyword(rules))
        .groupBy("tweet_id", *carry, "rule_set")
        .agg(
            F.min("winner").alias("winner"),
            F.sum("matching_rules").alias("matching_rules"),
        )
        .select(
            "tweet_id",
            *carry,
            "rule_set",
            "winner.rule_label",
            "winner.rule_id",
            "matching_rules"
        )
    )


def label_by_rule_set(
    tweets: DataFrame, rules: DataFrame, rule_set: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Like ``label_by_rule_table`` for one rule set, but keep unmatched tweets with null rule columns."""
    texts_df = tweets.select("tweet_id", *carry, F.lower("text").alias("text"))
    matches_df = substring_join(
        texts_df,
        _group_rules_by_keyword(rules.filter(F.col("rule_set") == rule_set)),
        keep_texts=True,
    )
    best_match_df = matches_df.groupBy("tweet_id", *carry).agg(
        F.min("winner").alias("winner")
    )
    return best_match_df.select(
        "tweet_id", *carry, "winner.rule_label", "winner.rule_id"
    )


def _group_rules_by_keyword(rules: DataFrame) -> DataFrame:
    """Pre-aggregate rules that share a keyword, so each match produces at most one row per rule set."""
    return rules.groupBy("rule_set", F.lower("keyword").alias("keyword")).agg(
        F.min(F.struct("priority", "rule_id", "rule_label")).alias("winner"),
        F.count("*").alias("matching_rules"),
    )


def is_negative() -> Column:
    return F.col("sentiment") == lexicon.NEGATIVE


def is_defect() -> Column:
    return F.col("complaint_category") == lexicon.PRODUCT_DEFECT


def has_known_product() -> Column:
    return F.col("product_category") != lexicon.UNKNOWN
