"""Reports that evaluate the keyword rules on silver tweets and suggest improvements."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import (
    DEFAULT_KEYWORD_RULES,
    KeywordRules,
    normalize_for_matching,
)
from tillvoice.functions.text import has_whole_word, terms
from tillvoice.layers.gold import CATEGORY_KEY
from tillvoice.layers.labels import LABEL_COLUMNS, with_labels
from tillvoice.operators.dedup import deduplicate_by_max
from tillvoice.operators.frames import with_pushdown_barrier, create_local_df
from tillvoice.operators.ranking import top_n_per_group
from tillvoice.schemas import STRING, build_schema

# Maps each labelling task to its (rule-based label column, human-reviewed label column).
LABEL_COLUMNS_BY_TASK = {
    "complaint": ("complaint_category", "judged_complaint"),
    "product": ("product_category", "judged_product"),
    "sentiment": ("sentiment", "judged_sentiment"),
}

_ABSENT, _INSIDE_WORD, _WHOLE_WORD = range(3)


def whole_word_labels(
    tweets: DataFrame, rules: KeywordRules = DEFAULT_KEYWORD_RULES
) -> DataFrame:
    """Relabel tweets using whole-word matching, and set ``changed`` where any label differs from the stored one."""
    labels = F.struct(*LABEL_COLUMNS)
    original = tweets.select("tweet_id", "text", labels.alias("stored"))
    relabelled = with_labels(original, replace(rules, whole_words=True))
    return relabelled.select(
        "tweet_id", *LABEL_COLUMNS, (labels != F.col("stored")).alias("changed")
    )


def keyword_hit_stats(
    tweets: DataFrame, rules: KeywordRules = DEFAULT_KEYWORD_RULES
) -> DataFrame:
    """Count the tweets that contain each complaint and product keyword.

    Also counts how many of those tweets match the keyword as a whole word, are labelled by a
    higher-priority keyword list instead, or get their label from that keyword alone.
    """
    keyword_lists = [
        (rule_set, label, [keyword.lower() for keyword in keywords])
        for rule_set, lexicon in (
            ("complaint", rules.complaints),
            ("product", rules.products),
        )
        for label, keywords in lexicon.lists
    ]
    normalized = F.col("folded")

    def classify_match(keyword: str) -> Column:
        match_type = F.when(
            has_whole_word(normalized.cast("string"), keyword), _WHOLE_WORD
        ).otherwise(_INSIDE_WORD)
        return F.when(rules.holds(normalized, keyword), match_type).otherwise(_ABSENT)

    def match_keywords(rule_set: str, label: str, keywords: list[str]) -> Column:
        return F.struct(
            F.lit(rule_set).alias("rule_set"),
            F.lit(label).alias("rule_label"),
            F.lit(keywords).alias("keywords"),
            F.array(*map(classify_match, keywords)).alias("findings"),
        )

    matches = with_pushdown_barrier(
        tweets, "folded", normalize_for_matching(F.col("text"))
    ).withColumns(
        {
            f"list_{index}": match_keywords(*keyword_list)
            for index, keyword_list in enumerate(keyword_lists)
        }
    )
    complaint_label = F.when(
        F.col("rule_set") == "complaint", F.col("complaint_category")
    )
    is_assigned_label = complaint_label.otherwise(F.col("product_category")) == F.col(
        "rule_label"
    )
    hit_counts = (
        matches.select(
            *CATEGORY_KEY, F.inline(F.array(*matches.columns[-len(keyword_lists) :]))
        )
        .withColumn("list_hits", F.size(F.array_remove("findings", _ABSENT)))
        .filter(F.array_max("findings") > _ABSENT)
        .select("*", F.posexplode("findings").alias("place", "finding"))
        .filter(F.col("finding") > _ABSENT)
        .groupBy("rule_set", F.get("keywords", "place").alias("keyword"), "rule_label")
        .agg(
            F.count("*").alias("hit_tweets"),
            F.count_if(F.col("finding") == _WHOLE_WORD).alias("whole_word_tweets"),
            F.count_if(~is_assigned_label).alias("overruled_tweets"),
            F.count_if(is_assigned_label & (F.col("list_hits") == 1)).alias(
                "sole_tweets"
            ),
        )
    )
    all_keywords = create_local_df(
        tweets.sparkSession,
        [
            (rule_set, keyword, label)
            for rule_set, label, keywords in keyword_lists
            for keyword in keywords
        ],
        build_schema(rule_set=STRING, keyword=STRING, rule_label=STRING),
    )
    return all_keywords.join(hit_counts, all_keywords.columns, "left").fillna(0)


def unlabelled_terms(
    tweets: DataFrame, top: int = 100, rules: KeywordRules = DEFAULT_KEYWORD_RULES
) -> DataFrame:
    """Return keyword candidates for each rule set: the most frequent terms in tweets that have its default label.

    A term qualifies if at least two thirds of the tweets containing it are unlabelled, which excludes filler words.
    """
    unlabelled_flags = {
        "complaint": F.col("complaint_category") == rules.complaints.default,
        "product": F.col("product_category") == rules.products.default,
    }
    unlabelled_count = F.col("unlabelled_tweets")
    total_count = F.col("all_tweets")
    candidates = (
        with_pushdown_barrier(
            tweets,
            "missed",
            F.struct(*(col.alias(name) for name, col in unlabelled_flags.items())),
        )
        .select("missed.*", F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("all_tweets"),
            *(F.count_if(name).alias(name) for name in unlabelled_flags),
        )
        .unpivot(
            ["term", "all_tweets"],
            list(unlabelled_flags),
            "rule_set",
            "unlabelled_tweets",
        )
        .filter(unlabelled_count * 3 >= total_count * 2)
    )
    ranked = top_n_per_group(
        candidates,
        ["rule_set"],
        [unlabelled_count.desc(), F.col("term")],
        top,
        "term_rank",
    )
    share = (unlabelled_count / total_count).alias("unlabelled_share")
    return ranked.select(
        "rule_set", "term", "term_rank", unlabelled_count, total_count, share
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each tweet's review with the highest review_id. Null labels are not filled from earlier reviews."""
    return deduplicate_by_max(reviews, ["tweet_id"], first_by=["review_id"])


def rule_confusion_matrix(tweets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute a confusion matrix of rule-based against human-reviewed labels for each of the three tasks.

    On rows where the labels match, ``share_of_judged`` is the rule's recall and ``share_of_ruled`` is its precision.
    """
    label_pairs = [
        F.struct(
            F.lit(task).alias("task"),
            F.col(actual).alias("judged_label"),
            F.col(predicted).alias("rule_label"),
        )
        for task, (predicted, actual) in LABEL_COLUMNS_BY_TASK.items()
    ]

    def normalize_by(label_column: str) -> Column:
        return F.col("tweet_count") / F.sum("tweet_count").over(
            Window.partitionBy("task", label_column)
        )

    return (
        tweets.join(get_latest_reviews(reviews), "tweet_id")
        .select(F.inline(F.array(*label_pairs)))
        .filter(F.col("judged_label").isNotNull())
        .groupBy("task", "judged_label", "rule_label")
        .agg(F.count("*").alias("tweet_count"))
        .withColumns(
            {
                "share_of_judged": normalize_by("judged_label"),
                "share_of_ruled": normalize_by("rule_label"),
            }
        )
    )
