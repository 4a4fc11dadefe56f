"""Cluster tweets that have no complaint category into themes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import GENERAL_INQUIRY
from tillvoice.functions.text import terms
from tillvoice.operators.ranking import top_n_per_group
from tillvoice.sources.scratch import materialise

# A term is distinctive if its rate in unlabelled tweets is at least this multiple of its rate in labelled ones.
MIN_LIFT = 1.5
# Dimension of the hashed feature vectors, independent of vocabulary size.
NUM_FEATURES = 1 << 12

_URL_PATTERN = r"https?://\S+"


def discover_themes(
    tweets: DataFrame,
    themes: int = 60,
    max_terms: int = 5,
    default_label: str = GENERAL_INQUIRY,
    seed: int = 7,
) -> DataFrame:
    """Return the theme ID, top theme terms and theme size for each tweet with the default complaint label.

    Themes are k-means clusters of TF-IDF vectors under cosine distance, since a tweet is too short to mix topics.
    A large theme whose terms describe a complaint is a candidate for a new keyword list. Tweets with no distinctive
    terms are indistinguishable from labelled ones and go into one extra theme, whose ID is ``themes``.
    """
    tokenized_df = tweets.select(
        "tweet_id",
        (F.col("complaint_category") == default_label).alias("unlabelled"),
        terms(F.regexp_replace("text", _URL_PATTERN, " ")).alias("terms"),
    )
    documents_df = materialise(tokenized_df, "theme-documents")
    tweet_terms_df = documents_df.filter("unlabelled").select(
        "tweet_id", F.explode_outer("terms").alias("term")
    )
    grouped_by_tweet = tweet_terms_df.join(
        _select_distinctive_terms(documents_df), "term", "left"
    ).groupBy("tweet_id")
    # Apply the weights by repeating each term ``weight`` times in the tweet's bag of words.
    weighted_terms = F.flatten(
        F.collect_list(F.array_repeat("term", F.zeroifnull("weight")))
    )
    bags_df = grouped_by_tweet.agg(
        weighted_terms.alias("bag"), F.collect_list("term").alias("terms")
    ).sortWithinPartitions("tweet_id")
    bags_df = materialise(bags_df, "theme-bags")

    assignments_df = bags_df.filter(F.size("bag") == 0).select(
        "tweet_id", F.lit(themes).alias("theme_id"), "terms"
    )
    hashing_tf = HashingTF(
        inputCol="bag", outputCol="features", numFeatures=NUM_FEATURES
    )
    features_df = hashing_tf.transform(bags_df.filter(F.size("bag") > 0))
    if not features_df.isEmpty():
        model = KMeans(k=themes, distanceMeasure="cosine", maxIter=12, seed=seed).fit(
            features_df
        )
        assignments_df = assignments_df.union(
            model.transform(features_df).select("tweet_id", "prediction", "bag")
        )
    assignments_df = materialise(assignments_df, "themes")
    enriched_df = assignments_df.join(
        materialise(_summarize_themes(assignments_df, max_terms), "theme-names"),
        "theme_id",
    )
    return enriched_df.select("tweet_id", "theme_id", "theme_terms", "theme_tweets")


def _select_distinctive_terms(documents_df: DataFrame) -> DataFrame:
    """Return the terms overrepresented in unlabelled tweets, each with an integer IDF-based ``weight``.

    Greetings, product names and sentiment words are just as common in labelled tweets, so they are excluded.
    A term found in only one tweet cannot link it to others, so it gets the minimum weight.
    """
    count_exprs = [
        F.count_if("unlabelled").alias("inside"),
        F.count_if(~F.col("unlabelled")).alias("outside"),
    ]
    unlabelled_count, labelled_count = documents_df.agg(*count_exprs).first()
    is_distinctive = F.col("inside") * float(labelled_count) >= F.col("outside") * (
        unlabelled_count * MIN_LIFT
    )
    weight = F.when(
        F.col("inside") > 1, F.ceil(2 * F.log1p(unlabelled_count / F.col("inside")))
    ).otherwise(1)
    weights_df = (
        documents_df.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*count_exprs)
        .filter(
            is_distinctive
            & (F.col("inside") > 0)
            & ~F.col("term").isin(StopWordsRemover.loadDefaultStopWords("english"))
        )
        .select("term", weight.cast("int").alias("weight"))
    )
    return materialise(weights_df, "term-weights")


def _summarize_themes(assignments_df: DataFrame, max_terms: int) -> DataFrame:
    """Return each theme's size and top terms, excluding terms with less than 10% of the top term's weight."""
    term_counts_df = (
        assignments_df.select("theme_id", F.explode("terms").alias("term"))
        .groupBy("theme_id", "term")
        .count()
    )
    top_terms_df = top_n_per_group(
        term_counts_df,
        ["theme_id"],
        [F.desc("count"), F.col("term")],
        max_terms,
        "place",
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term", "count")))
    ranked_df = top_terms_df.groupBy("theme_id").agg(sorted_terms.alias("top"))
    significant_terms = F.filter(
        "top", lambda entry: entry["count"] * 10 >= F.col("top")[0]["count"]
    )
    theme_terms_df = ranked_df.select(
        "theme_id", F.array_join(significant_terms["term"], ", ").alias("theme_terms")
    )
    theme_sizes_df = assignments_df.groupBy("theme_id").agg(
        F.count("*").alias("theme_tweets")
    )
    return theme_sizes_df.join(theme_terms_df, "theme_id", "left").fillna("")
