"""Text classifiers trained on human review labels, which the keyword rules only approximate."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import NEGATIVE, UNKNOWN
from tillvoice.reports.keywords import LABEL_COLUMNS_BY_TASK, get_latest_reviews
from tillvoice.sources.folders import Folder
from tillvoice.sources.scratch import materialise

log = logging.getLogger(__name__)

HOLDOUT_REPORT_FILE = "holdout.json"

NUM_FEATURES = 1 << 15
# Each Spark task holds one weight per label and feature. More labels than this imply free text and are rejected.
MAX_LABELS = 100
# Split on handles, URLs and any character other than a letter or emoji.
_WORD_SEPARATOR_PATTERN = r"(?:@\w++|https?://\S++|[^\p{L}\p{So}])++"


class TextClassifier:
    """Logistic regression on the hashed tokens of a ``text`` column.

    Feature hashing keeps the model size independent of the vocabulary. A model trained on an empty dataset
    has no labels and predicts null.
    """

    def __init__(self, pipeline_model: PipelineModel):
        self._stages = pipeline_model
        self.labels: list[str] = (
            pipeline_model.stages[-1].getLabels() if pipeline_model.stages else []
        )

    @classmethod
    def train(cls, train_df: DataFrame, target: Column, path: str) -> TextClassifier:
        """Fit a model to predict ``target`` and save it as a Spark ML pipeline. ``path`` must not already exist."""
        PipelineModel(_fit_stages(train_df, target)).save(path)
        # Reload, since a freshly fitted model serializes its training summary and the session into every task.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        return cls(PipelineModel.load(path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label, and ``chances``, a map from each label to its probability."""
        if not self.labels:
            output_types = {"predicted": "string", "chances": "map<string,double>"}
            return df.withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in output_types.items()
                }
            )
        probabilities = F.map_from_arrays(
            F.lit(self.labels), vector_to_array("probability")
        ).alias("chances")
        return self._stages.transform(df.fillna({"text": ""})).select(
            *df.columns, "predicted", probabilities
        )


def split_by_review(tweets: DataFrame, reviews: DataFrame, task: str) -> DataFrame:
    """Return each tweet's text, ``rule_label``, ``verdict`` and ``data_split`` (train, holdout or unreviewed)."""
    rule_col, verdict_col = LABEL_COLUMNS_BY_TASK[task]
    split = (
        F.when(F.col(verdict_col).isNull(), "unreviewed")
        .when(F.col("holdout"), "holdout")
        .otherwise("train")
    )
    joined_df = tweets.join(get_latest_reviews(reviews), "tweet_id", "left").select(
        "tweet_id",
        "text",
        F.col(rule_col).alias("rule_label"),
        F.col(verdict_col).alias("verdict"),
        split.alias("data_split"),
    )
    return materialise(joined_df, f"{task}-examples")


def compute_holdout_accuracy(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the holdout size and the holdout accuracy of both the model and the keyword rules."""
    true_label = F.col("verdict")
    metrics_df = _filter_split(predictions_df, "holdout").agg(
        F.count("*").alias("holdout_tweets"),
        F.avg((F.col("predicted") == true_label).cast("double")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("rule_label") == true_label).cast("double")).alias(
            "keyword_accuracy"
        ),
    )
    return metrics_df.first().asDict()


def learn_complaint_category(
    tweets: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a complaint classifier, and return each tweet's predicted category and its probability."""
    examples_df = split_by_review(tweets, reviews, "complaint")
    predictions_df = TextClassifier.train(
        _filter_split(examples_df, "train"), F.col("verdict"), model_path
    ).predict(examples_df)
    _save_holdout_report(
        tweets.sparkSession, model_path, compute_holdout_accuracy(predictions_df)
    )
    confidence = F.array_max(F.map_values("chances")).alias("confidence")
    return predictions_df.select(
        "tweet_id",
        "data_split",
        F.col("predicted").alias("predicted_category"),
        confidence,
    )


def learn_negative_score(
    tweets: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a binary sentiment classifier, and return each tweet's probability of being negative."""
    examples_df = split_by_review(tweets, reviews, "sentiment")
    is_negative = F.col("verdict") == NEGATIVE
    target = F.when(is_negative, NEGATIVE).otherwise("Other")
    model = TextClassifier.train(
        _filter_split(examples_df, "train"), target, model_path
    )
    # If the training data has examples but no negative ones, the probability is zero.
    score = (
        F.col("chances")[NEGATIVE]
        if NEGATIVE in model.labels or not model.labels
        else F.lit(0.0)
    )
    scored_df = model.predict(examples_df).withColumn("negative_score", score)
    if model.labels:
        holdout_df = _filter_split(scored_df, "holdout").select(
            "negative_score", is_negative.cast("double").alias("label")
        )
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="negative_score"
        ).evaluate(holdout_df)
        _save_holdout_report(
            tweets.sparkSession, model_path, {"area_under_roc": roc_auc}
        )
    return scored_df.select("tweet_id", "data_split", "negative_score")


def learn_missing_products(
    tweets: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a product classifier, and apply it to tweets that the keyword rules label as unknown."""
    examples_df = split_by_review(tweets, reviews, "product")
    model = TextClassifier.train(
        _filter_split(examples_df, "train"), F.col("verdict"), model_path
    )
    predictions_df = model.predict(
        examples_df.filter(F.col("rule_label") == UNKNOWN)
    ).fillna({"predicted": UNKNOWN})
    _save_holdout_report(
        tweets.sparkSession, model_path, compute_holdout_accuracy(predictions_df)
    )
    return predictions_df.select(
        "tweet_id", "data_split", F.col("predicted").alias("predicted_product")
    )


def _save_holdout_report(spark: SparkSession, model_path: str, metrics: dict) -> None:
    """Log the holdout metrics and write them to the model directory."""
    log.info("holdout result of %s: %s", model_path, metrics)
    Folder(spark, model_path).write_text(HOLDOUT_REPORT_FILE, json.dumps(metrics))


def _filter_split(examples_df: DataFrame, split: str) -> DataFrame:
    return examples_df.filter(F.col("data_split") == split)


def _fit_stages(train_df: DataFrame, target: Column) -> list[Transformer]:
    labels = sorted(
        label for (label,) in train_df.select(target).distinct().take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(
            f"the verdicts have more than {MAX_LABELS} spellings; map them to labels first"
        )
    if not labels:
        return []
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=_WORD_SEPARATOR_PATTERN
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    indexed_df = train_df.select(
        "text", (F.array_position(F.lit(labels), target) - 1).alias("label")
    )
    # The training set is a small fraction of the tweets, so rebalance it to run fewer tasks per iteration.
    rebalanced_df = indexed_df.hint("rebalance").sortWithinPartitions("text", "label")
    # Standardization would weaken regularization on rare words, which are the ones that overfit.
    regression = LogisticRegression(
        family="multinomial", maxIter=15, regParam=0.001, standardization=False
    )
    model = regression.fit(hashing_tf.transform(tokenizer.transform(rebalanced_df)))
    return [
        tokenizer,
        hashing_tf,
        model,
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
