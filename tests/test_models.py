"""Tests for ML models, evaluated on holdout data. Inline tweets and orders are synthetic."""

import itertools
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    START_TIME,
    assert_rows_equal,
    bronze_tweets,
    create_df,
    rows_of,
    tweet,
)
from tillvoice.layers import silver
from tillvoice.learning import classifiers
from tillvoice.learning.customers import segment_customers
from tillvoice.learning.sales_models import forecast_category_sales
from tillvoice.learning.themes import discover_themes
from tillvoice.queries import inputs, models
from tillvoice.schemas import TWEET_REVIEWS_SCHEMA
from tillvoice.sources.dataset import read_table

TEXTS = [
    "it wobbles and squeaks",
    "the van drove past us",
    "it wobbles and squeaks",
    "???????????",
]


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def held_out(spark, sample):
    """Return a function that joins a query's holdout rows to their tweets and latest reviews."""
    reviews_pdf = (
        read_table(spark, sample, "tweet_reviews").toPandas().sort_values("review_id")
    )
    labeled_pdf = (
        inputs.tweets(spark, sample)
        .toPandas()
        .merge(reviews_pdf.drop_duplicates("tweet_id", keep="last"))
    )

    def get_holdout_rows(query):
        holdout_pdf = (
            query(spark, sample)
            .where("data_split = 'holdout'")
            .toPandas()
            .merge(labeled_pdf)
        )
        assert len(holdout_pdf) > 100 and holdout_pdf.holdout.all()
        return holdout_pdf

    return get_holdout_rows


@pytest.fixture
def few_tweets(spark):
    return silver.clean_tweets(
        bronze_tweets(
            spark, *(tweet(tweet_id=str(n), text=t) for n, t in enumerate(TEXTS))
        )
    )


def create_reviews_df(spark, *reviews):
    rows = [
        (n, tweet_id, START_TIME, *[label] * 3, holdout)
        for n, (tweet_id, label, holdout) in enumerate(reviews)
    ]
    return create_df(spark, TWEET_REVIEWS_SCHEMA, rows)


def test_category_classifier_outperforms_keyword_baseline(held_out):
    holdout_pdf = held_out(models.learned_complaint_category)
    accuracy = (
        holdout_pdf[["predicted_category", "complaint_category"]]
        .eq(holdout_pdf.judged_complaint, axis=0)
        .mean()
    )
    assert accuracy.predicted_category >= accuracy.complaint_category + 0.1
    assert holdout_pdf.confidence.between(0, 1).all()


def test_negative_score_meets_auc_threshold(held_out):
    holdout_pdf = held_out(models.learned_negative_score)
    is_negative = holdout_pdf.judged_sentiment == "Negative"
    score_diffs = np.subtract.outer(
        holdout_pdf.negative_score[is_negative].to_numpy(),
        holdout_pdf.negative_score[~is_negative].to_numpy(),
    )
    assert (np.sign(score_diffs).mean() + 1) / 2 >= 0.85


def test_imputes_unknown_product_categories(held_out):
    holdout_pdf = held_out(models.learned_product_fill)
    assert holdout_pdf.product_category.eq("Unknown").all()
    assert holdout_pdf.predicted_product.eq(holdout_pdf.judged_product).mean() > max(
        0.8, holdout_pdf.judged_product.eq("Unknown").mean()
    )


def test_holdout_labels_do_not_leak_and_saved_model_is_consistent(
    spark, few_tweets, tmp_path
):
    def train_and_predict(holdout_label):
        reviews = [
            ("0", "Outdated", True),
            ("0", "Fault", False),
            ("1", "Late", False),
            ("2", holdout_label, True),
        ]
        reviews_df = create_reviews_df(
            spark, *reviews, ("3", "Late", False), ("3", None, False)
        )
        return classifiers.learn_complaint_category(
            few_tweets, reviews_df, str(tmp_path / holdout_label)
        )

    predictions = rows_of(train_and_predict("Late"))
    assert [row[1:3] for row in predictions[:3]] == [
        ("train", "Fault"),
        ("train", "Late"),
        ("holdout", "Fault"),
    ]
    assert predictions[3][1] == "unreviewed" and predictions[0][3] == predictions[2][3]
    assert_rows_equal(train_and_predict("Novel"), predictions)

    loaded_model = classifiers.TextClassifier.load(str(tmp_path / "Late"))
    assert rows_of(
        loaded_model.predict(create_df(spark, "text string", [("The VAN!",)])),
        "predicted",
    ) == [("Late",)]


def test_empty_training_set_produces_no_predictions(spark, few_tweets, tmp_path):
    reviews_df = create_reviews_df(spark, ("0", "Negative", True))
    categories_df = classifiers.learn_complaint_category(
        few_tweets, reviews_df, str(tmp_path / "a")
    )
    scores_df = classifiers.learn_negative_score(
        few_tweets, reviews_df, str(tmp_path / "b")
    )
    products_df = classifiers.learn_missing_products(
        few_tweets, reviews_df, str(tmp_path / "c")
    )
    assert (
        rows_of(categories_df, "predicted_category", "confidence") == [(None, None)] * 4
    )
    assert rows_of(scores_df, "negative_score") == [(None,)] * 4
    assert rows_of(products_df, "predicted_product") == [("Unknown",)] * 4


@pytest.mark.parametrize(("verdict", "score"), [("Negative", 1.0), ("Positive", 0.0)])
def test_single_class_training_set_produces_constant_score(
    spark, few_tweets, tmp_path, verdict, score
):
    scores_df = classifiers.learn_negative_score(
        few_tweets, create_reviews_df(spark, ("0", verdict, False)), str(tmp_path / "m")
    )
    assert rows_of(scores_df, "negative_score") == [(score,)] * 4


def test_segments_are_compact_and_ordered_by_total_sales(spark, sample):
    customers_pdf = models.customer_segments(spark, sample).toPandas()
    features = np.column_stack(
        [
            np.log1p(customers_pdf.order_lines),
            np.log1p(customers_pdf.total_sales),
            customers_pdf.avg_discount,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[customers_pdf.index, customers_pdf.cluster_id].sum()
        <= 0.42 * (features**2).sum()
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_customers_with_identical_features_share_a_segment(spark):
    rows = [(customer_id, 5.0, None) for customer_id in ("a", "b", None)]
    sales_df = create_df(
        spark, "customer_id string, sales double, discount double", rows
    )
    assert rows_of(segment_customers(sales_df)) == [
        ("a", 1, 5.0, 0.0, 0),
        ("b", 1, 5.0, 0.0, 0),
    ]


def test_forecast_outperforms_prior_year_mean_baseline(spark, data_root):
    forecast_pdf = models.category_sales_forecast(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    errors = (
        forecast_pdf[["forecast_sales", "baseline_sales"]]
        .sub(forecast_pdf.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales < errors.baseline_sales
    assert forecast_pdf.forecast_sales.between(0, 1e12).all()


def test_forecast_captures_seasonality_and_ignores_sales_after_cutoff(spark):
    order_dates = [
        date(year, month, 9) for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    seasonal_rows = [
        ("Toys", order_date, 300.0 if order_date.month == 2 else 100.0)
        for order_date in order_dates
    ]

    def run_forecast(*extra_rows):
        sales_df = create_df(
            spark,
            "category string, order_date date, sales double",
            [*seasonal_rows, *extra_rows],
        )
        return forecast_category_sales(sales_df, date(2024, 1, 1), horizon=2)

    non_training_rows = [
        ("Toys", date(2024, 1, 31), 7.0),
        ("New", date(2024, 1, 1), 1.0),
        (None, date(2023, 1, 1), 1.0),
    ]
    expected = [
        ("Toys", date(2024, 1, 1), 100.0, 7.0, 1400 / 12),
        ("Toys", date(2024, 2, 1), 300.0, 0.0, 1400 / 12),
    ]
    assert_rows_equal(run_forecast(*non_training_rows), expected)
    rare_category_df = run_forecast(("Rare", date(2021, 1, 1), 0.001)).where(
        "category = 'Rare'"
    )
    assert_rows_equal(
        rare_category_df, [(0.0, 0.0)] * 2, "forecast_sales", "baseline_sales"
    )


def test_themes_separate_topics_and_ignore_common_terms(spark):
    texts = (
        ["hello, it wobbles and squeaks"] * 6
        + ["hello, voucher vanished"] * 4
        + ["hello 12345678"]
    )
    texts += ["hello, my refund please"] * 5
    tweets_df = bronze_tweets(
        spark, *(tweet(tweet_id=f"{n:02d}", text=text) for n, text in enumerate(texts))
    )
    actual = rows_of(
        discover_themes(silver.clean_tweets(tweets_df), themes=2),
        "tweet_id",
        "theme_terms",
        "theme_tweets",
    )
    assert [row[1:] for row in actual] == [("squeaks, wobbles", 6)] * 6 + [
        ("vanished, voucher", 4)
    ] * 4 + [("hello", 1)]


def test_detects_rare_theme_in_large_vocabulary(spark):
    noise_terms = [
        "".join(letters) for letters in itertools.product("bcdfghjkm", repeat=4)
    ]
    texts = [
        f"wobbles squeaks {' '.join(noise_terms[n % 3 :: 3])}" for n in range(12)
    ] + ["voucher vanished"] * 3
    tweets_df = create_df(spark, "tweet_id int, text string", enumerate(texts))
    themes_df = discover_themes(
        tweets_df.withColumn("complaint_category", F.lit("General Inquiry")), themes=4
    )
    assert (
        rows_of(themes_df.where("tweet_id >= 12"), "theme_terms", "theme_tweets")
        == [("vanished, voucher", 3)] * 3
    )


def test_earliest_sales_affect_forecast(spark):
    def run_forecast(extra_first_month_sales):
        monthly_rows = [
            ("Toys", date(year, month, 9), 100.0)
            for year in range(2021, 2025)
            for month in range(1, 13)
        ]
        sales_df = create_df(
            spark,
            "category string, order_date date, sales double",
            [*monthly_rows, (*monthly_rows[0][:2], extra_first_month_sales)],
        )
        return rows_of(
            forecast_category_sales(sales_df, date(2024, 7, 1), horizon=1),
            "forecast_sales",
        )[0][0]

    assert run_forecast(0.0) == pytest.approx(100.0)
    assert run_forecast(500.0) < 95.0


def test_feature_count_is_independent_of_label_count(spark, tmp_path):
    def create_training_df(num_labels):
        return create_df(
            spark,
            "text string, verdict string",
            [("some words", str(label)) for label in range(num_labels)],
        )

    classifiers.TextClassifier.train(
        create_training_df(7), F.col("verdict"), str(tmp_path / "seven")
    )
    assert (
        PipelineModel.load(str(tmp_path / "seven")).stages[1].getNumFeatures()
        == classifiers.NUM_FEATURES
    )
    with pytest.raises(ValueError, match="spellings"):
        classifiers.TextClassifier.train(
            create_training_df(classifiers.MAX_LABELS + 1),
            F.col("verdict"),
            str(tmp_path / "many"),
        )
