import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_edge_case_corpus,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import create_df, rows_of
from tillvoice.llm import queries
from tillvoice.llm.cotraining import co_train
from tillvoice.llm.views import extract_feature_views

LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "doc_id long, url string, html string"


def test_content_model_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    def make_document(n):
        is_high_quality, is_labelled = n % 2 == 0, n < 400
        keyword = "study" if is_high_quality else "casino" if is_labelled else "pills"
        return (
            n,
            f"{generate_text(n, 30, ('ka', 'lo'))} {keyword}",
            "xx",
            "journal" if is_high_quality else "farm",
        )

    views = extract_feature_views(
        create_corpus(spark, [make_document(n) for n in range(800)])
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(400)])
    baseline = co_train(views, labels, rounds=0)
    co_trained = co_train(views, labels, rounds=2, per_round=100)
    assert baseline.pseudo_labels == {"content": 0, "metadata": 0}
    assert (
        0 < co_trained.pseudo_labels["content"] <= 200
        and 0 < co_trained.pseudo_labels["metadata"] <= 200
    )
    unlabelled_spam = views.filter("doc_id BETWEEN 400 AND 799 AND doc_id % 2 = 1")
    baseline_score, co_trained_score = (
        model.score(unlabelled_spam).agg(F.avg("score_content")).first()[0]
        for model in (baseline, co_trained)
    )
    assert co_trained_score < 0.1 and baseline_score > 0.3


@pytest.fixture(scope="module")
def awkward_views(spark):
    html = "<title>Made up</title><a href=x>"
    pages = [
        (4, "https://a.example/x.html?q", html),
        (4, None, None),
        (None, "", html),
        (7, "no address", "<title"),
    ]
    return extract_feature_views(
        create_edge_case_corpus(spark), create_df(spark, PAGES_SCHEMA, pages)
    )


@pytest.mark.parametrize(
    "labels",
    [
        [(4, 1)],
        [
            (1, 0),
            (2, 0),
            (4, 1),
            (5, None),
            (None, 1),
            (6, 1),
            (6, 0),
            (7, 1),
            (7, 1),
            (9, 1),
            (99, 0),
        ],
    ],
    ids=["one label", "awkward labels"],
)
def test_edge_case_rows(spark, awkward_views, labels):
    scores = rows_of(
        co_train(
            awkward_views, create_df(spark, LABELS_SCHEMA, labels), rounds=1
        ).score(awkward_views),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for (score,) in scores)


def test_scores_default_to_one_half_without_labels(spark, awkward_views):
    assert set(
        rows_of(
            co_train(awkward_views, create_df(spark, LABELS_SCHEMA, [])).score(
                awkward_views
            ),
            "score",
        )
    ) == {(0.5,)}


def test_empty_input(spark):
    views = extract_feature_views(create_corpus_from_texts(spark, []))
    assert (
        co_train(views, create_df(spark, LABELS_SCHEMA, [(1, 1)])).score(views).count()
        == 0
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    predictions = (
        queries.quality_classifier(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    accuracy_exprs = [
        F.avg(((F.col(f"{name}_score") > 0.5) == (F.col(name) == 1)).cast("int"))
        for name in ("quality", "toxic")
    ]
    assert min(predictions.agg(*accuracy_exprs).first()) >= 0.97
