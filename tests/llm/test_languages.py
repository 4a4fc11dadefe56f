import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    create_edge_case_corpus,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import rows_of
from tillvoice.llm import languages, queries

# Synthetic languages with real language codes. Languages in the same family share all but two syllables.
NORTH = ("sk", "or", "en", "ik", "ve", "da")
SOUTH = ("mo", "ra", "li", "que", "zo", "pa")
SYLLABLES = {
    "da": (*NORTH, "øj", "æb"),
    "no": (*NORTH, "øy", "kj"),
    "sv": (*NORTH, "ök", "äp"),
    "es": (*SOUTH, "ño", "ll"),
    "pt": (*SOUTH, "ão", "lh"),
    "isolate": ("жи", "ты", "ло"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    return languages.train(create_corpus(spark, rows), texts_per_language=30)


def test_trains_one_classifier_per_family_and_per_language_pair_within_family(model):
    assert model.families == (("da", "no", "sv"), ("es", "pt"), ("isolate",))
    assert (
        len(model.weights)
        == len(languages.build_binary_tasks(model.families))
        == 3 + 3 + 1
    )


def test_labels_with_region_or_script_subtags_use_base_language_family(spark):
    labels = {"pt-BR": "pt", "ES_Latn": "es", "zz-North": "da", "zz-South": "no"}
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), label)
        for label, lang in labels.items()
        for n in range(5)
    ]
    assert languages.train(create_corpus(spark, rows)).families == (
        ("ES_Latn", "pt-BR"),
        ("zz-North", "zz-South"),
    )


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    expected_langs = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [
        generate_text(1000 + n, 25, SYLLABLES[lang])
        for n, lang in enumerate(expected_langs)
    ]
    assert_same_rows(
        languages.identify_languages(create_corpus_from_texts(spark, texts), model),
        enumerate(expected_langs),
        "doc_id",
        "lang_pred",
    )


def test_noisy_labels_do_not_override_common_language(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES["es"]), "es" if n >= 8 else f"typo{n}")
        for n in range(200)
    ]
    model = languages.train(create_corpus(spark, rows), texts_per_language=60)
    texts = [generate_text(1000 + n, 40, SYLLABLES["es"]) for n in range(20)]
    assert (
        rows_of(
            languages.identify_languages(create_corpus_from_texts(spark, texts), model),
            "lang_pred",
        )
        == [("es",)] * 20
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['es'])} {generate_text(2, 200_000, SYLLABLES['sv'])}"
    assert rows_of(
        languages.identify_languages(create_corpus_from_texts(spark, [text]), model),
        "lang_pred",
    ) == [("sv",)]


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    docs = create_corpus_from_texts(
        spark,
        [
            None,
            "",
            "12 + 3!",
            "これは日本語です。" * 9,
            generate_text(5, 30, SYLLABLES["pt"]),
        ],
    )
    predictions = rows_of(
        languages.identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3][1] in SYLLABLES
    assert rows_of(languages.filter_by_language_score(docs, model), "doc_id") == [(4,)]


def test_edge_case_rows(spark):
    docs = create_edge_case_corpus(spark)
    model = languages.train(docs)
    predictions = rows_of(
        languages.identify_languages(docs, model), "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert sum(lang == "und" for lang, _ in predictions) == 5
    assert all(0 <= score <= 1 for _, score in predictions)
    assert languages.filter_by_language_score(docs, model).columns == docs.columns


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_zero_or_one_training_language(spark, lang, expected):
    docs = create_corpus(spark, [(1, "some words", lang)])
    model = languages.train(docs)
    assert rows_of(languages.identify_languages(docs, model), "lang_pred", "score") == [
        expected
    ]
    assert languages.filter_by_language_score(docs, model).count() == 1


def test_empty_input(spark):
    docs = create_corpus_from_texts(spark, [])
    assert languages.identify_languages(docs, languages.train(docs)).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    predictions = (
        queries.language_id(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        >= 0.97
    )
