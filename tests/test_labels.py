"""Tests for keyword-based labeling. All tweets are synthetic."""

import pytest

from tests.support import assert_rows_equal, create_df
from tillvoice.functions.lexicon import (
    COMPLAINT_LEXICON,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    PRODUCT_LEXICON,
    KeywordRules,
    Lexicon,
)
from tillvoice.layers.labels import LABEL_COLUMNS, label_by_rule_table, with_labels
from tillvoice.schemas import KEYWORD_RULES_SCHEMA

WHOLE_WORD_RULES = KeywordRules(whole_words=True)


def label_texts(spark, expected, *rules):
    return with_labels(
        create_df(spark, "text string", [row[:1] for row in expected]), *rules
    )


def test_first_keyword_list_with_substring_match_takes_precedence(spark):
    expected = [
        ("my tablet is late", "Shipping Issue", "Furniture", "Negative"),
        ("a broken plate, please help", "Shipping Issue", "Unknown", "Negative"),
        ("PAPER jam in the PRINTER", "General Inquiry", "Technology", "Neutral"),
        ("good but late, thank you", "Shipping Issue", "Unknown", "Positive"),
        ("good good late", "Shipping Issue", "Unknown", "Neutral"),
        ("what happened? damaged!", "Product Defect", "Office Supplies", "Negative"),
        ("x" * 100_000 + " refund", "Payment Issue", "Unknown", "Neutral"),
        ("  ", "General Inquiry", "Unknown", "Neutral"),
        ("", "Unknown", "Unknown", "Neutral"),
        (None, "Unknown", "Unknown", "Neutral"),
    ]
    assert_rows_equal(label_texts(spark, expected), expected, "text", *LABEL_COLUMNS)


@pytest.mark.parametrize(
    ("lexicon", "column"),
    [(COMPLAINT_LEXICON, "complaint_category"), (PRODUCT_LEXICON, "product_category")],
)
def test_whole_word_matching_maps_each_keyword_to_its_label(spark, lexicon, column):
    expected = [
        (keyword.upper(), label)
        for label, keywords in lexicon.lists
        for keyword in keywords
    ]
    assert_rows_equal(
        label_texts(spark, expected, WHOLE_WORD_RULES), expected, "text", column
    )


def test_each_sentiment_word_is_counted_once(spark):
    expected = [
        (" ".join(NEGATIVE_WORDS * 2), 14, 0),
        (" ".join(POSITIVE_WORDS * 2), 0, 8),
    ]
    assert_rows_equal(
        label_texts(spark, expected),
        expected,
        "text",
        "negative_words",
        "positive_words",
    )


def test_unicode_letters_digits_and_underscores_are_not_word_boundaries(spark):
    non_matching = ["plate", "late_", "late٣", "élate", "𝐚late", "late𝐚"]
    matching = ["late", "😀late😀", "plate,late", "late\n", "late²"]
    expected = [(text, int(text in matching)) for text in non_matching + matching]
    assert_rows_equal(
        label_texts(spark, expected, WHOLE_WORD_RULES),
        expected,
        "text",
        "negative_words",
    )


@pytest.mark.parametrize("whole_words", [False, True])
def test_custom_keywords_are_matched_literally(spark, whole_words):
    lexicon = Lexicon.of(
        {"Code": ["C++", "a.b"], "Empty": [], "Place": ["São Paulo"]}, default="Other"
    )
    expected = [("in c++ too", "Code"), ("axb", "Other"), ("SÃO PAULO", "Place")]
    rules = KeywordRules(complaints=lexicon, whole_words=whole_words)
    assert_rows_equal(
        label_texts(spark, expected, rules), expected, "text", "complaint_category"
    )


def test_rule_table_matches_are_ranked_by_priority_then_id(spark):
    tweets_df = create_df(
        spark,
        "tweet_id string, text string",
        [("1", "Stool, stool 100%"), (None, "a tool"), ("3", "no")],
    )
    rules = [
        (4, "item", 1, "Seat", "STOOL"),
        (3, "item", 2, "Tool", "tool"),
        (5, "item", 1, "Bench", "stool"),
        (6, "sign", 9, "Share", "0%"),
        (7, "sign", 0, "Never", ""),
        (8, "sign", 0, "Never", None),
    ]
    expected = [
        ("1", "item", "Seat", 4, 3),
        ("1", "sign", "Share", 6, 1),
        (None, "item", "Tool", 3, 1),
    ]
    assert_rows_equal(
        label_by_rule_table(tweets_df, create_df(spark, KEYWORD_RULES_SCHEMA, rules)),
        expected,
    )
