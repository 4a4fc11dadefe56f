"""Tests for labelling tweets written to a silver table. All tweets are synthetic."""

import re

import pytest

from tests.support import bronze_tweets, create_df, rows_of, tweet
from tillvoice.functions.lexicon import KeywordRules, Lexicon
from tillvoice.layers import silver
from tillvoice.layers.labels import with_labels

SPARSE_RULES = KeywordRules(
    Lexicon.of({}, "None"), Lexicon.of({"Nothing": [], "Desks": ["desk"]}, "Other")
)


@pytest.mark.parametrize(
    "rules", [KeywordRules(), KeywordRules(whole_words=True), SPARSE_RULES]
)
def test_stored_labels_match_on_demand_labels(spark, rules):
    texts = [
        None,
        "",
        " ",
        "hello",
        "late refund for a desk",
        "rude bill for PAPER",
        "a plate, a tablet",
        "price",
    ]
    df = create_df(spark, "text string", [(text,) for text in texts * 2])
    stored_df = with_labels(df, rules, to_store=True)
    on_demand_df = with_labels(df, rules)
    assert (stored_df.dtypes, rows_of(stored_df)) == (
        on_demand_df.dtypes,
        rows_of(on_demand_df),
    )


def test_stored_labels_keep_codegen_methods_small(spark, settings, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    silver.clean_tweets(bronze_tweets(spark, tweet(), tweet()), to_store=True).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 3000
    )
