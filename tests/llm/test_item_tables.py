"""Tests for summing lookup table values over the items in each document. All words are synthetic."""

import math

from pyspark.sql import functions as F

from tests.llm.support import create_corpus_from_texts
from tests.support import assert_rows_equal, traffic
from tillvoice.llm.item_tables import count_items, sum_over_items
from tillvoice.llm.unigrams import _tokenize


def test_rare_items_do_not_shuffle_one_row_per_document(spark):
    words = " ".join(f"w{i}" for i in range(500))
    docs = create_corpus_from_texts(spark, [f"{words} w7 w7 w7 w8"] * 200)
    item_weights = count_items(docs, _tokenize, F.lit(True)).withColumn(
        "weight", F.log("count")
    )
    expected_weight = 499 * math.log(200) + 4 * math.log(800) + 2 * math.log(400)
    with traffic(spark) as metrics:
        sums = sum_over_items(
            docs, _tokenize, item_weights, ["weight"], broadcast_items=1
        )
        assert_rows_equal(
            sums.drop("text_hash"),
            [(doc_id, 1, 505, expected_weight) for doc_id in range(200)],
        )
    assert 0 < metrics["shuffled_rows"] < 200 * 500 / 5
