"""Data skew tests in which one row has far more duplicates than a single task should process."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_corpus, generate_text
from tests.support import create_df, rows_of
from tillvoice.llm import context_tree, mixing
from tillvoice.llm.documents import explode_copies
from tillvoice.llm.near_copies import find_near_duplicates

NUM_DUPLICATE_ROWS = 40_000
NUM_OTHER_ROWS = 30


@pytest.fixture
def docs(spark, like_a_cluster):
    unique_docs = create_corpus(
        spark,
        [(n, generate_text(n, 40), "xx", "web") for n in range(1, NUM_OTHER_ROWS + 1)],
    )
    return unique_docs.union(
        spark.range(NUM_DUPLICATE_ROWS).selectExpr(
            "0L", "'said over again'", "'xx'", "'web'"
        )
    )


def max_partition_fraction(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_explode_copies_assigns_unique_indices_without_skew(spark):
    copy_counts = [1, 4096, 4097, NUM_DUPLICATE_ROWS]
    exploded_df = explode_copies(
        create_df(spark, "id int, copies long", list(enumerate(copy_counts)))
    )
    stats_df = exploded_df.groupBy("id").agg(
        F.min("copy"), F.max("copy"), F.count("*"), F.count_distinct("copy")
    )
    assert sorted(stats_df.collect()) == [
        (n, 1, count, count, count) for n, count in enumerate(copy_counts)
    ]
    assert max_partition_fraction(exploded_df) < 0.3


def test_near_dedup_keeps_one_of_the_duplicate_rows(docs):
    result_df = find_near_duplicates(docs)
    counts_df = (
        result_df.filter("doc_id = 0")
        .groupBy("kept", "component_id", "component_size")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (False, 0, NUM_DUPLICATE_ROWS, NUM_DUPLICATE_ROWS - 1),
        (True, 0, NUM_DUPLICATE_ROWS, 1),
    ]
    assert max_partition_fraction(result_df) < 0.3


def test_duplicate_rows_get_identical_scores(docs):
    scored_df = context_tree.score_documents(docs, F.lit(True), depth=2)
    assert rows_of(
        scored_df.filter("doc_id = 0").groupBy("score").count(), "count"
    ) == [(NUM_DUPLICATE_ROWS,)]
    assert max_partition_fraction(scored_df) < 0.3


def test_mixture_samples_each_duplicate_row_separately(spark, docs):
    mixture = mixing.mix_sources(
        docs,
        create_df(spark, "source string, weight double", [("web", 1.0)]),
        budget=1.5,
    )
    report_rows = rows_of(mixture.report(), "size", "taken")
    assert len(report_rows) == NUM_DUPLICATE_ROWS + NUM_OTHER_ROWS
    assert all(num_words in (size, 2 * size) for size, num_words in report_rows)
    assert sum(num_words for _, num_words in report_rows) == pytest.approx(
        1.5 * (3 * NUM_DUPLICATE_ROWS + 40 * NUM_OTHER_ROWS), abs=20
    )
    assert mixture.rows(docs).count() == sum(
        num_words // size for size, num_words in report_rows
    )
    assert max_partition_fraction(mixture.documents) < 0.3
