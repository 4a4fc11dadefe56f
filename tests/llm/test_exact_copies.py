import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    create_edge_case_corpus,
    create_corpus,
    lower_ascii,
    create_corpus_from_texts,
    run_sql,
)
from tests.support import create_df, get_executed_plan, rows_of
from tillvoice.llm import queries
from tillvoice.llm.exact_copies import (
    verify_texts_equal,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)


def reference_exact_dedup(rows, select_id, normalize):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalize(text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "flag, choose, fold", [(False, min, str), (True, max, lower_ascii)]
)
def test_edge_case_rows(spark, flag, choose, fold):
    docs = create_edge_case_corpus(spark)
    expected = list(reference_exact_dedup(EDGE_CASE_ROWS, choose, fold))
    assert_same_rows(
        find_exact_duplicates(docs, keep_largest_id=flag, ignore_ascii_case=flag).drop(
            "text_hash"
        ),
        expected,
    )
    deduped = drop_exact_duplicates(docs, keep_largest_id=flag, ignore_ascii_case=flag)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        deduped, [(row[0], "mine") for row in expected if row[3]], "doc_id", "kept"
    )


def test_skewed_duplicate_group_across_multiple_merge_rounds(spark, settings):
    settings({"spark.sql.shuffle.partitions": "20"})
    texts = ["common" if n % 3 == 0 else f"text {n % 250}" for n in range(600)]
    result = find_exact_duplicates(
        create_corpus_from_texts(spark, texts).repartition(20)
    )
    assert_same_rows(
        result.drop("text_hash"), reference_exact_dedup(enumerate(texts), min, str)
    )


def test_row_duplicated_across_partitions_is_kept_once(spark):
    rows = [(0, "common") if n % 3 == 0 else (n, f"text {n}") for n in range(300)]
    result = find_exact_duplicates(create_corpus(spark, rows).repartition(20))
    assert_same_rows(result.drop("text_hash"), reference_exact_dedup(rows, min, str))


def test_merge_uses_one_shuffle_per_round_with_sort_aggregate_and_separates_hash_collisions(
    spark,
):
    # Simulate a hash collision: three distinct texts with the same digest.
    runs = spark.range(48).select(
        (F.col("id") % 16).alias("holder"),
        F.lit(b"\x00\x00\x00\x0b").alias("digest"),
        (F.col("id") % 3 == 1).cast("int").alias("n_bytes"),
        (F.col("id") % 3 == 2).cast("long").alias("second_hash"),
        F.struct("id").alias("keeper"),
        F.lit(1).alias("group_size"),
    )
    merged = merge_runs(runs, partitions=16, digit_bits=1)
    assert rows_of(merged, "holder", "keeper.id", "group_size") == [
        (11, 0, 16),
        (11, 1, 16),
        (11, 2, 16),
    ]
    plan = get_executed_plan(merged)
    assert plan.count("Exchange") == 4
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_raises_when_group_contains_different_texts(spark):
    members = create_df(
        spark,
        "keeper long, text string",
        [(1, "same"), (1, "same"), (2, "one"), (2, "other")],
    )
    with pytest.raises(ValueError, match="1 groups"):
        verify_texts_equal(members)


def test_empty_input(spark):
    assert drop_exact_duplicates(create_corpus_from_texts(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        run_sql(sample_dir, queries.load_sql("exact_copy_groups")),
    )
