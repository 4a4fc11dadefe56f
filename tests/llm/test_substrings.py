import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    create_edge_case_corpus,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    run_sql,
    split_on_whitespace,
)
from tests.support import get_executed_plan, rows_of
from tillvoice.llm import queries, substrings
from tillvoice.llm.batches import map_groups
from tillvoice.llm.substrings import remove_duplicate_substrings

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, width):
    tokenized_docs = [(row[0], split_on_whitespace(row[1])) for row in rows]
    ngram_counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized_docs
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(words) - width + 1)
            if ngram_counts[tuple(words[i : i + width])] > 1
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(width)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(
    "width, anchor, chunk", [(8, 3, 512), (8, 1, 2), (6, 6, 3), (12, 4, 1)]
)
def test_random_small_vocabulary_texts_match_brute_force(
    spark, settings, like_a_cluster, width, anchor, chunk
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(width * anchor)
    texts = [
        " ".join(rng.choices("abc"[: 2 + (width < 10)], k=rng.randrange(60)))
        for _ in range(50)
    ]
    expected = list(reference_substring_dedup(enumerate(texts), width))
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert_same_rows(
        remove_duplicate_substrings(
            create_corpus_from_texts(spark, texts), width, anchor, chunk
        ),
        expected,
        *COLUMNS,
    )


def test_length_threshold_is_exact_and_duplicate_spans_are_maximal(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    texts = [
        f"a {at_threshold} b {below_threshold} c",
        f"d e {at_threshold}\n\nf {below_threshold}",
        "w " * 36,
        "v " * 35,
    ]
    actual = rows_of(
        remove_duplicate_substrings(create_corpus_from_texts(spark, texts)),
        "doc_id",
        "repeats",
    )
    expected_spans = [[(1, 36)], [(2, 37)], [(0, 36)], []]
    assert [
        [(span["start"], span["end"]) for span in repeats] for _, repeats in actual
    ] == expected_spans


def test_finds_duplicates_when_common_passage_is_salted(spark, like_a_cluster):
    shared_passage = generate_text(0, 30)
    # The shared passage is below the length threshold, so only documents that also share the next words are duplicates.
    texts = [
        f"{generate_text(n, 20)} {shared_passage} {generate_text(-1 - n % 290, 6)} {generate_text(n + 1000, 20)}"
        for n in range(1, 301)
    ]
    expected = list(reference_substring_dedup(enumerate(texts), 35))
    assert sum(row[2] > 0 for row in expected) == 20
    assert_same_rows(
        remove_duplicate_substrings(
            create_corpus_from_texts(spark, texts), chunk_occurrences=8
        ),
        expected,
        *COLUMNS,
    )


def test_heavily_duplicated_row_does_not_exceed_chunk_size(spark, monkeypatch):
    passage = generate_text(0, 40)
    max_group_sizes = []
    rows = (
        [(None, f"{passage} {generate_text(1, 40)}")] * 900
        + [(1, "short")] * 50
        + [(2, f"a {passage}"), (3, generate_text(3, 50))]
    )

    def spy_map_groups(occurrences_df, keys, *args):
        max_group_sizes.append(
            max(row["count"] for row in occurrences_df.groupBy(*keys).count().collect())
        )
        return map_groups(occurrences_df, keys, *args)

    monkeypatch.setattr(substrings, "map_groups", spy_map_groups)
    assert_same_rows(
        remove_duplicate_substrings(create_corpus(spark, rows), chunk_occurrences=16),
        reference_substring_dedup(rows, 35),
        *COLUMNS,
    )
    assert max(max_group_sizes) <= 16


def test_edge_case_rows_match_brute_force(spark):
    assert_same_rows(
        remove_duplicate_substrings(create_edge_case_corpus(spark)),
        reference_substring_dedup(EDGE_CASE_ROWS, 35),
        *COLUMNS,
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_corpus_from_texts(spark, [])).count() == 0


def test_query_matches_reference_sql_and_reuses_exchange(
    spark, sample_dir, like_a_cluster
):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        run_sql(sample_dir, queries.load_sql("repeated_passages"))
    )
    assert "ReusedExchange" in get_executed_plan(result_df)
