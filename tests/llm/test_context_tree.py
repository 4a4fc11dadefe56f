import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_edge_case_corpus,
    lower_ascii,
    create_corpus_from_texts,
    generate_text,
    run_sql,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, rows_of
from tillvoice.llm import queries
from tillvoice.llm.context_tree import score_documents
from tillvoice.llm.unigrams import compute_unigram_scores


def get_bit_contexts(text, depth):
    """Yield (preceding bits of the current byte, previous ``depth`` bytes in reverse order, bit) for each bit."""
    data = (
        b"\xff" * depth
        + " ".join(split_on_whitespace(lower_ascii(text))).encode()
        + b"\xff"
    )
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


def reference_ctw_scores(train_texts, eval_texts, depth):
    """Yield each text's log probability under context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            for length in range(depth + 1):
                counts[prefix, context[:length]][bit] += 1
                children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == bit_value)
            for bit_value, count in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        on_path = {context[: len(node) + 1]} if context else set()
        log_split = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - on_path
        )
        log_split += sum(
            weighted_log_prob(prefix, child, context, bit) for child in on_path
        )
        return (
            max(log_kt, log_split)
            + math.log1p(math.exp(-abs(log_kt - log_split)))
            - math.log(2)
        )

    for text in eval_texts:
        bit_contexts = get_bit_contexts(text, depth)
        yield sum(
            weighted_log_prob(prefix, b"", context, bit)
            - weighted_log_prob(prefix, b"")
            for prefix, context, bit in bit_contexts
        )


@pytest.mark.parametrize("depth, broadcast_items", [(1, 0), (5, 40)])
def test_scores_match_reference_ctw(spark, settings, depth, broadcast_items):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    train_texts = [generate_text(seed, 40) for seed in range(6)] + ["Ünï  CODE\n", None]
    texts = [*train_texts, generate_text(9, 20), "never seen: 日本", ""]
    scores = score_documents(
        create_corpus_from_texts(spark, texts),
        F.col("doc_id") < len(train_texts),
        depth,
        broadcast_items,
    )
    expected = [
        score / math.log(10)
        for score in reference_ctw_scores(train_texts, texts, depth)
    ]
    assert [
        score for _, score in sorted(rows_of(scores, "doc_id", "score"))
    ] == pytest.approx(expected, rel=1e-7)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = score_documents(
        create_corpus_from_texts(spark, ["é a", None]), F.lit(None), depth=2
    )
    assert_rows_equal(
        scores, [(0, 5, 8.0), (1, 1, 8.0)], "doc_id", "n_bytes", "bits_per_byte"
    )


def test_edge_case_rows(spark):
    actual = rows_of(
        score_documents(create_edge_case_corpus(spark), F.lit(True), depth=2),
        "doc_id",
        "n_bytes",
        "score",
    )
    expected = [
        (row[0], len(" ".join(split_on_whitespace(row[1])).encode()) + 1)
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert all(-math.inf < score < 0 for *_, score in actual)


def test_unigram_baseline_counts_duplicate_rows_but_scores_each_once(spark):
    docs = create_corpus_from_texts(spark, ["A b", "c"])
    scores = compute_unigram_scores(
        docs.union(docs), F.col("doc_id") == 0, broadcast_items=0
    )
    seen_log_prob = math.log10(2.1 / 6.4)
    unseen_log_prob = math.log10(0.1 / 6.4)
    assert_rows_equal(
        scores.drop("text_hash"),
        [
            (0, 2, 3, 3, 6, 3 * seen_log_prob),
            (1, 2, 2, 1, 6, seen_log_prob + unseen_log_prob),
        ],
    )


def test_empty_input(spark):
    assert (
        score_documents(
            create_corpus_from_texts(spark, []), F.lit(True), depth=2
        ).count()
        == 0
    )
    assert (
        compute_unigram_scores(create_corpus_from_texts(spark, []), F.lit(True)).count()
        == 0
    )


def test_query_matches_baseline_sql_and_outperforms_baseline_on_held_out_texts(
    spark, sample_dir
):
    result = spark.createDataFrame(queries.lm_scoring(spark, sample_dir).toArrow())
    ids = [doc_id for (doc_id,) in run_sql(sample_dir, "SELECT doc_id FROM documents")]
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids],
        }
    )
    expected = run_sql(sample_dir, queries.load_sql("unigram_baseline"), folds=folds)
    assert_rows_equal(result.drop("score", "bits_per_byte"), expected)
    score, base_score = (
        result.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
