import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    create_edge_case_corpus,
    create_corpus,
    create_corpus_from_texts,
    generate_text,
    run_sql,
)
from tests.support import create_df, rows_of
from tillvoice.llm import packing, queries
from tillvoice.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_into_chunks,
    resolve_tokenizer_path,
)


def reference_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, TOKEN_ID_DTYPE
            ).tobytes()


def count_valid_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        total_length = 0
        for offset, length in sorted(chunks):
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len(sequences)


def test_edge_case_rows_match_full_text_tokenization(spark):
    chunks_df = tokenize_into_chunks(
        create_edge_case_corpus(spark), resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert_same_rows(
        chunks_df.drop("text_hash"),
        reference_pieces(EDGE_CASE_ROWS, queries.TOKENIZER_FILE, 2048),
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_tokenizers_with_and_without_whitespace(spark, name):
    texts = [
        "it's  a\n\ntest 's",
        "e \u0301 e\u0301 ΟΔΟΣ ΟΔΟΣ.",
        "a<|endoftext|>b \u2003c\x85d",
    ]
    texts += ["a " * 7, "a " * 8, "a `quoted` word", "e.g.,'s it's. x.\u0338 A.B ,a"]
    chunks_df = tokenize_into_chunks(
        create_corpus_from_texts(spark, texts),
        resolve_tokenizer_path(name),
        max_tokens=8,
    )
    assert_same_rows(
        chunks_df.drop("text_hash"), reference_pieces(enumerate(texts), name, 8)
    )


@pytest.mark.parametrize(
    "bins, fewest",
    [
        pytest.param([[6], [4]], 1, id="move"),
        pytest.param([[5, 4], [4, 3, 2], [2]], 2, id="two for one"),
        pytest.param([[6, 3], [5, 4], [2]], 2, id="one for one"),
        pytest.param([[6], [6], [6]], 3, id="nothing to gain"),
    ],
)
def test_moves_and_swaps_minimize_bin_count(bins, fewest):
    improved = packing.improve_packing(bins, 10)
    assert len(improved) == fewest
    assert sorted(sum(improved, [])) == sorted(sum(bins, []))
    assert max(map(sum, improved)) <= 10


def test_local_search_closes_most_of_best_fit_optimality_gap():
    rng = random.Random(1)
    lengths = [rng.randint(300, 900) for _ in range(3000)]
    lower_bound = math.ceil(sum(lengths) / 2048)
    initial_bins = packing.best_fit_decreasing(lengths, 2048)
    assert (
        len(packing.improve_packing(initial_bins, 2048)) - lower_bound
        <= (len(initial_bins) - lower_bound) / 5
    )


def test_sharded_packing_keeps_all_rows_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n % 400, rng.randint(1, 100), "stale") for n in range(500)] + [
        (None, 100, None)
    ] * 3
    chunks_df = create_df(spark, "doc_id long, length long, offset string", rows)
    packed_df = packing.pack_sequences(chunks_df, capacity=100, shard_pieces=150)
    assert_same_rows(packed_df, [row[:2] for row in rows], "doc_id", "length")
    assert (
        count_valid_sequences(packed_df, 100)
        <= 1.08 * sum(row[1] for row in rows) / 100
    )
    assert rows_of(packed_df) == rows_of(
        packing.pack_sequences(chunks_df.repartition(5), capacity=100, shard_pieces=150)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_sequences(
            create_df(spark, "length long", [(length,), (5,)]), capacity=10
        )


def test_assembled_sequences_round_trip_every_chunk(spark):
    rows = [(n, generate_text(n, 3 * n)) for n in range(12)]
    chunks_df = tokenize_into_chunks(
        create_corpus(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        max_tokens=32,
    )
    actual = [
        (doc_id, bytes(sequence.ids[4 * start : 4 * end]))
        for sequence in packing.assemble_sequences(
            packing.pack_sequences(chunks_df, 32)
        ).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert sorted(actual) == sorted(
        (row[0], row[-1]) for row in reference_pieces(rows, queries.TOKENIZER_FILE, 32)
    )


def test_empty_input(spark):
    assert (
        queries.build_sequence_layout(create_corpus_from_texts(spark, [])).count() == 0
    )


def test_query_packs_all_chunks_near_lower_bound(spark, sample_dir):
    chunks = list(
        reference_pieces(
            run_sql(sample_dir, "SELECT doc_id, text FROM documents"),
            queries.TOKENIZER_FILE,
            2048,
        )
    )
    packed_df = queries.best_fit_packing(spark, sample_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:-1], zlib.crc32(row[-1])) for row in chunks],
    )
    assert (
        count_valid_sequences(packed_df, 2048)
        <= math.ceil(sum(row[3] for row in chunks) / 2048) + 1
    )


def test_heavily_duplicated_rows_are_balanced_across_shards(spark):
    lengths = [6] * 5000 + [4] * 5000 + [1, 2, 7]
    chunks_df = create_df(spark, "length long", [(length,) for length in lengths])
    packed_rows = packing.pack_sequences(
        chunks_df, capacity=10, shard_pieces=1001
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert all(
        850 < sum(row.sequence_id % 10 == shard for row in packed_rows) < 1150
        for shard in range(10)
    )
    assert len({row.sequence_id for row in packed_rows}) < 1.03 * sum(lengths) / 10
    assert sorted(
        packing.pack_sequences(
            chunks_df.repartition(3), capacity=10, shard_pieces=1001
        ).collect()
    ) == sorted(packed_rows)
