import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    create_edge_case_corpus,
    lower_ascii,
    create_corpus_from_texts,
)
from tests.support import rows_of
from tillvoice.llm import queries
from tillvoice.sources.scratch import materialise


def run_stages(spark, docs):
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialise(stage(spark, docs, ""), name)
    return results


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    # Create synthetic near duplicates by appending one word to the longest documents.
    column_updates = {
        "doc_id": -1 - F.col("doc_id"),
        "text": F.concat("text", F.lit(" the")),
    }
    near_duplicates = (
        docs.orderBy(F.desc("n_chars")).limit(5).withColumns(column_updates)
    )
    *stage_dfs, packed = run_stages(spark, docs.union(near_duplicates)).values()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    input_rows, filtered, exact_deduped, near_deduped, mixed = (
        rows_of(df) for df in stage_dfs
    )
    assert (
        set(input_rows)
        >= set(filtered)
        > set(exact_deduped)
        > set(near_deduped)
        >= set(mixed)
    )
    assert len(filtered) >= 0.99 * len(input_rows)
    assert Counter(lower_ascii(row[1]) for row in exact_deduped) == Counter(
        {lower_ascii(row[1]) for row in filtered}
    )
    assert max(Counter(mixed).values()) == 2
    assert Counter(rows_of(packed.filter("piece = 0"), "doc_id")) == Counter(
        row[:1] for row in mixed
    )


def test_written_sequences_match_layout_and_intermediate_tables_are_deleted(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    output = str(tmp_path / "sequences")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.iterdir())
    layout = corpus_pipeline.run(spark, data_dir)
    remaining_tables = {
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) - existing_paths
    }
    assert remaining_tables & dict(corpus_pipeline.STAGES).keys() == {
        "best_fit_packing"
    }

    corpus_pipeline.write_sequences(spark, data_dir, output)
    chunk_counts = Counter()
    for sequence in spark.read.parquet(output).collect():
        assert (
            len(sequence.ids) == 4 * sequence.length <= 4 * queries.MAX_SEQUENCE_LENGTH
        )
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, sequence.length])
        ):
            chunk_counts[
                doc_id, end - start, zlib.crc32(sequence.ids[4 * start : 4 * end])
            ] += 1
    assert chunk_counts == Counter(rows_of(layout, "doc_id", "length", "ids_crc32"))


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_handles_edge_case_and_empty_input(spark, has_rows):
    docs = (
        create_edge_case_corpus(spark)
        if has_rows
        else create_corpus_from_texts(spark, [])
    )
    results = run_stages(spark, docs)
    assert results["source_mixing"].dtypes == docs.dtypes
    assert results["best_fit_packing"].isEmpty() != has_rows
