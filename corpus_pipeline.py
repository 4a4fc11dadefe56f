"""Build packed training sequences from raw documents: language filtering, deduplication, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with the input schema
unchanged, including any extra columns. Nulls, ties and duplicate rows are handled as documented by each operator,
and every stage accepts empty input.

``run`` returns the sequence layout. When run as a script, this module writes the sequences with their token ids.
"""

import argparse
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillvoice.llm import queries
from tillvoice.llm.exact_copies import drop_exact_duplicates
from tillvoice.llm.languages import filter_by_language_score
from tillvoice.llm.near_copies import drop_near_duplicates
from tillvoice.session import build_session
from tillvoice.sources.scratch import materialise, materialised


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages learned from ``lang``."""
    return filter_by_language_score(docs, queries.train_language_id_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs, **queries.EXACT_DEDUP_OPTIONS)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates by SimHash fingerprint, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_OPTIONS)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mixture into shuffled shards, preserving their ids."""
    return queries.build_source_mixture(docs).rows(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a sequence. A document sampled twice is packed twice."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


@contextmanager
def _prepare_documents_for_packing(
    spark: SparkSession, sf_dir: str
) -> Iterator[DataFrame]:
    """Yield ``documents`` after all stages but the last. Each stage's output is deleted once the next is written."""
    docs = queries.read_table(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for name, stage in STAGES[:-1]:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialised(stage(spark, docs, sf_dir), name)
                )
        yield docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    name, stage = STAGES[-1]
    with _prepare_documents_for_packing(spark, sf_dir) as docs:
        return materialise(stage(spark, docs, sf_dir), name)


def write_sequences(
    spark: SparkSession, sf_dir: str, output: str, tokenizer_dir: str | None = None
) -> None:
    """Like ``run``, but write one Parquet row of token ids per sequence to ``output``, which must not exist yet."""
    with _prepare_documents_for_packing(spark, sf_dir) as docs:
        queries.build_training_sequences(docs, tokenizer_dir).write.parquet(output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--tokenizer-dir",
        help=f"the folder of {queries.TOKENIZER_FILE}; by default $TOKENIZER_DIR",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args()
    write_sequences(
        build_session(args.master), args.data_dir, args.output, args.tokenizer_dir
    )


if __name__ == "__main__":
    main()
