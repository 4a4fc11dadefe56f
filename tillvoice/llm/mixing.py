"""Mix sources to target weights using only DataFrame operations.

1. A word budget is allocated to the sources by weight, capped at a small multiple of each source's size.
2. Each source's documents, in seeded random order and repeated if needed, form a stream that ends at its target.
   The stream is split into blocks, and the block count is the source's quota.
3. ``splitting_tree`` allocates the quotas exactly across the output shards.
4. Each shard takes its own range of each source's permuted blocks and shuffles their documents locally.

Only keys and sizes are shuffled until ``Mixture.rows`` joins the texts back. Every step distributes a large source
across many tasks. The list of sources is distributed too, since it can have high cardinality (e.g. web hosts).
Duplicate rows are counted before the first shuffle and are adjacent in the stream.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.llm.documents import (
    DOC_KEY,
    filter_documents,
    select_key_and_text,
    select_key_and_row,
    explode_copies,
    words,
)
from tillvoice.llm.splitting_tree import allocate_shard_quotas
from tillvoice.operators.frames import null_safe_join
from tillvoice.operators.ranking import compute_value_distribution
from tillvoice.sources.scratch import materialise

BLOCKS_PER_SHARD = 1024
MIN_SHARDS = 16

# A prime larger than any quota, so that multiplying by it modulo the quota permutes the blocks.
_PRIME = 2**61 - 1
# Uniquely identifies a row, even among duplicates, provided it has at least one word.
_ROW_COLUMNS = [*DOC_KEY, "source_number", "start", "size"]


@dataclass(frozen=True)
class Mixture:
    """``documents`` has one row per input row; ``draws`` has one per sampled occurrence, with its shard and position."""

    documents: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return ``DOC_KEY``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` for each input row.

        ``shard`` and ``position`` refer to the row's first draw, and are null if it was not sampled.
        """
        first_draw = F.min(F.struct("shard", "position")).alias("first_use")
        draw_stats = self.draws.groupBy(*_ROW_COLUMNS).agg(
            F.sum("size").alias("taken"), first_draw
        )
        joined = null_safe_join(
            self.documents, draw_stats, _ROW_COLUMNS, "left"
        ).fillna(0, "taken")
        return joined.select(
            *DOC_KEY, "source", "size", "source_size", "target", "taken", "first_use.*"
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: one unchanged row of ``docs`` per draw. Each partition is one shard, in order.

        Rows with the same ID, text and source are treated as interchangeable.
        """
        join_keys = [*DOC_KEY, "source"]
        deduplicated = filter_documents(
            docs, self.documents.withColumn("kept", F.col("copy") == 1), ["source"]
        )
        sampled = null_safe_join(
            select_key_and_row(deduplicated, "source"),
            self.draws.select(*join_keys, "shard", "position"),
            join_keys,
        )
        return (
            sampled.repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
            .select("row.*")
        )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with null last."""
    weight = F.lit([float(value) for value in weights])[
        (F.col("source_number") - 1) % len(weights)
    ]
    return _index_sources(docs).select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 4096,
    shards: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus word count, in proportion to the ``weight`` of each ``source``.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other
    sources. Documents are sampled whole, draw counts within a source differ by at most one, and a source misses its
    target by at most half a document. Null is treated as a regular source. Sources without a positive weight and
    documents without words are not sampled. Duplicate rows count separately. The result depends on the rows and the
    seed, but not on row order. Long texts are never truncated, extra columns are ignored, and empty input gives an
    empty mixture.
    """
    row_sizes = select_key_and_text(docs, "source").select(
        *DOC_KEY, "source", F.size(words(F.col("text"))).cast("long").alias("size")
    )
    aggregated_sizes = row_sizes.groupBy(*row_sizes.columns).agg(
        F.count("*").alias("copies"), F.sum("size").alias("words")
    )
    doc_sizes = materialise(aggregated_sizes, "document-sizes")
    targets = _compute_targets(doc_sizes, weights, budget, max_repeats).withColumn(
        "quota", F.ceil(F.col("target") / block_words)
    )
    sources = materialise(targets, "source-targets")
    if shards is None:
        num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
        shards = max(MIN_SHARDS, math.ceil(num_blocks / BLOCKS_PER_SHARD))
    streams = materialise(
        _assign_stream_offsets(
            null_safe_join(doc_sizes, sources.drop("quota"), ["source"]), seed
        ),
        "streams",
    )
    documents = explode_copies(streams).withColumn(
        "start", F.col("start") + (F.col("copy") - 1) * F.col("size")
    )

    samples = _sample_documents(documents).withColumn(
        "block", F.expr(f"place div {block_words}")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_number", "place")
    )
    # Force a sort-merge join: the blocks scale with the corpus, but are exploded from a few rows, so Spark would
    # underestimate their size.
    sharded = samples.join(
        _assign_blocks_to_shards(sources, shards, seed).hint("merge"),
        ["source_number", "block"],
    )
    draws = sharded.select(
        *_ROW_COLUMNS,
        "source",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )
    return Mixture(documents, draws, shards)


def _index_sources(df: DataFrame) -> DataFrame:
    """Return each distinct ``source`` with a 1-based ``source_number``, in code point order with null last."""
    ranked = compute_value_distribution(df.select("source").distinct(), [], "source")
    source_number = F.when(F.isnull("source"), F.col("valued") + 1).otherwise(
        F.col("at_most")
    )
    return ranked.select("source", source_number.alias("source_number"))


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    # Sum as decimals so that the result does not depend on row order.
    weight = F.sum(F.col("weight").cast("decimal(38, 20)")).alias("weight")
    positive_weights = weights.filter(F.col("weight") > 0).groupBy("source").agg(weight)
    sources = materialise(
        null_safe_join(source_sizes, positive_weights, ["source"], "left").fillna(
            0, "weight"
        ),
        "source-sizes",
    )
    cap = F.col("source_size") * max_repeats
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, cap, budget)
    ).alias("target")
    indexed_sources = null_safe_join(sources, _index_sources(sources), ["source"])
    return indexed_sources.select("source", "source_number", "source_size", target)


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve by water-filling: redistribute the budget left by capped sources until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _assign_stream_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Replace ``words`` with ``start``, the number of words preceding the document in its source, in hash order.

    This is a two-level prefix sum: the top bits of the hash split each source into buckets, which are summed
    independently and then offset by the total of the preceding buckets.
    """
    bucket_bits = max(
        8,
        int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 2,
    )
    sort_hash = F.xxhash64(F.lit(seed), *DOC_KEY)
    bucketed = documents.withColumn(
        "stretch", F.shiftright(sort_hash, 64 - bucket_bits)
    )
    bucket_keys = ["source_number", "stretch"]
    subtotals = bucketed.groupBy(*bucket_keys).agg(F.sum("words").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_number").orderBy("stretch")
    ) - F.col("words")
    cumulative_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(sort_hash, *DOC_KEY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(
            subtotals.select(*bucket_keys, bucket_offset.alias("earlier")), bucket_keys
        )
        .withColumn(
            "start",
            F.col("earlier") + F.sum("words").over(cumulative_window) - F.col("words"),
        )
        .drop("stretch", "earlier", "words")
    )


def _sample_documents(documents: DataFrame) -> DataFrame:
    """Return one row per draw of a document, with its word offset in the source's stream as ``place``.

    The last pass over a source takes the documents that fit entirely, then the one that best fills the remaining gap.
    """
    size = F.col("size")
    start = F.col("start")
    source_size = F.col("source_size")
    full_passes = F.floor(F.col("target") / source_size)
    last_pass_words = F.col("target") - full_passes * source_size
    fits_last_pass = start + size <= last_pass_words
    non_empty_docs = documents.filter(size > 0)
    passthrough_cols = [*_ROW_COLUMNS, "source"]

    num_passes = full_passes + fits_last_pass.cast("long")
    repeated = non_empty_docs.filter(num_passes > 0).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), num_passes - 1))
    )
    base_samples = repeated.select(
        *passthrough_cols, (F.col("pass") * source_size + start).alias("place")
    )

    remaining_docs = non_empty_docs.filter(~fits_last_pass)
    gaps = remaining_docs.filter(start <= last_pass_words).select(
        "source_number",
        (last_pass_words - start).alias("gap"),
        (full_passes * source_size + start).alias("place"),
    )
    fit_error = F.abs(size - F.col("gap"))
    candidates = remaining_docs.join(
        materialise(gaps, "source-gaps"), "source_number"
    ).filter(fit_error < F.col("gap"))
    best_fit = F.min_by(
        F.struct(*passthrough_cols, "place"), F.struct(fit_error, start)
    ).alias("use")
    return base_samples.unionByName(
        candidates.groupBy("source_number").agg(best_fit).select("use.*")
    )


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``block`` of each source."""
    allocations = allocate_shard_quotas(sources, shards, seed).repartitionById(
        shards, "shard"
    )
    slots = allocations.withColumn(
        "slot",
        F.explode(F.sequence("first_slot", F.col("first_slot") + F.col("slots") - 1)),
    )
    slot_hash = F.col("slot").cast("decimal(18)") * F.lit(_PRIME) + F.xxhash64(
        F.lit(seed), "source_number"
    )
    return slots.select(
        "source_number",
        F.pmod(slot_hash, F.col("quota")).cast("long").alias("block"),
        "shard",
    )
