"""Deterministic deduplication, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.frames import (
    hash_keys,
    prefilter_and_join,
    split_by_key_hashes,
)
from tillvoice.sources.scratch import materialise


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, ordering by ``first_by`` and then by the remaining columns in order.

    Null keys compare equal. Nulls sort lowest, NaN sorts highest, and strings compare by code point. Partial
    aggregation runs before the shuffle, so a hot key sends only one row per input task.
    """
    order_cols = [
        *first_by,
        *(name for name in df.columns if name not in (*keys, *first_by)),
    ]
    # Pack each row into a struct before aggregating so it passes through the sorts and shuffle as one block of bytes.
    packed_df = df.selectExpr(
        *keys, f"struct({', '.join(f'`{name}`' for name in order_cols)}) AS _row"
    )
    # Spark compares an eight-byte prefix of the first sort key before comparing whole rows. Prepending a hash
    # to a composite key makes that prefix selective.
    hash_prefix = [F.xxhash64(*keys)] if len(keys) > 1 else []
    max_df = packed_df.groupBy(*hash_prefix, *keys).agg(F.max("_row").alias("_row"))
    return max_df.selectExpr(
        *(name if name in keys else f"_row.`{name}`" for name in df.columns)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose keys are definitely unique. Null keys compare equal.

    Only hashes are shuffled. ``df`` is scanned more than once, so it should read from materialised tables.
    """
    duplicate_hashes_df = (
        hash_keys(df, keys).groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    return split_by_key_hashes(
        df, materialise(duplicate_hashes_df.select("key_hash"), "repeated-keys"), keys
    )


def select_deduplicated_columns(
    df: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return ``output_cols`` of ``deduplicate_by_max`` without sorting or shuffling the other columns.

    The other columns matter only when rows tie on ``first_by`` but differ in ``output_cols``. The first pass finds
    those keys by comparing the maximum and minimum hash of the top-ranked rows; only they need a full-row comparison.
    """
    output_hash = F.xxhash64(
        *(part for name in output_cols for part in (F.isnull(name), F.col(name)))
    )
    packed_df = df.select(
        *keys,
        F.struct(
            *first_by,
            output_hash.alias("_hash"),
            F.struct(*output_cols).alias("_wanted"),
        ).alias("_high"),
        F.struct(*first_by, F.bitwise_not(output_hash).alias("_hash")).alias("_low"),
    )
    max_df = packed_df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max("_high").alias("_high"), F.max("_low").alias("_low")
    )
    tied_key = F.when(
        F.col("_high._hash") != F.bitwise_not("_low._hash"), F.struct(*keys)
    )
    deduped_df = materialise(
        max_df.select("_high._wanted.*", tied_key.alias("_tied")), "survivors"
    )
    tied_df = prefilter_and_join(
        df, deduped_df.dropna(subset="_tied").select("_tied.*"), keys
    )
    resolved_df = deduplicate_by_max(tied_df, keys, first_by)
    return (
        deduped_df.filter(F.isnull("_tied"))
        .select(*output_cols)
        .union(resolved_df.select(*output_cols))
    )
