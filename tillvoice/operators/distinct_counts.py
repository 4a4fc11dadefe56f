"""Incrementally update exact distinct counts from a batch of changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.frames import null_safe_join

# Each change is broadcast as an eight-byte hash. Above this limit, callers fall back to a full recount.
MAX_CHANGES = 2_000_000


def with_distinct_count_delta(
    changes_df: DataFrame,
    existing_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_delta_col: str,
    output_col: str,
) -> DataFrame:
    """Add a column with each change's effect (1, 0 or -1) on its group's distinct count.

    ``changes_df`` has one row per group and value, with the net number of rows added to ``existing_df`` in
    ``row_delta_col``. The count changes when a value gains its first row or loses its last; nulls are not counted.
    ``existing_df`` is scanned, but only the counts of affected values are shuffled.
    """
    keys = [*group_cols, value_col]
    affected_df = F.broadcast(changes_df.select(F.xxhash64(*keys).alias("_affected")))
    counts_df = (
        existing_df.join(affected_df, F.xxhash64(*keys) == F.col("_affected"), "semi")
        .groupBy(*keys)
        .count()
    )

    previous_count = F.zeroifnull("count")
    delta = (previous_count + F.col(row_delta_col) > 0).cast("int") - (
        previous_count > 0
    ).cast("int")
    joined_df = null_safe_join(changes_df, counts_df, keys, "left")
    return joined_df.withColumn(output_col, F.nvl2(value_col, delta, F.lit(0))).drop(
        "count"
    )
