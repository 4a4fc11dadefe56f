"""Exact ranks and quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.operators.frames import null_safe_join
from tillvoice.sources.scratch import materialise


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency and cumulative count.

    ``copies`` is the number of rows with the value, ``at_most`` the group's cumulative non-null count up to
    and including it, and ``valued`` the group's total non-null count. Null also gets a row, for its ``copies``.

    Equal values are pre-aggregated before any shuffle. The distinct values are range-partitioned, so a large
    group spans many tasks and only one subtotal per partition has to be combined for each group.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    # Range boundaries are sampled, so materialise to fix the partition ids before anything depends on them.
    partitioned_df = counts_df.repartitionByRange(*keys, value_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialised_df = materialise(partitioned_df, "distribution")

    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("copies")).otherwise(0)
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        materialised_df.groupBy(*keys, "_slice")
        .agg(F.sum(non_null_count).alias("_subtotal"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_subtotal").over(group_window.orderBy("_slice"))
                - F.col("_subtotal")
            ).alias("_earlier"),
            F.sum("_subtotal").over(group_window).alias("valued"),
        )
    )
    running_count = F.sum(non_null_count).over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    return (
        null_safe_join(materialised_df, offsets_df, [*keys, "_slice"])
        .withColumn("at_most", F.col("_earlier") + running_count)
        .drop("_slice", "_earlier")
    )


def percentile(value_col: str, pct: int) -> Column:
    """Aggregate ``compute_value_distribution`` output to the nearest-rank percentile, at rank ceil(pct * n / 100)."""
    return F.min(
        F.when(F.col("at_most") * 100 >= F.col("valued") * pct, F.col(value_col))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Each task applies the limit locally before the shuffle."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
