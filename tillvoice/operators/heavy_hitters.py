"""Find heavy hitters: items that occur in a large fraction of a group's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.frames import null_safe_join
from tillvoice.sources.scratch import materialise


def find_frequent_items(
    df: DataFrame, group_col: str, items_col: str, min_fraction: float
) -> DataFrame:
    """Return the group, ``item``, ``rows`` and ``group_rows`` for items in at least ``min_fraction`` of a group's rows.

    ``items_col`` is an array column without duplicates or nulls. Counts are exact and computed in one pass, with
    partial aggregation before the shuffle. A null sentinel appended to every row's array yields the group size.
    """
    with_sentinel = F.array_append(F.coalesce(items_col, F.array()), F.lit(None))
    counts_df = materialise(
        df.select(group_col, F.explode(with_sentinel).alias("item"))
        .groupBy(group_col, "item")
        .count(),
        "items",
    )
    group_sizes_df = counts_df.filter(F.isnull("item")).select(
        group_col, F.col("count").alias("group_rows")
    )
    joined_df = null_safe_join(
        counts_df.dropna(subset="item"), group_sizes_df, [group_col]
    )
    return joined_df.filter(
        F.col("count") / F.col("group_rows") >= min_fraction
    ).withColumnRenamed("count", "rows")
