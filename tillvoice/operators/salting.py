"""Salted many-to-one joins that spread a hot key across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
the case when one side is an aggregate on the join key. These helpers salt such joins manually. The lookup
side is replicated only for the salts that actually occur for each key, so rare keys add no overhead and hot
keys need not be known in advance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 4096


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join to a lookup table with one row per key, salting on ``spread_by``, which should vary within a key."""
    salted_df = _with_salt(df, spread_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def with_group_size(df: DataFrame, key: str, spread_by: str, name: str) -> DataFrame:
    """Add a column with the row count for each row's key, or null if the key is null."""
    salted_df = _with_salt(df, spread_by)
    partial_counts_df = salted_df.groupBy(key, "_salt").count()
    group_sizes_df = partial_counts_df.select(
        key, "_salt", F.sum("count").over(Window.partitionBy(key)).alias(name)
    )
    return salted_df.join(group_sizes_df, [key, "_salt"], "left").drop("_salt")
