"""Small DataFrame helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum size of a key bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 22


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it repeatedly.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It cannot do that with the output of a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so its size is known and no Python worker is started."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimised away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where(F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each row's keys into a single ``key_hash`` column."""
    return df.select(F.xxhash64(*keys).alias("key_hash"))


def split_by_key_hashes(
    df: DataFrame, hashes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``hashes_df``, an output of ``hash_keys``.

    Works like a Bloom filter: only a bounded-size bitmap is broadcast, and ``df`` is not shuffled. All rows with the
    same key go to the same side.
    """

    def locate_bit(key_hash: Column) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)), bit_mask

    word_index, bit_mask = locate_bit(F.col("key_hash"))
    bitmap_df = F.broadcast(
        hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    word_index, bit_mask = locate_bit(F.xxhash64(*keys))
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap_df, is_set, "semi"), df.join(bitmap_df, is_set, "anti")


def prefilter_and_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a selective null-safe inner join, using a key bitmap to drop most unmatched rows before the shuffle."""
    candidates_df, _ = split_by_key_hashes(df, hash_keys(lookup_df, keys), keys)
    return null_safe_join(candidates_df, lookup_df, keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
