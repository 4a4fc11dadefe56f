"""Shared conventions and helpers for the corpus operators.

* Documents are rows with an integer ``doc_id`` and a ``text``. A null text is treated as empty, and long texts
  are never truncated.
* An operator reads only the columns it names, so extra input columns cannot collide with its own.
* Results have one row per input row, keyed by ``DOC_KEY``: the id and a hash of the text. Rows with a null id,
  or with the same id but different texts, are therefore handled like any other document. Repeated rows are
  treated as duplicates of each other.
* Empty input gives an empty result.
* A word is a sequence of characters other than ASCII whitespace.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.frames import null_safe_join
from tillvoice.sources.scratch import materialise

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"

_EXPLODE_CHUNK_SIZE = 4096


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    # In Java regexes, whitespace is the space character plus the range from tab to carriage return.
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes (CRC-32) to the first of ``folds`` folds. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1) that depends only on ``seeds``."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def _text_column() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_column()).alias("text_hash"),
    ]


def select_key_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``DOC_KEY``, a non-null ``text`` and any ``extra_cols``."""
    return docs.select(*_key_columns(), _text_column().alias("text"), *extra_cols)


def select_key_and_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``DOC_KEY``, any ``extra_cols`` and the full input row as the struct ``row``."""
    return docs.select(*_key_columns(), *extra_cols, F.struct("*").alias("row"))


def dedup_sort_key(largest_first: bool = False) -> Column:
    """Return a struct containing ``DOC_KEY`` whose minimum identifies the document to keep. Null ids sort last."""
    rank = F.bitwise_not("doc_id") if largest_first else F.col("doc_id")
    return F.struct(F.isnull("doc_id").alias("unnamed"), rank.alias("rank"), *DOC_KEY)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a one-based index in ``copy``.

    To avoid skew, rows with very many copies are split into chunks and repartitioned before being exploded. No other
    rows are shuffled. ``df`` is read more than once, so it should come from materialised tables.
    """
    chunk_start = F.col("copy")
    is_skewed = F.col("copies") > _EXPLODE_CHUNK_SIZE
    chunks = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies", F.lit(_EXPLODE_CHUNK_SIZE)))
    )
    if not df.filter(is_skewed).isEmpty():
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.filter(~is_skewed).union(
            chunks.filter(is_skewed).repartition(num_partitions)
        )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + (_EXPLODE_CHUNK_SIZE - 1), "copies")
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop("copies")


def filter_documents(
    docs: DataFrame, keep_flags: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``docs`` that are marked ``kept`` in ``keep_flags``, with all their columns.

    ``keep_flags`` has one row per row of ``docs``, with ``DOC_KEY`` and the ``extra_keys`` columns. Only keys with a
    dropped row are joined, so Spark can avoid shuffling the texts when there are few such keys. If rows share a key
    and only some are marked ``kept``, the one with the greatest JSON representation is retained.
    """
    join_key = [*DOC_KEY, *extra_keys]
    key_flags = keep_flags.groupBy(*join_key).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    keys_with_drops = materialise(
        key_flags.filter(~F.col("all_stay")), "dropped-documents"
    )
    rows = select_key_and_row(docs, *extra_keys)
    result = null_safe_join(rows, keys_with_drops, join_key, "left_anti").select("row")
    duplicate_keys = keys_with_drops.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates = null_safe_join(rows, duplicate_keys, join_key, "left_semi")
        result = result.union(
            duplicates.groupBy(*join_key)
            .agg(F.max_by("row", F.to_json("row")).alias("row"))
            .select("row")
        )
    return result.select("row.*")
