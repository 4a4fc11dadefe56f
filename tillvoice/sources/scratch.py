"""Materialise intermediate tables in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillvoice.sources.folders import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and giving Spark accurate size statistics."""
    return _store(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialised(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the scratch table when the context exits."""
    spark = rows.sparkSession
    with Folder(spark, _get_scratch_root(spark)).temporary_child(purpose) as folder:
        yield _store(rows, f"{folder}/rows")


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch root. Only local sessions may omit it, using a temporary folder deleted on exit."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master").startswith("local"):
        raise ValueError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillvoice-", ignore_cleanup_errors=True)
