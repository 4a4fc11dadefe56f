"""Every job and analysis exposed as a single function: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder as described in ``sources.dataset``, or a lake; see ``inputs``. Queries do not depend on
earlier runs and never modify that folder: any writes go to a new lake in the session's scratch
space. To maintain a persistent lake, use ``plans`` and ``streaming``.

The ``sql`` folder contains equivalent DuckDB SQL for most queries; see ``duckdb_sql``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_GROUPS = (
    "ingestion",
    "tables",
    "lifecycle",
    "quality",
    "labels",
    "dashboard",
    "analyses",
    "conversations",
    "estimates",
    "models",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every query group, keyed by name."""
    modules = [import_module(f"{__name__}.{group}") for group in QUERY_GROUPS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
