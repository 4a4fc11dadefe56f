"""The reporting database, which exposes the gold tables to SQL users and BI tools."""

import logging
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.operators.frames import union_by_name
from tillvoice.schemas import GOLD_SCHEMAS
from tillvoice.sources.lake import Lake, SchemaMismatch, TableVersion, get_column_types
from tillvoice.sources.registrations import record_registration, quote_sql_string

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "reporting"


def register_gold(
    lake: Lake,
    database: str = DEFAULT_DATABASE,
    tables: Sequence[str] = tuple(GOLD_SCHEMAS),
) -> list[str]:
    """Recreate the database and register each gold table as an external table that later commits keep up to date.

    All existing objects in the database are dropped; the gold data files remain because the tables are external.
    Schemas are validated first, so a mismatch leaves the existing database intact. Returns the table names
    listed in the catalog after registration.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = lake.spark
    versions = {name: _get_validated_version(lake, name) for name in tables}
    _check_outside_database(
        spark, database, [version.location for version in versions.values()]
    )
    quoted_location = quote_sql_string(lake.path(f"databases.{database}"))
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION {quoted_location}")
    for name, version in versions.items():
        record_registration(version.table.folder, database, name)
        spark.catalog.createTable(
            f"`{database}`.{name}",
            version.location,
            version.table_format,
            GOLD_SCHEMAS[name],
        )
    table_names = list_tables(spark, database)
    log.info("database %s holds %s", database, ", ".join(table_names))
    return table_names


def _get_validated_version(lake: Lake, name: str) -> TableVersion:
    version = lake.table(f"gold.{name}").committed()
    declared_types, stored_types = (
        list(get_column_types(schema).items())
        for schema in (GOLD_SCHEMAS[name], version.schema)
    )
    if declared_types != stored_types:
        raise SchemaMismatch(
            f"{name} is declared as {declared_types} but stored as {stored_types}"
        )
    if version.location is None:
        raise ValueError(
            f"{name} lies in several folders; rebuild it before registering it"
        )
    return version


def _check_outside_database(
    spark: SparkSession, database: str, locations: Iterable[str]
) -> None:
    """Reject locations under the database directory, which Spark deletes on drop even if it contains external tables."""
    if spark.catalog.databaseExists(f"`{database}`"):
        database_dir = unquote(
            spark.catalog.getDatabase(f"`{database}`").locationUri
        ).rstrip("/")
        if any(location.startswith(f"{database_dir}/") for location in locations):
            raise ValueError(
                f"dropping {database} would delete the gold files below {database_dir}"
            )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the database's sorted table names, excluding temporary views."""
    rows = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each table, with the table's row count as read through the catalog."""

    def describe_table(name: str) -> DataFrame:
        table_df = spark.table(f"`{database}`.{name}")
        column_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (column, data_type) in enumerate(table_df.dtypes, start=1)
        ]
        row_count_df = table_df.agg(F.count("*").alias("table_rows"))
        return row_count_df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*column_structs)),
            "table_rows",
        )

    return union_by_name(map(describe_table, list_tables(spark, database)))
