"""Import and export lake tables in any format the Spark session supports.

Parquet and ORC are built into Spark; 'delta' needs the Delta Lake package on the class path.
"""

from tillvoice.sources.lake import Lake

# Overwriting a table in one of these formats adds a version without deleting any files.
VERSIONED_FORMATS = ("delta",)


def import_table(
    lake: Lake, name: str, path: str, table_format: str = "parquet"
) -> int:
    """Import the table at ``path`` as the next version of a lake table, and return its row count."""
    df = lake.spark.read.format(table_format).load(path)
    return lake.table(name).overwrite(df).read().count()


def export_table(
    lake: Lake, name: str, path: str, table_format: str = "parquet"
) -> None:
    """Export a lake table's current rows to a folder. For unversioned formats, ``path`` must not exist yet."""
    table = lake.table(name)
    mode = "overwrite" if table_format in VERSIONED_FORMATS else "errorifexists"
    table.read().write.format(table_format).mode(mode).partitionBy(
        *table.partition_by
    ).save(path)
