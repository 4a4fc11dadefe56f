"""Keep catalog entries pointing at the latest version of a lake table.

Each registered name is recorded as a marker file in the table's folder, so any later job, in any process that
shares the catalog, can update the entries.
"""

import json
import logging
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillvoice.sources.folders import Folder

log = logging.getLogger(__name__)

_REGISTRATIONS_FOLDER = "registered"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def record_registration(table_folder: Folder, database: str, name: str) -> None:
    if not table_folder.has(marker := f"{_REGISTRATIONS_FOLDER}/{database}.{name}"):
        table_folder.write_text(marker, "")


def update_catalog_locations(
    spark: SparkSession,
    table_folder: Folder,
    location: str | None,
    table_format: str,
    schema: StructType,
) -> None:
    """Point the table's catalog entries at ``location``, skipping any that were dropped or now refer to another table.

    An entry is also left unchanged if the new version has a different schema or no single ``location``.
    """
    for registered_name in table_folder.names(f"{_REGISTRATIONS_FOLDER}/*"):
        quoted_name = ".".join(f"`{part}`" for part in registered_name.split("."))
        if not spark.catalog.tableExists(quoted_name):
            continue
        table_metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name} AS JSON").first()[0]
        )
        old_location = unquote(table_metadata.get("location", ""))
        if (
            not old_location.startswith(f"{unquote(table_folder.path)}/")
            or old_location == location
        ):
            continue
        if (
            location is None
            or spark.table(quoted_name).schema.simpleString() != schema.simpleString()
        ):
            log.warning(
                "%s stays on older rows, as the new ones do not fit its declaration",
                registered_name,
            )
        elif table_metadata["provider"] == table_format:
            spark.sql(
                f"ALTER TABLE {quoted_name} SET LOCATION {quote_sql_string(location)}"
            )
        else:
            spark.sql(f"DROP TABLE {quoted_name}")
            spark.catalog.createTable(quoted_name, location, table_format, schema)
