"""Independent DuckDB SQL reference implementations of the queries, over the tables in a data directory.

Each file in ``sql`` contains one SELECT, in which a ``{{name}}`` placeholder inlines another file as a
subquery. Processing timestamp columns are excluded.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tillvoice.queries") / "sql"

# Processing timestamp columns, keyed by the query that returns them.
RUN_TIME_COLUMNS = {
    "sales_feed_publish": ["ingestion_timestamp"],
    "tweet_feed_publish": ["ingestion_timestamp"],
    "bronze_sales": ["bronze_load_date"],
    "bronze_tweets": ["bronze_load_date"],
    "bronze_schema_merge": ["bronze_load_date"],
    "silver_sales": ["silver_processed_date"],
    "silver_tweets": ["silver_processed_date"],
    "stream_bronze_sales": ["bronze_load_date"],
    "stream_bronze_tweets": ["bronze_load_date"],
    "stream_silver_sales": ["bronze_load_date", "silver_processed_date"],
    "stream_silver_tweets": ["bronze_load_date", "silver_processed_date"],
}


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_covers_all_columns(name: str) -> bool:
    return has_sql(name) and name not in RUN_TIME_COLUMNS


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding subquery placeholders."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
