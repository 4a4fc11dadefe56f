"""Helpers for building test inputs and comparing results. All names, orders and tweets in the tests are synthetic."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.operators.frames import create_local_df
from tillvoice.queries import duckdb_sql
from tillvoice.schemas import ENVELOPE_SCHEMA, SALES, TWEETS
from tillvoice.sources.dataset import TABLES

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def at(**offset):
    return START_TIME + timedelta(**offset)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    positional_rows = [
        [row.get(name) for name in schema.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_df(spark, positional_rows, schema)


def order_line(**fields):
    defaults = {
        "order_id": "WB-2024-1",
        "product_id": "P1",
        "order_date": "2024-03-05T00:00:00",
        "sales": 10.0,
    }
    return (
        defaults
        | {
            "kafka_timestamp": START_TIME,
            "bronze_load_date": START_TIME,
            "data_source": SALES.data_source,
        }
        | fields
    )


def tweet(**fields):
    defaults = {"tweet_id": "1", "author_id": "7", "text": "my chair came broken"}
    return (
        defaults
        | {
            "kafka_timestamp": START_TIME,
            "bronze_load_date": START_TIME,
            "data_source": TWEETS.data_source,
        }
        | fields
    )


def message(offset, value, timestamp=START_TIME, partition=0):
    """Build a topic record. Dict values are serialized as JSON, strings are UTF-8 encoded and bytes are unchanged."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "test",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_timestamp": timestamp,
        "timestamp_type": 0,
    }


def bronze_sales(spark, *lines):
    return create_df(spark, SALES.bronze_schema, lines)


def bronze_tweets(spark, *tweets):
    return create_df(spark, TWEETS.bronze_schema, tweets)


def create_topic_df(spark, *messages):
    return create_df(spark, ENVELOPE_SCHEMA, messages)


def failing(rows):
    """Return a DataFrame with the same schema that fails any task that reads a row."""
    return rows.filter(F.raise_error(F.lit("made to fail")).isNull())


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _sorted_rows(table):
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def rows_of(result, *columns):
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    return _sorted_rows((result.select(*columns) if columns else result).toArrow())


def assert_rows_equal(result, expected, *columns):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    _assert_rows_close(
        rows_of(result, *columns), sorted(map(tuple, expected), key=_row_sort_key)
    )


def _assert_rows_close(actual, expected):
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(table, query_name, data_dir):
    expected = run_sql(data_dir, duckdb_sql.load_sql(query_name))
    run_time_columns = duckdb_sql.RUN_TIME_COLUMNS.get(query_name, [])
    assert not any(table[column].null_count for column in run_time_columns)
    assert table.drop_columns(run_time_columns).column_names == expected.column_names
    _assert_rows_close(
        _sorted_rows(table.drop_columns(run_time_columns)), _sorted_rows(expected)
    )


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def traffic(spark):
    """Yield a Counter of stage metrics, populated on exit: ``read_rows``, ``shuffled_rows``, ``shuffled_bytes``, ``collected_bytes``."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read_rows=stage.inputRecords(),
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                collected_bytes=stage.resultSize(),
            )
