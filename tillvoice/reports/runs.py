"""Reports on the committed output of job runs, read back from the lake."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.layers.bronze import decode
from tillvoice.layers.gold import CATEGORY_KEY
from tillvoice.operators.frames import union_by_name
from tillvoice.reports.quality import profile_fields
from tillvoice.schemas import FEEDS, SALES, Feed
from tillvoice.sources.lake import Lake, TableVersion
from tillvoice.sources.topics import get_header_value


def sales_file_outcomes(messages: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the sent row count, rejected row count and total sales sent for each delivered sales file."""
    sent_df = decode(messages, SALES, keep=["headers"]).select(
        get_header_value("file_id").cast("long").alias("file_id"),
        F.lit(True).alias("sent"),
        "sales",
    )
    rejected_df = quarantine.filter(F.col("outcome") == "rejected").select(
        "file_id", F.lit(False), F.lit(None)
    )
    return (
        sent_df.union(rejected_df)
        .groupBy("file_id")
        .agg(
            F.count_if("sent").alias("sent_rows"),
            F.count_if(~F.col("sent")).alias("rejected_rows"),
            F.sum("sales").alias("sent_sales"),
        )
    )


def bronze_summary(lake: Lake) -> DataFrame:
    """Return each bronze table's row count, count of rows whose message fields are all null, and timestamp range."""

    def summarise_feed(feed: Feed) -> DataFrame:
        first_non_null = F.coalesce(
            *(F.col(name).cast("string") for name in feed.message_schema.names)
        )
        return lake.read(f"bronze.{feed.name}").agg(
            F.lit(feed.name).alias("table_name"),
            F.count("*").alias("total_records"),
            F.count_if(first_non_null.isNull()).alias("blank_records"),
            F.min("kafka_timestamp").alias("first_message"),
            F.max("kafka_timestamp").alias("last_message"),
        )

    return union_by_name(map(summarise_feed, FEEDS.values()))


def offset_coverage(lake: Lake, **load_runs: int) -> DataFrame:
    """Return the row count, offset range and missing offset count per feed and partition of incrementally loaded bronze.

    Each keyword argument names a column that counts the rows added by that ``load_run``.
    """
    offsets_df = union_by_name(
        lake.read(f"bronze.{name}").select(
            F.lit(name).alias("feed"), "msg_partition", "msg_offset", "load_run"
        )
        for name in FEEDS
    )
    return (
        offsets_df.groupBy("feed", "msg_partition")
        .agg(
            *(
                F.count_if(F.col("load_run") == run).alias(name)
                for name, run in load_runs.items()
            ),
            F.count("*").alias("total_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn(
            "absent_offsets",
            F.col("last_offset") - F.col("first_offset") + 1 - F.col("total_rows"),
        )
    )


def control_totals(lake: Lake, tables: Iterable[str]) -> DataFrame:
    """Return each table's row count, total sales and total complaints, for reconciling the layers."""
    return union_by_name(table_control_totals(name, lake.read(name)) for name in tables)


def table_control_totals(name: str, df: DataFrame) -> DataFrame:
    """Compute one table's ``control_totals`` row. Sums are null for bronze, which retains duplicate messages."""

    def sum_first_available(*candidates: str) -> Column:
        available_columns = () if name.startswith("bronze.") else df.columns
        return next(
            (F.sum(column) for column in candidates if column in available_columns),
            F.lit(None),
        )

    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        sum_first_available("sales", "total_sales").cast("double").alias("sales_total"),
        sum_first_available("total_complaints").cast("long").alias("complaint_total"),
    )


def incremental_control_totals(
    name: str,
    version: TableVersion,
    previous_version: TableVersion,
    previous_totals: DataFrame,
) -> DataFrame:
    """Compute ``table_control_totals`` for a version, reusing ``previous_totals`` from an earlier one.

    An unchanged table is not read, and after append-only changes only the new rows are read. Any other change
    forces a full recompute, since subtracting from a sum of doubles would introduce floating-point error.
    """
    if version.number == previous_version.number:
        return previous_totals
    changes = None if version.superseded else version.changes_since(previous_version)
    if not changes:
        return table_control_totals(name, version.read())
    combined_df = previous_totals.unionByName(
        table_control_totals(name, changes.added)
    ).coalesce(1)
    sums = [
        F.sum(column).alias(column)
        for column in previous_totals.drop("table_name").columns
    ]
    return combined_df.agg(F.lit(name).alias("table_name"), *sums)


def control_totals_by_location(lake: Lake, locations: Mapping[str, str]) -> DataFrame:
    """Return each table's format, column count and control totals, reading directly from its storage path."""

    def summarise_table(name: str) -> DataFrame:
        version = lake.table(name).committed()
        # An empty partitioned table has no data files to infer the schema from.
        df = (
            lake.spark.read.load(locations[name], version.table_format)
            if version.files()
            else version.read()
        )
        return table_control_totals(name, df).select(
            F.lit(version.table_format).alias("table_format"),
            "table_name",
            F.lit(len(df.columns)).alias("column_count"),
            *("row_count", "sales_total", "complaint_total"),
        )

    return union_by_name(map(summarise_table, locations))


def published_fields(
    messages: DataFrame, feed: Feed, header: Sequence[str]
) -> DataFrame:
    """Return each published field's 1-based position in the source CSV header, and its row, non-null and distinct counts."""
    header_names = dict(zip(feed.csv_columns, feed.csv_header))
    field_types = {
        field.name: field.dataType
        for field in feed.message_schema
        if field.name in header_names
    }
    header_name = F.lit([header_names[name] for name in field_types])[
        F.array_position(F.lit(list(field_types)), F.col("column_name")) - 1
    ]
    return profile_fields(decode(messages, feed), feed.name, field_types).select(
        F.col("column_name").alias("field_name"),
        F.nullifzero(F.array_position(F.lit(list(header)), header_name))
        .cast("int")
        .alias("source_position"),
        F.col("row_count").alias("sent_rows"),
        (F.col("row_count") - F.col("null_count")).alias("filled_values"),
        F.col("distinct_count").alias("distinct_values"),
    )


def commit_attempts(lake: Lake, tables: Iterable[str]) -> DataFrame:
    """Return each table's row count and the build attempt that committed it."""

    def summarise_table(name: str) -> DataFrame:
        version = lake.table(name).committed()
        attempt = F.lit(version.notes["attempt"]).alias("committed_in")
        return version.read().agg(
            F.lit(name).alias("table_name"), attempt, F.count("*").alias("row_count")
        )

    return union_by_name(map(summarise_table, tables))


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Return the line count and total sales for each monthly partition of silver sales."""
    by_month = sales.groupBy("order_year", "order_month")
    return by_month.agg(
        F.count("*").alias("line_count"), F.sum("sales").alias("total_sales")
    )


def product_complaint_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the product complaint table with a full outer join, filling missing counts with 0."""

    def add_metric_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {
                "total_complaints": f"complaints_{suffix}",
                "unique_customers": f"customers_{suffix}",
            }
        )

    joined_df = (
        add_metric_suffix(before, "before")
        .join(add_metric_suffix(after, "after"), list(CATEGORY_KEY), "full")
        .fillna(0)
    )
    return joined_df.select(
        *CATEGORY_KEY,
        "complaints_before",
        "complaints_after",
        "customers_before",
        "customers_after",
    )
