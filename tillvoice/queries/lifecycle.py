"""Lake lifecycle queries: scheduled runs, catalog sync with gold, table formats and order line history."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.layers.bronze import decode
from tillvoice.operators.frames import create_local_df, union_by_name
from tillvoice.plans import history, load, scheduled
from tillvoice.plans.build import GOLD_TABLES, LakeBuild
from tillvoice.queries.ingestion import FIRST_LOAD_TIME
from tillvoice.queries.inputs import (
    load_landed_feeds,
    landed_orders,
    generate_database_name,
    create_lake,
    topics,
)
from tillvoice.reports import runs
from tillvoice.reports.sales import monthly_restatement
from tillvoice.schemas import FEEDS, SALES
from tillvoice.session import run_concurrently
from tillvoice.sources.catalog import register_gold
from tillvoice.sources.lake import Lake, TableVersion
from tillvoice.sources.scratch import materialise
from tillvoice.sources.topics import get_messages_as_of
from tillvoice.streaming.layers import stream_sales_vs_complaints
from tillvoice.streaming.replay import ReplayArchive, replay

FIRST_REGISTRATION_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def incremental_lake_run(
    spark: SparkSession, data_dir: str, first_load_time: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Return each table's control totals after a build from the landed rows (run 0) and three scheduled updates.

    The first update reads the topics as of ``first_load_time``, the second reads them in full, and the third
    finds no new messages. Gold is registered only once and is read through the catalog.
    """
    lake = create_lake(spark)
    database = generate_database_name()
    messages_by_feed = topics(spark, data_dir)
    _build_from_landed(lake, data_dir)
    register_gold(lake, database)
    previous_totals: dict[str, tuple[TableVersion, DataFrame]] = {}

    def compute_table_totals(name: str) -> DataFrame:
        if name in GOLD_TABLES:
            return runs.table_control_totals(
                name, spark.table(name.replace("gold", database, 1))
            )
        if name in previous_totals:
            return runs.incremental_control_totals(
                name, lake.table(name).committed(), *previous_totals[name]
            )
        return runs.table_control_totals(name, lake.read(name))

    def record_run_totals(run_number: int) -> DataFrame:
        totals_df = union_by_name(map(compute_table_totals, scheduled.ALL_TABLES))
        materialised_df = materialise(
            totals_df.select(F.lit(run_number).alias("run_number"), "*"), "run-totals"
        )
        for row in materialised_df.drop("run_number").collect():
            previous_totals[row.table_name] = lake.table(
                row.table_name
            ).committed(), create_local_df(spark, [row], totals_df.schema)
        return materialised_df

    run_totals = [record_run_totals(0)]
    for messages in (
        {
            name: get_messages_as_of(topic, first_load_time)
            for name, topic in messages_by_feed.items()
        },
        messages_by_feed,
        messages_by_feed,
    ):
        scheduled.update_lake(messages, lake)
        run_totals.append(record_run_totals(len(run_totals)))
    return union_by_name(run_totals)


def catalog_follows_gold(
    spark: SparkSession,
    data_dir: str,
    first_build_time: datetime = FIRST_REGISTRATION_TIME,
) -> DataFrame:
    """Read the main gold table by the same catalog name after the initial build, a rebuild and a streaming run."""
    lake = create_lake(spark)
    database = generate_database_name()

    def snapshot_gold(stage: str) -> DataFrame:
        gold_df = spark.table(f"{database}.sales_vs_complaints")
        return materialise(
            gold_df.select(F.lit(stage).alias("stage"), "*"), "gold-reading"
        )

    LakeBuild(lake).run(
        *(
            df.filter(F.col("kafka_timestamp") < first_build_time)
            for df in load_landed_feeds(spark, data_dir)
        )
    )
    register_gold(lake, database)
    built_df = snapshot_gold("built")
    _build_from_landed(lake, data_dir)
    rebuilt_df = snapshot_gold("rebuilt")
    replay(
        partial(stream_sales_vs_complaints, lake=lake),
        *map(ReplayArchive.of_topic, topics(spark, data_dir).values()),
    )
    return union_by_name([built_df, rebuilt_df, snapshot_gold("streamed")])


def lake_format_run(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ("parquet", "orc")
) -> DataFrame:
    """Build a lake from the topics twice per table format and return control totals read directly by table location."""

    def build_and_summarise(table_format: str) -> DataFrame:
        lake = create_lake(spark, table_format)
        database = generate_database_name()
        scheduled.rebuild_lake(topics(spark, data_dir), lake, database)
        return runs.control_totals_by_location(
            lake, scheduled.rebuild_lake(topics(spark, data_dir), lake, database)
        )

    return union_by_name(run_concurrently(spark, build_and_summarise, formats))


def sales_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line history from landed rows, update it from the topic, and return all versions."""
    lake = create_lake(spark)
    history.update_sales_history(landed_orders(spark, data_dir), lake)
    history.update_sales_history(
        decode(topics(spark, data_dir)[SALES.name], SALES), lake
    )
    return lake.read(history.VERSIONS_TABLE)


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each category's monthly sales as reported at month-end close with the current figures."""
    bronze_df = landed_orders(spark, data_dir).select(*SALES.bronze_schema.names)
    combined_df = bronze_df.unionByName(
        decode(topics(spark, data_dir)[SALES.name], SALES)
    )
    return monthly_restatement(
        history.build_line_versions(
            materialise(history.deduplicate_messages(combined_df), "line-messages")
        )
    )


def _build_from_landed(lake: Lake, data_dir: str) -> None:
    df_feed_pairs = zip(load_landed_feeds(lake.spark, data_dir), FEEDS.values())
    run_concurrently(
        lake.spark, lambda pair: load.bootstrap_bronze(*pair, lake), df_feed_pairs
    )
    LakeBuild(lake).run()
