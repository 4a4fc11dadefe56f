"""Tests for scheduled runs, the catalog, table formats and order line history. All orders and tweets are synthetic."""

from datetime import date

import pyarrow.dataset as ds
import pytest

from tests.support import (
    assert_rows_equal,
    at,
    bronze_sales,
    bronze_tweets,
    failing,
    message,
    order_line,
    rows_of,
    create_topic_df,
    tweet,
)
from tillvoice.layers import gold, silver
from tillvoice.plans import history, load, maintain, scheduled
from tillvoice.plans.build import GOLD_TABLES, LakeBuild
from tillvoice.queries import tables
from tillvoice.reports.sales import monthly_restatement
from tillvoice.schemas import SALES, TWEETS
from tillvoice.sources.catalog import register_gold
from tillvoice.sources.lake import Lake, TableVersion
from tillvoice.sources.topics import FolderTopic
from tillvoice.streaming.layers import stream_sales_vs_complaints

PROCESSING_TIME_COLUMNS = ("bronze_load_date", "silver_processed_date")


def sale(offset, timestamp, **fields):
    return message(
        offset,
        {"order_id": "WB-2024-1", "product_id": "P1", "category": "Furniture"} | fields,
        timestamp,
    )


@pytest.fixture
def built(spark, lake):
    lines = [
        order_line(category="Furniture"),
        order_line(category="Furniture", product_id="tie", order_date="junk"),
    ]
    load.bootstrap_bronze(bronze_sales(spark, *lines), SALES, lake)
    load.bootstrap_bronze(bronze_tweets(spark, tweet()), TWEETS, lake)
    LakeBuild(lake).run()
    register_gold(lake, "followed")
    return lake


@pytest.fixture
def topics(spark):
    sales = [
        sale(1, at(days=1), sales=4.0),
        sale(2, at(), product_id="tie", order_date="2024-05-05", sales=900.0),
    ]
    tweet_update = message(
        1, {"tweet_id": "1", "text": "my laptop came broken"}, at(days=1)
    )
    return {
        "sales": create_topic_df(spark, *sales),
        "tweets": create_topic_df(spark, tweet_update),
    }


def total_sales(spark):
    return rows_of(spark.table("followed.sales_vs_complaints"), "total_sales")


def test_update_resumed_after_failure_between_layers_matches_full_rebuild(
    spark, built, topics, monkeypatch
):
    original_commit = TableVersion.commit
    for layer in ("silver", "gold"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                TableVersion,
                "commit",
                lambda v: (
                    1 / 0 if f"/{layer}/" in v.table.folder.path else original_commit(v)
                ),
            )
            scheduled.update_lake(topics, built)
    assert scheduled.update_lake(topics, built) == list(GOLD_TABLES)
    assert scheduled.update_lake(topics, built) == []

    assert built.read("bronze.sales").count() == 4
    sales_df = silver.clean_sales(built.read("bronze.sales"))
    tweets_df = silver.clean_tweets(built.read("bronze.tweets"))
    for name, rebuilt_df in (("silver.sales", sales_df), ("silver.tweets", tweets_df)):
        assert_rows_equal(
            built.read(name).drop(*PROCESSING_TIME_COLUMNS),
            rows_of(rebuilt_df.drop(*PROCESSING_TIME_COLUMNS)),
        )
    for name in GOLD_TABLES:
        assert_rows_equal(
            spark.table(name.replace("gold", "followed")),
            rows_of(gold.GoldTables(sales_df, tweets_df).compute(name)),
        )
    assert total_sales(spark) == [(14.0,)]


def test_catalog_reflects_builds_refreshes_and_streams_but_not_failed_writes(
    spark, built, topics, tmp_path
):
    built.table("bronze.sales").append(
        bronze_sales(spark, order_line(category="Furniture", product_id="P2"))
    )
    assert tables.silver_sales(spark, built.root).count() == 3
    assert total_sales(spark) == [(20.0,)]
    LakeBuild(built).run()
    assert total_sales(spark) == [(30.0,)]

    gold_table = built.table("gold.sales_vs_complaints")
    with pytest.raises(Exception, match="made to fail"):
        gold_table.overwrite(failing(gold_table.read()))
    assert total_sales(spark) == [(30.0,)]

    maintain.refresh_product_complaints(
        bronze_tweets(spark, tweet(tweet_id="2")), built
    )
    assert rows_of(spark.table("followed.product_complaints"), "total_complaints") == [
        (2,)
    ]

    for name, messages_df in topics.items():
        messages_df.write.parquet(str(tmp_path / name))
    streams = [FolderTopic(spark, str(tmp_path / name)).stream() for name in topics]
    stream_sales_vs_complaints(*streams, built).awaitTermination()
    assert total_sales(spark) == [(24.0,)]


def test_build_does_not_reclaim_catalog_name_registered_to_another_lake(
    spark, built, topics, tmp_path
):
    scheduled.rebuild_lake(topics, Lake(spark, str(tmp_path / "other")), "followed")
    LakeBuild(built).run()
    assert total_sales(spark) == [(904.0,)]


def test_configured_format_is_readable_by_external_tools_and_catalog(spark, built):
    with pytest.raises(ValueError, match="not available"):
        Lake(spark, built.root, "unheard_of")
    LakeBuild(Lake(spark, built.root, "orc")).run()
    table_path = built.table("silver.sales").committed().location.removeprefix("file:")
    arrow_table = (
        ds.dataset(table_path, format="orc", partitioning="hive")
        .to_table()
        .sort_by("product_id")
    )
    assert arrow_table["order_month"].to_pylist() == [3, None]
    assert total_sales(spark) == [(20.0,)]
    assert all(
        file.endswith(".orc")
        for file in spark.table("followed.tweets_detail").inputFiles()
    )


def test_late_arriving_message_is_inserted_into_history_in_timestamp_order(spark, lake):
    def make_line(day, sales, **fields):
        return order_line(kafka_timestamp=at(days=day), sales=sales, **fields)

    resent_line = make_line(4, 10.0, order_date="2024-03-05")
    history.update_sales_history(
        bronze_sales(
            spark, make_line(0, 10.0), make_line(0, 9.0), resent_line, make_line(5, 0.0)
        ),
        lake,
    )
    columns = ("version_number", "sales", "valid_from", "valid_to", "is_current")
    assert rows_of(lake.read(history.VERSIONS_TABLE), *columns) == [
        (1, 10.0, at(), None, True)
    ]

    for _ in range(2):
        history.update_sales_history(bronze_sales(spark, make_line(2, 7.0)), lake)
        assert lake.table(history.VERSIONS_TABLE).current().number == 2
    assert rows_of(lake.read(history.VERSIONS_TABLE), *columns) == [
        (1, 10.0, at(), at(days=2), False),
        (2, 7.0, at(days=2), at(days=4), False),
        (3, 10.0, at(days=4), None, True),
    ]
    timestamps = (at(microseconds=-1), at(days=2), at(days=4))
    assert [
        rows_of(history.read_lines_as_of(lake, as_of), "sales") for as_of in timestamps
    ] == [[], [(7.0,)], [(10.0,)]]


def test_restatement_distinguishes_late_moved_and_corrected_lines(spark):
    close_time = at(days=31)
    reported_lines = [
        order_line(product_id=name) for name in ("same", "moved", "up", "down")
    ]
    additional_lines = [
        order_line(
            product_id="just in time",
            sales=1.0,
            kafka_timestamp=at(days=31, microseconds=-1),
        ),
        order_line(product_id="late", sales=2.0, kafka_timestamp=close_time),
        order_line(
            product_id="moved", order_date="2024-04-01", kafka_timestamp=close_time
        ),
        order_line(product_id="up", sales=14.0, kafka_timestamp=close_time),
        order_line(product_id="down", sales=7.0, kafka_timestamp=close_time),
        order_line(product_id="undated", order_date=None),
    ]
    versions_df = history.build_line_versions(
        history.deduplicate_messages(
            bronze_sales(spark, *reported_lines, *additional_lines)
        )
    )
    assert rows_of(monthly_restatement(versions_df)) == [
        (None, date(2024, 3, 1), 5, 41.0, 5, 34.0, 2.0, 10.0, 4.0, 3.0),
        (None, date(2024, 4, 1), 1, 10.0, 1, 10.0, 0.0, 0.0, 0.0, 0.0),
    ]
