"""Tests for building, registering and maintaining the silver and gold layers. All orders and tweets are synthetic."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    at,
    bronze_sales,
    bronze_tweets,
    failing,
    order_line,
    rows_of,
    tweet,
)
from tillvoice.layers import gold, silver
from tillvoice.plans import maintain
from tillvoice.plans.build import (
    BUILT_TABLES,
    GOLD_TABLES,
    SILVER_TABLES,
    LakeBuild,
    commit_all,
)
from tillvoice.plans.merges import merge_tweets
from tillvoice.reports import dashboard
from tillvoice.schemas import GOLD_SCHEMAS
from tillvoice.sources.catalog import list_tables, register_gold
from tillvoice.sources.lake import SchemaMismatch


@pytest.fixture
def bronze(spark):
    furniture = {"category": "Furniture", "region": "West", "customer_id": "C1"}
    sales_df = bronze_sales(
        spark,
        order_line(**furniture, sales=99.0),
        order_line(
            **furniture,
            sales=40.0,
            profit=10.0,
            discount=0.2,
            kafka_timestamp=at(hours=1),
        ),
        order_line(**furniture, sales=0.0, kafka_timestamp=at(hours=2)),
        order_line(
            **furniture, product_id="P2", sales=60.0, profit=math.nan, order_date="junk"
        ),
        order_line(product_id="P3", sales=5.0),
        order_line(product_id="P4", sales=math.nan),
    )
    tweets_df = bronze_tweets(
        spark,
        tweet(),
        tweet(),
        tweet(tweet_id="2", text="great desk, thank you"),
        tweet(tweet_id="3", text="the laptop is broken"),
        tweet(tweet_id="4", text="bad chair!"),
    )
    return sales_df, tweets_df


def get_table_versions(lake):
    return [lake.table(name).current().number for name in BUILT_TABLES]


def test_build_produces_expected_gold_tables(lake, bronze):
    preview = LakeBuild(lake).run(*bronze)
    assert [tuple(row) for row in preview] == [
        ("Furniture", 100.0, 10.0, 2, 0.2, 1, 2, 1, 1, 1, 100.0, 5.0),
        (None, 5.0, None, 1, None, 0, 0, 0, 0, 0, 0.0, None),
    ]
    expected_regional = [
        ("West", "Furniture", 100.0, 10.0, 2, 25.0, "Product Defect", 1, 1),
        ("West", "Furniture", 100.0, 10.0, 2, 25.0, "General Inquiry", 1, 1),
        (None, None, 5.0, None, 1, None, "No Complaints", 0, 0),
    ]
    assert_rows_equal(lake.read("gold.regional_analysis"), expected_regional)
    assert rows_of(lake.read("gold.tweets_detail"), "tweet_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert {
        file.split("/")[2] for file in lake.table("silver.sales").current().files()
    } == {
        "order_month=3",
        "order_month=__HIVE_DEFAULT_PARTITION__",
    }


def test_region_rule_is_configurable(bronze):
    sales_df = silver.clean_sales(bronze[0])
    tweets_df = silver.clean_tweets(bronze[1])
    regional_df = gold.regional_analysis(
        sales_df, tweets_df, gold.RegionRule({}, default="South")
    )
    assert rows_of(regional_df, "total_complaints") == [(0,), (0,)]


def test_retry_skips_committed_tables_and_new_run_rebuilds_them(lake, bronze):
    interrupted_build = LakeBuild(lake)
    commit_all(interrupted_build.stage_silver(*bronze))
    interrupted_build.stage_gold(GOLD_TABLES[:1])
    with pytest.raises(FileNotFoundError):
        lake.read(GOLD_TABLES[0])

    LakeBuild(lake, interrupted_build.run_id).run(*map(failing, bronze))
    assert get_table_versions(lake) == [1] * 6
    assert [lake.table(name).current().notes["attempt"] for name in BUILT_TABLES] == [
        1,
        1,
        2,
        2,
        2,
        2,
    ]

    metrics_before = rows_of(dashboard.build_panel_metrics(lake))
    LakeBuild(lake).run(*bronze)
    assert get_table_versions(lake) == [2] * 6
    assert_rows_equal(dashboard.build_panel_metrics(lake), metrics_before)


def test_retry_rebuilds_stale_gold_after_silver_changes(spark, lake, bronze):
    build = LakeBuild(lake)
    build.run(*bronze)
    maintain.upsert_sales(bronze_sales(spark, order_line(product_id="P9")), lake)
    assert sum(row.order_count for row in LakeBuild(lake, build.run_id).run()) == 4


def test_table_failure_prevents_commit_of_entire_layer(lake, bronze):
    with pytest.raises(Exception, match="made to fail"):
        LakeBuild(lake).run(bronze[0], failing(bronze[1]))
    assert [lake.table(name).current().number for name in SILVER_TABLES] == [0, 0]


def test_register_gold_recreates_database_and_preserves_data_files(spark, lake, bronze):
    LakeBuild(lake).run(*bronze)
    register_gold(lake, "shop")
    spark.range(1).write.saveAsTable("shop.stale")
    assert register_gold(lake, "shop") == sorted(GOLD_SCHEMAS)
    assert [
        row.sales for row in dashboard.category_report(spark, "shop").collect()
    ] == [100.0, 5.0]

    detail_table = lake.table("gold.tweets_detail")
    detail_table.overwrite(
        detail_table.read().withColumn("tweet_id", F.col("tweet_id").cast("long"))
    )
    with pytest.raises(SchemaMismatch):
        register_gold(lake, "shop")
    assert list_tables(spark, "shop") == sorted(GOLD_SCHEMAS)

    spark.sql("DROP DATABASE shop CASCADE")
    assert lake.read("gold.sales_vs_complaints").count() == 2


def test_register_gold_rejects_unsafe_database_location_or_name(spark, lake, bronze):
    LakeBuild(lake).run(*bronze)
    spark.sql(f"CREATE DATABASE surrounding LOCATION '{lake.root}'")
    with pytest.raises(ValueError, match="would delete"):
        register_gold(lake, "surrounding")
    with pytest.raises(ValueError, match="plain database name"):
        register_gold(lake, "a`; b")


def test_upsert_applies_only_newer_records_and_is_idempotent(spark, lake):
    existing_df = bronze_sales(
        spark, order_line(), order_line(product_id=None), order_line(product_id="P3")
    )
    lake.table("silver.sales").overwrite(silver.clean_sales(existing_df))
    batch_df = bronze_sales(
        spark,
        order_line(sales=99.0),
        order_line(
            product_id=None, order_date="2024-04-01", kafka_timestamp=at(days=1)
        ),
        order_line(product_id="P3", sales=0.0, kafka_timestamp=at(days=1)),
        order_line(product_id="P4"),
    )
    actions_df = maintain.upsert_sales(batch_df, lake)
    assert_rows_equal(
        actions_df,
        [("P1", "kept"), (None, "updated"), ("P4", "inserted")],
        "product_id",
        "merge_action",
    )
    expected = [("P1", 3, 10.0), (None, 4, 10.0), ("P3", 3, 10.0), ("P4", 3, 10.0)]
    assert_rows_equal(
        lake.read("silver.sales"), expected, "product_id", "order_month", "sales"
    )

    merged_version = lake.table("silver.sales").current()
    assert (
        rows_of(maintain.upsert_sales(batch_df, lake), "merge_action")
        == [("kept",)] * 3
    )
    assert lake.table("silver.sales").current().number == merged_version.number


def test_backfill_handles_records_moving_into_and_out_of_target_partitions(spark, lake):
    initial_rows = [
        order_line(product_id="leaves", order_date="2024-04-01"),
        order_line(product_id="enters"),
    ]
    lake.table("silver.sales").overwrite(
        silver.clean_sales(bronze_sales(spark, *initial_rows))
    )
    new_rows = [
        order_line(
            product_id="leaves", order_date="2024-06-01", kafka_timestamp=at(days=1)
        ),
        order_line(product_id="enters", order_date="2024-05-01"),
        order_line(product_id="elsewhere"),
    ]
    for _ in range(2):
        maintain.backfill_months(
            bronze_sales(spark, *initial_rows, *new_rows), lake, [(2024, 4), (2024, 5)]
        )
        assert rows_of(lake.read("silver.sales"), "product_id", "order_month") == [
            ("enters", 3),
            ("enters", 5),
        ]


@pytest.mark.parametrize("max_changed", [100, 0], ids=["by differences", "rebuilt"])
def test_incremental_refresh_matches_full_rebuild(spark, lake, max_changed):
    initial_rows = [
        tweet(),
        tweet(tweet_id="2"),
        tweet(tweet_id="3", author_id="8", text="where is my laptop refund"),
    ]
    new_rows = [
        tweet(text="my binder came broken", kafka_timestamp=at(days=1)),
        tweet(tweet_id="3", author_id=None, kafka_timestamp=at(days=1)),
        tweet(tweet_id="2", text="an older wording of it", kafka_timestamp=at(days=-1)),
        tweet(tweet_id="4"),
    ]
    lake.table("silver.tweets").overwrite(
        silver.clean_tweets(bronze_tweets(spark, *initial_rows))
    )
    maintain.rebuild_product_complaints(lake)
    for _ in range(2):
        maintain.refresh_product_complaints(
            bronze_tweets(spark, *new_rows), lake, max_changed=max_changed
        )
        assert rows_of(lake.read("gold.product_complaints")) == [
            ("Furniture", "Product Defect", 3, 1),
            ("Office Supplies", "Product Defect", 1, 1),
        ]


def test_unset_filter_matches_all_rows_and_empty_filter_matches_none(bronze):
    sales_df = silver.clean_sales(bronze[0])
    tweets_df = silver.clean_tweets(bronze[1])
    unfiltered_df = dashboard.filtered_report(sales_df, tweets_df, dashboard.Filters())
    assert_rows_equal(
        unfiltered_df, rows_of(gold.sales_vs_complaints(sales_df, tweets_df))
    )
    assert dashboard.filtered_report(
        sales_df, tweets_df, dashboard.Filters(regions=[])
    ).isEmpty()


def test_small_merge_has_bounded_write_amplification_and_is_idempotent(spark, lake):
    def create_tweets_df(tweet_ids, **fields):
        return bronze_tweets(
            spark, *(tweet(tweet_id=str(tweet_id), **fields) for tweet_id in tweet_ids)
        )

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(lake.root).rglob("*.parquet")
        )

    table = lake.table("silver.tweets")
    initial_files = table.overwrite(
        silver.clean_tweets(create_tweets_df(range(3200))).repartition(32)
    ).files()
    batch_df = create_tweets_df(range(3136, 3232), kafka_timestamp=at(days=1))
    for _ in range(2):
        merged_version = merge_tweets(table, batch_df, {})
        assert (
            merged_version.number,
            merged_version.read().count(),
            count_rows_on_disk(),
        ) == (2, 3232, 3200 + 96 + 64)
        assert len(initial_files) == 32 and initial_files < merged_version.files()


def test_column_pruned_dedup_breaks_ties_like_full_table(spark):
    tied_rows = [
        order_line(customer_name="Zoe", sales=1.0),
        order_line(customer_name="Abe", sales=2.0),
    ]
    null_key_rows = [
        order_line(order_id=None, city="B", category="x"),
        order_line(order_id=None, city="A", region="x"),
    ]
    sales_df = bronze_sales(
        spark,
        *tied_rows,
        *null_key_rows,
        order_line(product_id="P2"),
        order_line(product_id="P2"),
    )
    expected = [(None, None, 1.0), (None, "x", 10.0), (None, None, 10.0)]
    assert_rows_equal(
        silver.clean_sales_columns(sales_df, ["region", "category", "sales"]), expected
    )
