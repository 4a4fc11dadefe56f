"""Tests for shuffle and collect volume in large merges and history updates. All orders and tweets are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    at,
    bronze_sales,
    bronze_tweets,
    order_line,
    rows_of,
    traffic,
    tweet,
)
from tillvoice.plans import history
from tillvoice.plans.build import LakeBuild
from tillvoice.plans.merges import merge_sales, merge_tweets
from tillvoice.queries import lifecycle
from tillvoice.sources import merge

NUM_ROWS = 30_000


def many(template_df, id_range, **column_lengths):
    """Replicate a template row for each ID, filling the given columns with hex strings of the given lengths."""

    def build_hex_column(length):
        hashes = [
            F.sha2(F.format_string(f"{salt} %d", "id"), 256)
            for salt in range(-(-length // 64))
        ]
        return F.substring(F.concat(*hashes), 1, length)

    replicated_df = template_df.sparkSession.range(
        id_range.start, id_range.stop, numPartitions=2
    ).crossJoin(template_df)
    return replicated_df.withColumns(
        {name: build_hex_column(length) for name, length in column_lengths.items()}
    ).drop("id")


def test_history_does_not_shuffle_full_rows_for_single_message_lines(
    spark, lake, like_a_cluster
):
    with traffic(spark) as metrics:
        for day, id_range in enumerate(
            [range(NUM_ROWS), range(NUM_ROWS - 100, 2 * NUM_ROWS)]
        ):
            template_df = bronze_sales(
                spark, order_line(kafka_timestamp=at(days=day), sales=day + 1.0)
            )
            history.update_sales_history(
                many(template_df, id_range, order_id=16, product_name=256), lake
            )
    version_counts_df = (
        lake.read(history.VERSIONS_TABLE)
        .groupBy("version_number", "sales", "valid_to")
        .count()
    )
    assert set(rows_of(version_counts_df)) == {
        (1, 1.0, None, NUM_ROWS - 100),
        (1, 1.0, at(days=1), 100),
        (2, 2.0, None, 100),
        (1, 2.0, None, NUM_ROWS),
    }
    assert 0 < metrics["shuffled_bytes"] < NUM_ROWS * 256


@pytest.mark.parametrize(
    "name, merge_into, bronze, row, key",
    [
        ("silver.sales", merge_sales, bronze_sales, order_line, "order_id"),
        ("silver.tweets", merge_tweets, bronze_tweets, tweet, "tweet_id"),
    ],
)
def test_merge_does_not_collect_large_batch_keys_to_driver(
    spark, lake, name, merge_into, bronze, row, key
):
    table = lake.table(name)
    newer_row = row(kafka_timestamp=at(days=1))
    merge_into(table, many(bronze(spark, row()), range(-50, 100), **{key: 64}), {})
    with traffic(spark) as metrics:
        merge_into(
            table, many(bronze(spark, newer_row), range(NUM_ROWS), **{key: 64}), {}
        )
    assert rows_of(table.read().groupBy("kafka_timestamp").count()) == [
        (at(), 50),
        (at(days=1), NUM_ROWS),
    ]
    assert 0 < metrics["collected_bytes"] < NUM_ROWS * 64 / 2


def test_streaming_gold_output_is_unchanged_with_broadcast_disabled(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    result_df = lifecycle.catalog_follows_gold(spark, folders["awkward"])
    assert_matches_sql(result_df.toArrow(), "catalog_follows_gold", folders["awkward"])


def test_build_shuffles_unique_lines_only_to_partition_by_month(spark, lake):
    lines_df = many(
        bronze_sales(spark, order_line()),
        range(NUM_ROWS),
        order_id=16,
        product_name=256,
    )
    corrections_df = many(
        bronze_sales(spark, order_line(kafka_timestamp=at(days=1), sales=2.0)),
        range(100),
        order_id=16,
    )
    with traffic(spark) as metrics:
        staged_sales, _ = LakeBuild(lake).stage_silver(
            lines_df.union(corrections_df), bronze_tweets(spark, tweet())
        )
    assert set(rows_of(staged_sales.read().groupBy("sales").count())) == {
        (10.0, NUM_ROWS - 100),
        (2.0, 100),
    }
    assert 0 < metrics["shuffled_bytes"] < 2 * NUM_ROWS * 256
