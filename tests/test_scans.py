"""Test how often jobs scan their tables and how they handle edge-case rows. All orders and tweets are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    at,
    bronze_sales,
    bronze_tweets,
    create_df,
    order_line,
    rows_of,
    traffic,
    tweet,
)
from tillvoice.layers import gold, silver
from tillvoice.plans.build import GOLD_TABLES, LakeBuild
from tillvoice.plans.merges import merge_sales
from tillvoice.reports import runs
from tillvoice.sources import merge as merges
from tillvoice.sources.lake import Table
from tillvoice.sources.merge import merging

NUM_ROWS = 10_000


def replicate_rows(template_df, key_col, ids=range(NUM_ROWS)):
    """Replicate the rows once per ID, storing the ID as a string in ``key_col``."""
    replicated_df = template_df.withColumn(
        key_col, F.explode(F.sequence(F.lit(ids[0]), F.lit(ids[-1])))
    )
    return replicated_df.withColumn(key_col, F.col(key_col).cast("string"))


@pytest.fixture(params=["small batch", "large batch"])
def any_batch(request, monkeypatch):
    if request.param == "large batch":
        monkeypatch.setattr(merges, "BROADCAST_ROWS", 0)


def test_large_merge_scans_keys_once_and_full_rows_only_in_matching_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(merges, "BROADCAST_ROWS", 0)
    table = Table(spark, lake.path("test.monthly"), ["month"])
    table.overwrite(spark.range(NUM_ROWS).selectExpr("id", "int(id % 10) AS month"))
    batch_df = create_df(spark, "id long, month int", [(3, 4), (13, 4), (-1, 5)])
    with traffic(spark) as metrics, merging(table, batch_df, ["id"]) as merge:
        assert rows_of(merge.matched) == [(13, 3), (3, 3)]
    assert NUM_ROWS < metrics["read_rows"] < 1.2 * NUM_ROWS


@pytest.mark.parametrize("key, is_stored", [(3, True), (-1, False)])
def test_small_merge_scans_unpartitioned_table_once(spark, lake, key, is_stored):
    table = lake.table("test.plain")
    table.overwrite(spark.range(NUM_ROWS))
    with traffic(spark) as metrics, merging(
        table, create_df(spark, "id long", [(key,)]), ["id"]
    ) as merge:
        assert merge.has_matches == is_stored
    assert NUM_ROWS <= metrics["read_rows"] < 1.1 * NUM_ROWS


def test_merge_computes_replaced_rows_once(spark, lake):
    table = lake.table("test.plain")
    batch_df = (
        lake.table("test.batch").overwrite(spark.range(NUM_ROWS).coalesce(1)).read()
    )
    table.overwrite(spark.range(3))
    with merging(table, batch_df, ["id"]) as merge, traffic(spark) as metrics:
        merge.upsert(batch_df)
    assert table.read().count() == NUM_ROWS
    assert 2 * NUM_ROWS < metrics["read_rows"] < 3 * NUM_ROWS


def test_merge_handles_null_keys_null_partitions_and_hash_collisions(
    spark, lake, any_batch
):
    table = Table(spark, lake.path("test.odd"), ["month"])
    schema = "a string, b string, month int, amount int"
    table.overwrite(
        create_df(
            spark, schema, [(None, None, None, 0), ("x", None, 1, 0), ("", "", 2, 0)]
        )
    )
    # Spark's hash functions skip nulls, so (None, "x") collides with ("x", None).
    for rows in ([(None, "x", 1, 1)], [(None, None, 3, 2), ("", "", None, 2)], []):
        batch_df = create_df(spark, schema, rows)
        with merging(table, batch_df, ["a", "b"]) as merge:
            merged_version = merge.upsert(batch_df)
    assert set(rows_of(table.read())) == {
        (None, None, 3, 2),
        ("x", None, 1, 0),
        (None, "x", 1, 1),
        ("", "", None, 2),
    }
    assert (merged_version.number, len(merged_version.superseded)) == (3, 1)


def test_merge_sales_breaks_ties_with_existing_rows_in_one_bronze_scan(
    spark, lake, any_batch
):
    def create_bronze_df(*order_ids, **fields):
        return bronze_sales(
            spark, *(order_line(order_id=order_id, **fields) for order_id in order_ids)
        )

    existing_df = create_bronze_df("kept", None, "overtaken", order_date="junk")
    bronze_df = (
        lake.table("bronze.sales")
        .overwrite(
            existing_df.union(replicate_rows(create_bronze_df("other"), "order_id"))
        )
        .read()
    )
    table = lake.table("silver.sales")
    table.overwrite(
        silver.clean_sales(
            existing_df.union(create_bronze_df("not in bronze", order_date="junk"))
        )
    )
    tied_df = create_bronze_df("kept", "kept", None, "not in bronze", sales=2.0)
    with traffic(spark) as metrics:
        merge_sales(
            table,
            tied_df.union(
                create_bronze_df("overtaken", sales=3.0, kafka_timestamp=at(days=1))
            ),
            {},
            bronze_df,
        )
    expected = {
        ("kept", 10.0),
        (None, 10.0),
        ("not in bronze", 2.0),
        ("overtaken", 3.0),
    }
    assert set(rows_of(table.read(), "order_id", "sales")) == expected
    assert NUM_ROWS < metrics["read_rows"] < 1.1 * NUM_ROWS


def test_gold_tables_share_scans_and_match_individually_computed_results(spark, lake):
    order_lines = [
        order_line(product_id="1"),
        order_line(product_id="2", category="Furniture", customer_id="C1", profit=1.0),
        order_line(
            product_id="3",
            category="Furniture",
            customer_id="C1",
            region="West",
            discount=0.2,
        ),
        order_line(
            product_id="4",
            category="Unknown",
            customer_id="",
            region="East",
            profit=-2.0,
        ),
        order_line(product_id="5", region="East", customer_id="C1"),
    ]
    tweets = [
        tweet(),
        tweet(),
        tweet(text="my desk is very late"),
        tweet(author_id=None),
        tweet(text=None),
    ]
    sales_version = lake.table("silver.sales").overwrite(
        silver.enrich_sales(
            replicate_rows(bronze_sales(spark, *order_lines), "order_id")
        )
    )
    tweets_df = replicate_rows(
        silver.enrich_tweets(bronze_tweets(spark, *tweets)), "tweet_id"
    )
    reference_tables = gold.GoldTables(
        sales_version.read(), lake.table("silver.tweets").overwrite(tweets_df).read()
    )
    with traffic(spark) as metrics:
        staged_versions = dict(
            zip(GOLD_TABLES, LakeBuild(lake).stage_gold(), strict=True)
        )
    for name, version in staged_versions.items():
        assert_rows_equal(version.read(), rows_of(reference_tables.compute(name)))
    customer_counts = rows_of(
        staged_versions["gold.sales_vs_complaints"].read(),
        "category",
        "unique_customers",
        "complaint_customers",
    )
    assert set(customer_counts) == {
        (None, 1, 0),
        ("Furniture", 1, 1),
        ("Unknown", 1, 0),
    }
    # Tweets are scanned three times: for the counts by grouping key, the counts by product, and tweets_detail.
    assert 0 < metrics["read_rows"] // NUM_ROWS <= len(order_lines) + 3 * len(tweets)


def test_control_totals_read_only_new_rows_unless_rows_were_replaced(spark, lake):
    table = lake.table("test.sales")
    schema = "id long, sales double"
    base_version = table.overwrite(
        spark.range(NUM_ROWS).selectExpr("id", "if(id = 0, 1e300, 1.0D) AS sales")
    )
    base_totals_df = runs.table_control_totals("test.sales", base_version.read())
    base_totals_df = create_df(spark, base_totals_df.schema, base_totals_df.collect())

    def get_totals_and_rows_read(version):
        with traffic(spark) as metrics:
            totals = rows_of(
                runs.incremental_control_totals(
                    "test.sales", version, base_version, base_totals_df
                ).drop("table_name")
            )
        return *totals, metrics["read_rows"]

    assert get_totals_and_rows_read(base_version) == ((NUM_ROWS, 1e300, None), 0)
    assert get_totals_and_rows_read(table.append(create_df(spark, schema, []))) == (
        (NUM_ROWS, 1e300, None),
        0,
    )
    assert get_totals_and_rows_read(
        table.append(create_df(spark, schema, [(None, None)] * 2))
    ) == ((NUM_ROWS + 2, 1e300, None), 2)
    correction_df = create_df(spark, schema, [(0, 1.0)])
    with merging(table, correction_df, ["id"]) as merge:
        assert get_totals_and_rows_read(merge.upsert(correction_df))[0] == (
            NUM_ROWS + 2,
            NUM_ROWS,
            None,
        )
    assert get_totals_and_rows_read(table.overwrite(correction_df)) == (
        (1, 1.0, None),
        1,
    )
