"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import get_executed_plan
from tillvoice.layers import gold
from tillvoice.layers.bronze import decode
from tillvoice.operators.frames import create_empty_df
from tillvoice.plans.build import LakeBuild, commit_all
from tillvoice.queries import analyses, dashboard, ingestion, inputs, labels
from tillvoice.schemas import SALES
from tillvoice.sources import scratch


@pytest.fixture(scope="module")
def smallest(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def built_lake(spark, smallest):
    lake = inputs.create_lake(spark)
    commit_all(LakeBuild(lake).stage_silver(*inputs.load_landed_feeds(spark, smallest)))
    return lake.root


@pytest.fixture(autouse=True)
def whole_plans(settings, like_a_cluster):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


def test_decoding_and_labelling_use_no_python_udf_or_shuffle(spark, smallest):
    for df in (
        decode(inputs.topics(spark, smallest)["sales"], SALES),
        labels.sentiment_label(spark, smallest),
    ):
        assert not re.search("Python|Exchange", get_executed_plan(df))


def test_label_filter_lowercases_text_once(spark, smallest):
    assert (
        len(
            re.findall(
                r"\blower\(",
                get_executed_plan(
                    gold.product_complaints(inputs.tweets(spark, smallest))
                ),
            )
        )
        == 1
    )


def test_silver_tweets_codegen_stays_below_jit_method_size_limit(
    spark, smallest, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    inputs.tweets(spark, smallest).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_silver_sales_pushes_down_filter_and_deduplicates_before_single_shuffle(
    spark, smallest
):
    _, before_shuffle = get_executed_plan(inputs.sales(spark, smallest)).split(
        "Exchange"
    )
    assert (
        "partial_max" in before_shuffle and "GreaterThan(sales,0.0)" in before_shuffle
    )


def test_gold_prunes_silver_columns_and_uses_broadcast_join(spark, built_lake):
    plan = get_executed_plan(dashboard.dashboard_kpis(spark, built_lake))
    read_schemas = sorted(re.findall("ReadSchema: struct<(.*)>", plan))
    assert read_schemas == ["category:string,sales:double", "product_category:string"]
    assert "BroadcastHashJoin" in plan


def test_date_filter_prunes_month_partitions(spark, built_lake):
    plan = get_executed_plan(dashboard.filtered_sales_report(spark, built_lake))
    assert re.search(r"PartitionFilters: \[[^]]*order_month", plan)


def test_empty_dataframe_is_optimised_out_of_plan(spark, smallest):
    orders_df = inputs.landed_orders(spark, smallest)
    empty_join_df = create_empty_df(spark, orders_df.schema).join(
        orders_df, "row_id", "semi"
    )
    assert not re.search(
        "Join|Union", get_executed_plan(empty_join_df.union(orders_df))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, built_lake):
    assert re.search(
        "WindowGroupLimit .*, 20, Partial",
        get_executed_plan(analyses.complaint_drilldown(spark, built_lake)),
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the plans of the intermediate tables a query materialises, in order."""
    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_store(df, path),
    )
    return plans


def test_gold_from_landed_data_prunes_name_columns_in_main_pass(
    spark, smallest, stored_plans
):
    inputs.load_gold_inputs(spark, smallest)
    assert "Exchange" in stored_plans[0] and not re.search(
        "customer_name|product_name|city", stored_plans[0]
    )


def test_source_files_are_scanned_once(spark, smallest, stored_plans):
    plans = [
        get_executed_plan(ingestion.sales_csv_scan(spark, smallest)),
        *stored_plans,
    ]
    assert "".join(plans).count("file_bytes:binary") == 1


def test_regional_trend_scans_tweets_once(spark, smallest):
    assert (
        get_executed_plan(analyses.regional_complaint_trend(spark, smallest)).count(
            "landed_tweets"
        )
        == 1
    )


def test_product_pairs_uses_joins_that_allow_skew_splitting(spark, built_lake):
    plan = get_executed_plan(analyses.product_pairs(spark, built_lake).drop("lift"))
    assert plan.count("SortMergeJoin") == 2 and "Aggregate" not in plan
