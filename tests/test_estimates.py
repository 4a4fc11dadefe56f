"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tests.support import rows_of
from tillvoice.queries import estimates as queries
from tillvoice.queries import inputs
from tillvoice.reports import estimates


def group_values_by_key(rows):
    """Group the last value of each row, using the preceding values as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_counts_close(actual, groups):
    assert len(actual) == len(groups)
    for *key, row_count, approx_distinct in actual:
        exact_distinct = len(set(groups[tuple(key)]) - {None})
        assert row_count == len(groups[tuple(key)])
        assert abs(approx_distinct - exact_distinct) <= max(2, exact_distinct * 0.05)


def test_product_complaints(spark, data_dir):
    tweets = rows_of(
        inputs.tweets(spark, data_dir),
        "product_category",
        "complaint_category",
        "author_id",
    )
    groups = group_values_by_key(row for row in tweets if row[0] != "Unknown")
    assert_counts_close(
        rows_of(queries.approx_product_complaints(spark, data_dir)), groups
    )


def test_customer_rollup(spark, data_dir):
    order_lines = rows_of(
        inputs.sales(spark, data_dir).dropna(subset="order_date"),
        "region",
        "order_year",
        "customer_id",
    )
    groups = group_values_by_key(
        (*key, customer_id)
        for region, year, customer_id in order_lines
        for key in [
            ("region_year", region, year),
            ("region", region, None),
            ("all", None, None),
        ]
    )
    assert_counts_close(
        rows_of(queries.approx_customer_rollup(spark, data_dir)), groups
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        *(
            "'West' AS region",
            "'Furniture' AS category",
            "current_date() AS order_date",
            "2024 AS order_year",
        ),
        *("id % 3 AS order_month", "string(id % 200000) AS customer_id"),
    )
    sketches_df = estimates.monthly_customer_sketches(sales_df)
    assert sketches_df.agg(F.max(F.length("customers"))).first()[0] < 20_000
    assert [
        count
        for (count,) in rows_of(
            estimates.customer_rollup(sketches_df), "approx_customers"
        )
    ] == [pytest.approx(200_000, rel=0.05)] * 3


def test_margin_quantiles(spark, data_dir):
    sales_df = inputs.sales(spark, data_dir).dropna(subset="profit_margin")
    groups = group_values_by_key(
        rows_of(sales_df, "region", "category", "profit_margin")
    )
    actual = rows_of(queries.approx_margin_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for region, category, pct, group_size, margin in actual:
        margins = sorted(groups[region, category])
        ranks = [rank for rank, value in enumerate(margins, start=1) if value == margin]
        assert group_size == len(margins)
        assert any(
            abs(rank - pct * group_size / 100) <= group_size / 100 + 1 for rank in ranks
        )
    for quantiles in group_values_by_key(
        (region, category, (pct, margin)) for region, category, pct, _, margin in actual
    ).values():
        assert [margin for _, margin in sorted(quantiles)] == sorted(
            margin for _, margin in quantiles
        )


def test_frequent_terms(spark, data_dir):
    negative_df = inputs.tweets(spark, data_dir).filter("sentiment = 'Negative'")
    texts = rows_of(negative_df, "complaint_category", "text")
    category_sizes = Counter(category for category, _ in texts)
    find_terms = regex.compile(r"(?<![@\p{L}])\p{L}{3,}").findall
    exact_counts = Counter(
        (category, term)
        for category, text in texts
        for term in set(find_terms(text.lower()))
    )
    actual = rows_of(queries.approx_frequent_terms(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key
        for key, count in exact_counts.items()
        if count * 50 >= category_sizes[key[0]]
    }
    for category, term, count, size in actual:
        assert size == category_sizes[category]
        assert exact_counts[category, term] >= size / 100
        assert abs(count - exact_counts[category, term]) <= size / 100
