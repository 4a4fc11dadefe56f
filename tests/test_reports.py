"""Test each report on small inputs with hand-computed results. All orders, tweets and accounts are synthetic."""

import math
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    bronze_sales,
    bronze_tweets,
    create_df,
    order_line,
    rows_of,
    tweet,
)
from tillvoice.layers import gold, silver
from tillvoice.learning.sales_models import fit_discount_margin_model
from tillvoice.queries import tables
from tillvoice.reports import (
    citations,
    comparisons,
    complaints,
    conversations,
    dashboard,
    keywords,
    quality,
    sales,
)
from tillvoice.schemas import (
    GOLD_SCHEMAS,
    KEYWORD_RULES_SCHEMA,
    SALES,
    TWEET_EXPORT_SCHEMA,
    TWEET_REVIEWS_SCHEMA,
)
from tillvoice.sources.catalog import register_gold

DAY = date(2024, 3, 5)
DEFECT = "Product Defect"
SHIPPING = "Shipping Issue"
INQUIRY = "General Inquiry"
LATE_DESK = "my desk came late"
PLAIN = "just a question"


def day(offset):
    return str(DAY + timedelta(offset))


def noon_timestamp(offset):
    return f"{day(offset)} 12:00:00"


@pytest.fixture
def lines(spark):
    """Return a silver sales factory. By default, lines share one order on ``DAY``, each with a unique product and sales of 10."""

    def create_sales_df(*rows):
        bronze_df = bronze_sales(
            spark,
            *(
                order_line(**{"product_id": f"P{n}"} | row)
                for n, row in enumerate(rows)
            ),
        )
        return spark.createDataFrame(silver.clean_sales(bronze_df).toArrow())

    return create_sales_df


@pytest.fixture
def posts(spark):
    """Return a silver tweets factory. By default, a tweet is from author 7, has no date and reports a broken chair."""

    def create_tweets_df(*rows):
        bronze_df = bronze_tweets(
            spark, *(tweet(**{"tweet_id": str(n)} | row) for n, row in enumerate(rows))
        )
        return spark.createDataFrame(silver.clean_tweets(bronze_df).toArrow())

    return create_tweets_df


def test_kpis_weight_categories_equally_and_exclude_complaints_without_sales(
    lines, posts
):
    sales_df = lines(
        {"category": "Furniture"}, {"category": "Furniture"}, {"sales": 0.005}
    )
    gold_df = gold.sales_vs_complaints(
        sales_df, posts({}, {"text": "my laptop came broken"})
    )
    assert_rows_equal(dashboard.kpis(gold_df), [(20.005, 1, 25.0)])
    assert rows_of(dashboard.kpis(gold_df.limit(0))) == [(0.0, 0, None)]


def test_complaint_matrix_includes_all_labels_and_excludes_unknown_product(posts):
    matrix_df = dashboard.complaint_matrix(
        gold.product_complaints(posts({}, {}, {"text": LATE_DESK}, {"text": PLAIN}))
    )
    labels = [
        "shipping_issue",
        "product_defect",
        "customer_service",
        "payment_issue",
        "general_inquiry",
    ]
    assert matrix_df.columns[1:] == labels
    assert rows_of(matrix_df) == [("Furniture", 1, 2, 0, 0, 0)]


def test_region_hierarchy_reports_deduplicated_and_charted_sales(spark):
    rows = [("West", "Furniture", 100.0, 3), ("West", "Furniture", 100.0, 1)]
    rows += [("West", None, 300.0, 0), (None, "Toys", 5.0, 0)]
    regional_df = create_df(
        spark,
        "region string, category string, total_sales double, total_complaints long",
        rows,
    )
    expected = [
        ("category", "West", "Furniture", 100.0, 4, 4.0, 200.0, 2.0),
        ("category", "West", None, 300.0, 0, 0.0, 300.0, 0.0),
        ("category", None, "Toys", 5.0, 0, 0.0, 5.0, 0.0),
        ("region", "West", None, 400.0, 4, 1.0, 500.0, 0.8),
        ("region", None, None, 5.0, 0, 0.0, 5.0, 0.0),
    ]
    assert_rows_equal(dashboard.region_hierarchy(regional_df), expected)


def test_cube_distinguishes_null_values_from_rolled_up_columns(lines):
    cube_df = dashboard.filter_cube(
        lines(
            {"region": "West", "customer_id": "C", "profit": 1.0},
            {"customer_id": "C"},
            {},
        )
    )
    assert cube_df.count() == 8 * 2 + 8
    expected = [
        (7, "West", None, None, None, 1, 10.0, 1.0, 1),
        (7, None, None, None, None, 2, 20.0, None, 1),
        (14, None, None, None, 2024, 3, 30.0, 1.0, 1),
    ]
    assert_rows_equal(cube_df.filter("rolled_up IN (7, 14)"), expected)


def test_product_complaints_are_sorted_by_product_then_count_descending(
    spark, lake, posts
):
    laptop_tweets = [{"text": "my laptop came broken"}] * 3
    lake.table("silver.tweets").overwrite(
        posts(*laptop_tweets, {}, {"text": LATE_DESK}, {"text": LATE_DESK})
    )
    actual = [
        row[:3] for row in tables.gold_product_complaints(spark, lake.root).collect()
    ]
    assert actual == [
        ("Furniture", SHIPPING, 2),
        ("Furniture", DEFECT, 1),
        ("Technology", DEFECT, 3),
    ]


def test_category_report_rounds_half_up_and_sorts_by_unrounded_sales(spark, lake):
    totals = {"a": 2.625, None: 2.63}
    rows = [
        {"category": name, "total_sales": amount, "complaint_rate": 0.125}
        for name, amount in totals.items()
    ]
    lake.table("gold.sales_vs_complaints").overwrite(
        create_df(spark, GOLD_SCHEMAS["sales_vs_complaints"], rows)
    )
    register_gold(lake, "rounded", ["sales_vs_complaints"])
    actual = (
        dashboard.category_report(spark, "rounded").drop("total_complaints").collect()
    )
    assert actual == [(None, 2.63, 0.13), ("a", 2.63, 0.13)]


def test_order_totals(lines):
    sales_df = lines(
        {"profit": 5.0, "category": "a", "quantity": 2, "ship_date": day(-1)},
        {},
        {"order_id": None},
    )
    assert rows_of(sales.order_totals(sales_df)) == [
        ("WB-2024-1", 2, 1, 20.0, 5.0, 2, 50.0, DAY, DAY - timedelta(1), -1)
    ]


def test_quarterly_growth_compares_with_same_quarter_of_previous_year(lines):
    order_dates = [
        "2021-03-31",
        "2023-01-01",
        "2024-03-31",
        "2024-03-31",
        "2024-04-01",
        None,
    ]
    growth_df = sales.quarterly_growth(
        lines(*({"order_date": order_date} for order_date in order_dates))
    )
    expected = [
        (2021, 1, 10.0, None),
        (2023, 1, 10.0, None),
        (2024, 1, 20.0, 2.0),
        (2024, 2, 30.0, None),
    ]
    assert_rows_equal(
        growth_df,
        expected,
        "order_year",
        "order_quarter",
        "year_to_date_sales",
        "growth_factor",
    )


def test_discount_bands_include_upper_bounds(lines):
    cases = [
        (math.nan, None),
        (0.0, 2.0),
        (-0.1, None),
        (0.2, 0.0),
        (0.4, -1.0),
        (0.41, 1.0),
    ]
    bands_df = sales.discount_profitability(
        lines(*({"discount": discount, "profit": profit} for discount, profit in cases))
    )
    expected = [("unknown", None, 0.0), ("none", 20.0, 0.5), ("low", 0.0, 0.0)]
    expected += [("medium", -10.0, 0.0), ("high", 10.0, 1.0)]
    assert_rows_equal(
        bands_df, expected, "discount_band", "avg_profit_margin", "profitable_share"
    )


def test_losses_are_rounded_before_ranking(lines):
    sales_df = lines(
        *({"profit": loss} for loss in (-0.125, -0.134, -0.004, -0.1)),
        {"profit": -1.0, "region": "W"},
    )
    expected = [
        (None, "P0", 1, -0.13),
        (None, "P1", 2, -0.13),
        (None, "P3", 3, -0.1),
        ("W", "P4", 1, -1.0),
    ]
    assert_rows_equal(
        sales.top_loss_products(sales_df),
        expected,
        "region",
        "product_id",
        "loss_rank",
        "total_profit",
    )


def test_customers_with_equal_rounded_sales_share_rank(lines):
    sales_df = lines(
        {"customer_id": "a", "sales": 2.625},
        {"customer_id": "b", "sales": 2.634, "order_date": None},
        {"customer_id": "c", "sales": 1.0, "order_id": None},
        {"order_date": day(3)},
    )
    expected = [("a", 1, 2.63, 3, 1), ("b", 1, 2.63, None, 1), ("c", 0, 1.0, 3, 3)]
    columns = (
        "customer_id",
        "distinct_orders",
        "total_sales",
        "days_since_order",
        "sales_rank",
    )
    assert_rows_equal(sales.customer_value(sales_df), expected, *columns)


def test_cohort_retention_and_ship_mode_performance(lines):
    orders = [("a", 0, 1), ("b", 26, 7), ("a", 27, 8), (None, 0, -1)]
    sales_df = lines(
        *(
            {
                "customer_id": customer,
                "order_date": day(offset),
                "ship_date": day(offset + ship_days),
            }
            for customer, offset, ship_days in orders
        )
    )
    expected_retention = [(0, 2, 1.0), (1, 1, 0.5)]
    assert_rows_equal(
        sales.cohort_retention(sales_df),
        expected_retention,
        "quarters_since",
        "active_customers",
        "retention",
    )
    assert_rows_equal(
        sales.ship_mode_performance(sales_df), [(None, None, 3, 7, 8, 1 / 3)]
    )


def test_product_pairs_require_three_orders_and_lift_uses_all_orders(lines):
    baskets = ["abc", "abc", "ab", "a", "d"]
    sales_df = lines(
        *(
            {"order_id": str(n), "product_id": item}
            for n, basket in enumerate(baskets)
            for item in basket
        )
    )
    assert_rows_equal(sales.product_pairs(sales_df), [("a", "b", 3, 4, 3, 1.25)])


def test_margin_regression_coefficients_and_break_even_discount(lines):
    points = [
        ("falls", 0.0, 2.0),
        ("falls", 0.5, -3.0),
        ("rises", 0.0, 1.0),
        ("rises", 0.5, 2.0),
    ]
    points += [(None, 0.1, 1.0), (None, 0.1, 2.0)]
    sales_df = lines(
        *(
            {"sub_category": name, "discount": discount, "profit": profit}
            for name, discount, profit in points
        ),
        {},
    )
    expected = [
        ("falls", 2, 20.0, -100.0, 0.2),
        ("rises", 2, 10.0, 20.0, None),
        (None, 2, None, None, None),
    ]
    assert_rows_equal(fit_discount_margin_model(sales_df), expected)


def test_monthly_and_weekly_comparisons_use_utc_dates(lines, posts):
    sales_df = lines(
        {"category": "Furniture", "ship_date": day(7)},
        {"category": "Furniture", "ship_date": day(8)},
        {},
    )
    tweets_df = posts(
        {"created_at": noon_timestamp(5), "text": LATE_DESK},
        {"created_at": "Sun Mar 31 23:30:00 -0100 2024"},
        {},
    )
    expected_monthly = [
        ("Furniture", date(2024, 3, 1), 2, 1, 20.0, 1, 1, 50.0),
        ("Furniture", date(2024, 4, 1), 0, 0, 0.0, 1, 1, 0.0),
        (None, date(2024, 3, 1), 1, 1, 10.0, 0, 0, 0.0),
    ]
    assert_rows_equal(
        comparisons.compare_by_month(sales_df, tweets_df), expected_monthly
    )
    expected_weekly = [
        (date(2024, 3, 4), 2, 1, 7.5, 1, 1, 1.0),
        (date(2024, 4, 1), 0, 0, None, 1, 0, 0.0),
    ]
    assert_rows_equal(
        comparisons.compare_shipping_by_week(sales_df, tweets_df), expected_weekly
    )


def test_keyword_rules_assign_each_tweet_to_one_group(spark, lines, posts):
    rules = [
        ("region", 2, "East", "Dover"),
        ("region", 1, "South", "Tampa"),
        ("sub_category", 1, "Chairs", "CHAIR"),
    ]
    rules_df = create_df(
        spark, KEYWORD_RULES_SCHEMA, [(n, *rule) for n, rule in enumerate(rules)]
    )
    sales_df = lines(
        {"region": "West", "category": "Furniture", "sub_category": "Chairs"},
        {"order_id": None},
    )
    dated_tweet = {"created_at": noon_timestamp(0)}
    tweets_df = posts(
        dated_tweet | {"text": "dover or tampa, a chair"},
        dated_tweet | {"author_id": None},
        {},
    )
    quarter = date(2024, 1, 1)
    expected_regions = [
        ("South", "Furniture", quarter, 1, 1, 1, 0, 0.0),
        ("West", "Furniture", quarter, 1, 0, 0, 1, 100.0),
    ]
    assert_rows_equal(
        comparisons.compare_by_region_and_quarter(sales_df, tweets_df, rules_df),
        expected_regions,
    )
    expected_sub_categories = [
        ("Chairs", 10.0, 1, 1, 3, 2, 2, 300.0),
        (None, 10.0, 1, 0, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(
        comparisons.compare_by_sub_category(sales_df, tweets_df, rules_df),
        expected_sub_categories,
    )


def test_citations_of_known_and_unknown_orders(lines, posts):
    sales_df = lines(
        {"region": "East"},
        {"order_date": day(2)},
        {"order_id": "WB-2024-2", "product_id": "P0"},
    )
    tweets_df = posts(
        {
            "text": "broken chair wb-2024-1 WB-2024-1 XWB-2024-2 WB-2024-9",
            "created_at": noon_timestamp(-1),
        }
    )
    expected_mentions = [("WB-2024-1", 2, 20.0, -1), ("WB-2024-9", 0, None, None)]
    columns = ("order_id", "order_lines", "order_sales", "days_after_order")
    assert_rows_equal(
        citations.order_mentions(sales_df, tweets_df), expected_mentions, *columns
    )
    assert_rows_equal(
        citations.product_complaint_rates(sales_df, tweets_df),
        [("P0", 2, 1, 1, 1, 50.0), ("P1", 1, 1, 1, 1, 100.0)],
    )
    assert_rows_equal(
        citations.region_rule_accuracy(sales_df, tweets_df),
        [("Furniture", "West", "East", 1, 1.0)],
    )


def test_counts_orders_within_ninety_days_of_complaint(lines, posts):
    offsets = [0, -90, -89, 1, 90, 91]
    orders = [
        {"order_id": f"WB-2024-{n}", "customer_id": "C", "order_date": day(offset)}
        for n, offset in enumerate(offsets)
    ]
    tweets_df = posts(
        *(
            {"text": "WB-2024-0 WB-2024-1", "created_at": time}
            for time in (noon_timestamp(0), noon_timestamp(91), None)
        )
    )
    result_df = citations.orders_around_complaints(
        lines(*orders, orders[0] | {"order_date": None}), tweets_df
    )
    expected = [("0", 2, 20.0, 2, 20.0, 1, True), ("1", 2, 20.0, 0, 0.0, None, False)]
    assert_rows_equal(result_df, expected, "tweet_id", *result_df.columns[5:])


def test_spike_requires_five_tweets_and_full_baseline_window(posts):
    daily_df = complaints.flag_spike_days(
        posts(
            *(
                {"created_at": noon_timestamp(offset)}
                for offset in [0, *[27] * 5, *[28] * 5, *[29] * 4]
            )
        )
    )
    expected = [(1, 0, False), (5, 1, False), (5, 6, True), (4, 10, False)]
    assert_rows_equal(daily_df, expected, "complaints", "previous_28_days", "is_spike")


def test_repeat_complainers_uses_half_open_week_and_breaks_ties_by_first_label(posts):
    defect_tweet = {"created_at": noon_timestamp(0)}
    shipping_tweet = {"text": LATE_DESK}
    start = at(days=4, hours=12)
    tweets_df = posts(
        defect_tweet,
        defect_tweet,
        shipping_tweet | {"created_at": noon_timestamp(7)},
        shipping_tweet,
        *[{"author_id": None}] * 3,
    )
    assert rows_of(complaints.repeat_complainers(tweets_df)) == [
        ("7", 4, DEFECT, start, start + timedelta(7), 2)
    ]


def test_drilldown_breaks_ties_by_lexicographic_tweet_id(posts):
    tweets_df = posts(
        *(
            {"tweet_id": tweet_id, "created_at": noon_timestamp(0)}
            for tweet_id in ("9", None, "10")
        ),
        {"tweet_id": "1"},
    )
    expected = [(1, "10", 4), (2, "9", 4), (3, None, 4)]
    assert_rows_equal(
        complaints.drilldown(tweets_df, newest=3),
        expected,
        "recency_rank",
        "tweet_id",
        "group_tweets",
    )


@pytest.fixture
def export(spark):
    rows = [
        (9, "7", True, "2024-03-05 23:00:00", "my chair came broken", None, 404),
        (2, "Early", False, "2024-03-05 22:59:59", "a laptop?", None, 9),
        (4, "Slow", False, "2024-03-06 00:00:00", "sorry", None, 9),
        (3, "Care", False, "2024-03-06 00:00:00", "sorry", None, 9),
        (5, "7", True, None, "thank you", None, 2),
        (6, "8", True, "2024-03-06 08:00:00", "hm", None, 6),
    ]
    return create_df(spark, TWEET_EXPORT_SCHEMA, [*rows, rows[0]])


def test_threads_inherited_products_and_conversation_summaries(export):
    expected_threads = [
        (9, 9, 0, 5),
        (2, 9, 1, 5),
        (3, 9, 1, 5),
        (4, 9, 1, 5),
        (5, 9, 2, 5),
        (6, None, None, None),
    ]
    assert_rows_equal(conversations.threads(export), expected_threads)
    expected_products = [
        (9, "Furniture", "Furniture", 9, 0),
        (5, "Unknown", "Furniture", 9, 2),
    ]
    assert_rows_equal(
        conversations.inherited_products(export),
        [*expected_products, (6, "Unknown", "Unknown", None, None)],
    )
    assert rows_of(conversations.summarize_conversations(export)) == [
        (9, 2, 3, DEFECT, "Negative", "Positive", 3601)
    ]


def test_first_response_ignores_replies_predating_tweet_and_breaks_ties_by_id(export):
    responses_df = conversations.first_responses(export)
    unanswered = [(tweet_id, INQUIRY, 0, None, None, None) for tweet_id in (5, 6)]
    assert_rows_equal(
        responses_df.drop("asked_time"), [(9, DEFECT, 3, 3, "Care", 3600), *unanswered]
    )
    assert rows_of(conversations.account_scorecard(responses_df)) == [
        ("Care", DEFECT, 1, 1.0, 3600.0, 3600, 3600)
    ]
    next_day = DAY + timedelta(1)
    expected_backlog = [
        (DEFECT, DAY, 1, 0, 1),
        (DEFECT, next_day, 0, 1, 0),
        (INQUIRY, next_day, 1, 0, 1),
    ]
    assert_rows_equal(conversations.daily_backlog(responses_df), expected_backlog)


def test_substring_only_and_overridden_keyword_matches(posts):
    tweets_df = posts(
        {"text": "a TABLET on a plate"}, {"text": "the table and the desk"}
    )
    expected_labels = [
        ("0", INQUIRY, "Technology", "Neutral", True),
        ("1", INQUIRY, "Furniture", "Neutral", False),
    ]
    assert rows_of(keywords.whole_word_labels(tweets_df)) == expected_labels
    stats_df = keywords.keyword_hit_stats(tweets_df).drop("rule_set", "rule_label")
    expected_hits = [
        ("late", 1, 0, 0, 1),
        ("table", 2, 1, 0, 1),
        ("tablet", 1, 1, 1, 0),
        ("desk", 1, 1, 0, 0),
    ]
    assert_rows_equal(stats_df.filter("hit_tweets > 0"), expected_hits)


def test_suggested_term_requires_two_thirds_unlabelled_tweets(posts):
    tweets_df = posts(
        *(
            {"text": text}
            for text in (
                "@shop Wobbly wobbly arm",
                "wobbly, odd leg",
                "wobbly arm, broken",
            )
        )
    )
    terms_df = (
        keywords.unlabelled_terms(tweets_df, top=2)
        .filter("rule_set = 'complaint'")
        .drop("rule_set")
    )
    assert_rows_equal(terms_df, [("wobbly", 1, 2, 3, 2 / 3), ("leg", 2, 1, 1, 1.0)])


def test_confusion_matrix_uses_latest_review_even_if_label_is_null(spark, posts):
    reviews = [
        ("0", DEFECT),
        ("1", DEFECT),
        ("1", SHIPPING),
        ("2", DEFECT),
        ("2", None),
        ("unknown", DEFECT),
    ]
    rows = [
        {"review_id": n, "tweet_id": tweet_id, "judged_complaint": label}
        for n, (tweet_id, label) in enumerate(reviews)
    ]
    matrix_df = keywords.rule_confusion_matrix(
        posts({}, {}, {}), create_df(spark, TWEET_REVIEWS_SCHEMA, rows)
    )
    assert_rows_equal(
        matrix_df,
        [
            ("complaint", DEFECT, DEFECT, 1, 1.0, 0.5),
            ("complaint", SHIPPING, DEFECT, 1, 1.0, 0.5),
        ],
    )


def test_date_audit_statuses_and_spelling_variants(spark, lines):
    raw_dates = [
        " ",
        "1/2/2024",
        " 2/2/2024",
        "29/2/2024",
        "2/13/2024",
        "29/2/2023",
        "2024-01-01",
        None,
    ]
    audit_df = quality.date_audit(
        create_df(
            spark, SALES.csv_schema, [{"order_date": value} for value in raw_dates]
        )
    )
    status_counts = {
        "missing": 2,
        "ambiguous": 1,
        "day_first": 2,
        "month_first_only": 1,
        "unreadable": 2,
    }
    order_date_rows = [
        ("order_date", status, count, count / 8)
        for status, count in status_counts.items()
    ]
    assert_rows_equal(audit_df, [("ship_date", "missing", 8, 1.0), *order_date_rows])
    sales_df = lines(
        *({"region": name} for name in ("West", "West", "west ", "East", None))
    )
    assert rows_of(quality.spelling_variants(sales_df)) == [
        ("region", "west ", 1, 10.0, "West")
    ]


def test_reconciliation_and_column_profile_cover_all_bronze_rows(spark):
    bronze_sales_df = bronze_sales(
        spark,
        *(order_line(sales=amount) for amount in (None, math.nan, 0.0, -0.0, 1.0, 2.0)),
    )
    texts = [None, "nan", " " * 10, PLAIN, LATE_DESK, LATE_DESK]
    bronze_tweets_df = bronze_tweets(
        spark, *(tweet(tweet_id=text, text=text) for text in texts)
    )
    outcomes_df = quality.layer_reconciliation(
        bronze_sales_df,
        silver.clean_sales(bronze_sales_df),
        bronze_tweets_df,
        silver.clean_tweets(bronze_tweets_df),
    )
    expected = {
        "sales": {"no_amount": 2, "not_positive": 2, "duplicate": 1, "kept": 1},
        "tweets": {
            "no_text": 1,
            "too_short": 2,
            "duplicate": 1,
            "kept_unknown_product": 1,
            "kept": 1,
        },
    }
    assert_rows_equal(
        outcomes_df,
        [
            (feed, *outcome)
            for feed, counts in expected.items()
            for outcome in counts.items()
        ],
    )
    profile_df = quality.column_profile(bronze_sales_df, bronze_tweets_df).filter(
        "column_name IN ('sales', 'text')"
    )
    assert rows_of(profile_df) == [
        ("sales", "sales", 6, 1, 1, 0, 4),
        ("tweets", "text", 6, 1, 1, 1, 4),
    ]


@pytest.mark.parametrize("kept", [1e9, 1e15, 0.01, 0.001])
def test_duplicate_conflicts_preserves_precision_of_small_dropped_amount(spark, kept):
    duplicates = [
        order_line(order_id=None, row_id=1, sales=0.01),
        order_line(order_id=None, row_id=2, sales=kept),
    ]
    bronze_df = bronze_sales(spark, *duplicates, order_line())
    actual = rows_of(
        quality.duplicate_conflicts(bronze_df, silver.clean_sales(bronze_df))
    )
    assert actual == [(None, "P1", 2, 2, kept != 0.01, kept, 0.01, at(), at())]


def test_ingestion_lag_is_exact_and_may_be_negative(spark):
    timestamps = [
        "2024-02-29T23:59:59",
        "2024-02-29T23:59:59.5",
        "2024-03-01T00:00:00.000001",
        "2024-03-01 00:00:00",
    ]
    bronze_df = bronze_sales(
        spark, *(order_line(ingestion_timestamp=timestamp) for timestamp in timestamps)
    )
    lag_df = quality.ingestion_lag(
        bronze_df, bronze_tweets(spark, tweet(kafka_timestamp=at(microseconds=-1)))
    )
    assert rows_of(lag_df) == [
        ("sales", date(2024, 3, 1), 4, 3, 1, 500_000, 1_000_000, 1_000_000),
        ("tweets", date(2024, 2, 1), 1, 0, 0, None, None, None),
    ]
