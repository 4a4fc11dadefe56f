"""Test the date, number and text parsing functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillvoice.functions import dates, numbers, text
from tillvoice.schemas import DOUBLE, INT


def assert_parses(spark, parse, cases):
    input_df = create_df(spark, "cell string", [(value,) for value in cases])
    assert_rows_equal(input_df.withColumn("read", parse(F.col("cell"))), cases.items())


def test_leading_date_requires_complete_iso_date(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29T99", "2024-02-29 noon"], date(2024, 2, 29)
    )
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "2024",
            "2024-02-290",
            " 2024-02-29",
            "2024-02-29\n",
            "",
            None,
        ]
    )
    assert_parses(spark, dates.leading_date, valid | invalid)


def test_slashed_dates_are_day_first(spark):
    valid = dict.fromkeys(["8/3/2016", "08/03/2016", " 8/3/2016 "], date(2016, 3, 8))
    invalid = dict.fromkeys(
        ["12/31/2016", "31/4/2016", "8/3/16", "2016-03-08", "", None]
    )
    assert_parses(spark, dates.slashed_date, valid | invalid)


def test_created_time_parses_three_formats_as_utc(spark):
    timestamps = [
        "Sun Mar 05 19:37:09 +0530 2024",
        "2024-03-05T14:07:09Z",
        "2024-03-05 14:07:09",
    ]
    invalid = [
        *(
            "Tue Feb 30 14:07:09 +0000 2024",
            "Tue Mar 5 14:07:09 +0000 2024",
            "Tue Mar 05 14:07:09 +9999 2024",
        ),
        *(
            "Tue Mar 05 14:07:09 +2000 2024",
            "2024-03-05T14:07:09",
            "2024-03-05 24:00:00",
            None,
        ),
    ]
    valid = dict.fromkeys(timestamps, datetime(2024, 3, 5, 14, 7, 9, tzinfo=UTC))
    assert_parses(spark, dates.created_time, valid | dict.fromkeys(invalid))


def test_created_day_returns_utc_date(spark):
    cases = {
        "Tue Mar 05 00:07:09 +0530 2024": date(2024, 3, 4),
        "2024-03-05T00:00:00Z": date(2024, 3, 5),
    }
    assert_parses(spark, dates.created_day, cases)


def test_producer_timestamps_round_trip(spark):
    timestamps = ["2024-03-10T02:30:00.000001", "1969-12-31T23:59:59.999999"]
    assert_parses(
        spark,
        lambda col: dates.format_producer_timestamp(
            dates.parse_producer_timestamp(col)
        ),
        dict(zip(timestamps, timestamps)),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_plain_ascii_values_in_range(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    int_cases = {" +7 ": 7, "-007": -7} | dict.fromkeys(
        ["2.5", "1e2", "٣", "2147483648", "\t7", ""]
    )
    assert_parses(spark, lambda col: numbers.parse_number(col, INT), int_cases)
    double_cases = {"1.25e3": 1250.0, ".5": 0.5, "5.": 5.0} | dict.fromkeys(
        ["1e999", "1d", "0x1p3", "Infinity", "."]
    )
    assert_parses(spark, lambda col: numbers.parse_number(col, DOUBLE), double_cases)


def test_word_count_splits_on_each_space(spark):
    assert_parses(
        spark, text.word_count, {"a  b ": 4, "": 1, "a\nb": 1, "é 😀": 2, None: None}
    )


def test_terms_exclude_handles_and_short_tokens(spark):
    cases = {
        "@ExampleCare My CAFÉ, my café: no 4ever": ["café", "ever"],
        "İstanbul": ["stanbul"],
        "": [],
    }
    assert_parses(spark, text.terms, cases)


def test_cited_orders_ignores_ids_preceded_by_letter_or_digit(spark):
    cases = {
        "wb-2024-12, WB-2024-12 and (AB-2023-007x)": ["WB-2024-12", "AB-2023-007"],
        "XWB-2024-1 1WB-2024-1 WB-24-1 WB-2024-": [],
        "no order": [],
        None: [],
    }
    assert_parses(spark, text.cited_orders, cases)
