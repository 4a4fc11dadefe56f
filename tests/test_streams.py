"""Tests for streaming jobs with late data, restarts and replayed micro-batches. All test data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows_equal,
    at,
    bronze_sales,
    bronze_tweets,
    message,
    order_line,
    rows_of,
    create_topic_df,
)
from tillvoice.layers import gold, silver
from tillvoice.plans.merges import merge_sales
from tillvoice.schemas import SALES
from tillvoice.sources.csv_files import read_csv_stream
from tillvoice.sources.lake import TableVersion
from tillvoice.sources.topics import FolderTopic
from tillvoice.streaming import lateness, layers, mentions, monitors, sinks, totals

DEFECT_TEXT = "my chair came broken"


def sale(offset, timestamp=None, **overrides):
    defaults = {
        "order_id": "WB-2024-1",
        "product_id": "P1",
        "category": "Furniture",
        "sales": 10.0,
    }
    return message(offset, defaults | overrides, timestamp or at())


def make_tweet_message(offset, timestamp=None, **overrides):
    return message(
        offset,
        {"tweet_id": "1", "author_id": "7", "text": DEFECT_TEXT} | overrides,
        timestamp or at(),
    )


def remove_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch has written to its tables."""
    last_commit = max(
        Path(lake.root).glob("checkpoints/*/*/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.fixture
def play(spark, lake, tmp_path):
    """Restart the job for each batch (one list of messages per topic), then replay the last micro-batch."""

    def run_job(job, *batches):
        topics = [
            FolderTopic(spark, str(tmp_path / f"topic-{index}"))
            for index in range(len(batches[0]))
        ]
        for batch in batches:
            for topic, messages in zip(topics, batch):
                create_topic_df(spark, *messages).write.parquet(
                    topic.path, mode="append"
                )
            job(*(topic.stream() for topic in topics), lake).awaitTermination()
        remove_last_commit(lake)
        job(*(topic.stream() for topic in topics), lake).awaitTermination()

    return run_job


def test_bronze_ingests_each_message_exactly_once(play, lake):
    play(layers.stream_bronze_sales, [[sale(1)]], [[sale(2), message(3, "{cut")]])
    assert rows_of(lake.read("bronze.sales"), "msg_offset", "sales") == [
        (1, 10.0),
        (2, 10.0),
        (3, None),
    ]


def test_stream_compacts_table_periodically(play, lake, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    play(
        layers.stream_bronze_tweets,
        [[make_tweet_message(1)]],
        [[make_tweet_message(2)]],
    )
    current_version = lake.table("bronze.tweets").current()
    assert (
        len(current_version.files()),
        rows_of(current_version.read(), "msg_offset"),
    ) == (1, [(1,), (2,)])


def test_silver_sales_applies_updates_unless_stale_or_zero_amount(play, lake):
    first_batch = [
        sale(1, order_date="2024-03-05"),
        sale(2, product_id="tie", order_date="junk"),
    ]
    second_batch = [
        sale(3, at(days=1), order_date="2024-04-05"),
        sale(4, at(days=-1), sales=1.0),
        sale(5, at(days=2), sales=0.0),
        sale(6, product_id="tie", order_date="2024-05-05"),
    ]
    play(layers.stream_silver_sales, [first_batch], [second_batch])
    expected = [("P1", 4, 10.0), ("tie", None, 10.0)]
    assert_rows_equal(
        lake.read("silver.sales"), expected, "product_id", "order_month", "sales"
    )


def test_stream_upserts_into_batch_built_table(spark, play, lake):
    bronze_df = bronze_sales(
        spark, order_line(), order_line(product_id="P2"), order_line(product_id="P3")
    )
    lake.table("silver.sales").overwrite(silver.clean_sales(bronze_df))
    play(
        layers.stream_silver_sales,
        [[sale(1, at(days=1), sales=7.0), sale(2, at(days=-1), product_id="P2")]],
    )
    expected = [("P1", None, 7.0), ("P2", 3, 10.0), ("P3", 3, 10.0)]
    assert_rows_equal(
        lake.read("silver.sales"), expected, "product_id", "order_month", "sales"
    )


def test_gold_retracts_superseded_records(play, lake):
    tweets_batch = [
        [],
        [make_tweet_message(1), make_tweet_message(2, tweet_id="2", author_id="8")],
    ]
    sales_batch = [[sale(1, customer_id="C1")], []]
    updates_batch = [
        [sale(2, at(days=1), sales=4.0)],
        [make_tweet_message(3, at(days=1), text="never mind, sorted")],
    ]
    play(layers.stream_sales_vs_complaints, tweets_batch, sales_batch, updates_batch)
    columns = [
        "category",
        "total_sales",
        "unique_customers",
        "total_complaints",
        "complaint_customers",
    ]
    assert rows_of(lake.read("gold.sales_vs_complaints"), *columns) == [
        ("Furniture", 4.0, 0, 1, 1)
    ]


@pytest.mark.parametrize("max_changes", [100, 0], ids=["by differences", "afresh"])
def test_running_totals_match_full_recompute_after_each_batch(spark, lake, max_changes):
    def make_line(product_id, category="Furniture", customer_id="C1", **amounts):
        return order_line(
            product_id=product_id, category=category, customer_id=customer_id, **amounts
        )

    batches = [
        [
            make_line("a", sales=0.1, profit=2.0),
            make_line("b", discount=0.2),
            make_line("c", None),
            make_line("d", "Toys", None),
        ],
        [
            make_line("a", sales=9e15),
            make_line("e", None),
            make_line("f", None, "C2", sales=0.3),
        ],
        [
            make_line("a", customer_id="C3", sales=0.2),
            make_line("d"),
            make_line("f", sales=0.3),
        ],
        [make_line("b", sales=1e300), make_line("g", sales=1e20)],
        [make_line("b")],
        [],
    ]
    table = lake.table("silver.sales")
    empty_tweets_df = silver.clean_tweets(bronze_tweets(spark))
    for hour, batch in enumerate(batches):
        timestamped_rows = [row | {"kafka_timestamp": at(hours=hour)} for row in batch]
        merge_sales(table, bronze_sales(spark, *timestamped_rows), {})
        totals_df = totals.sold_by_category(lake, max_changes)
        assert_rows_equal(
            totals_df,
            rows_of(
                gold.sales_vs_complaints(table.read(), empty_tweets_df),
                *totals_df.columns,
            ),
        )


def test_late_message_is_counted_in_all_four_sliding_windows(play, lake):
    play(
        monitors.stream_hourly_complaints,
        [[make_tweet_message(1), make_tweet_message(2, at(days=30))]],
        [[make_tweet_message(3, at(minutes=15))]],
    )
    earlier_windows = [
        (at(minutes=start), 1 if start in (-45, 15) else 2)
        for start in range(-45, 30, 15)
    ]
    later_windows = [(at(days=30, minutes=start), 1) for start in range(-45, 15, 15)]
    assert_rows_equal(
        lake.read(monitors.HOURLY_COMPLAINTS_TABLE),
        earlier_windows + later_windows,
        "window_start",
        "message_count",
    )


def test_running_totals_preserve_precision_for_extreme_amounts(spark, lake):
    table = lake.table("silver.sales")
    merge_sales(table, bronze_sales(spark, order_line(sales=1e300, profit=0.1)), {})
    totals.sold_by_category(lake)
    tiny_amounts_row = order_line(
        sales=1e-13, profit=1.23456e-10, discount=5e-324, kafka_timestamp=at(days=1)
    )
    merge_sales(table, bronze_sales(spark, tiny_amounts_row), {})
    assert rows_of(totals.sold_by_category(lake)) == [
        (None, 1e-13, 1.23456e-10, 1, 5e-324, 0)
    ]


def test_silver_tweets_keep_latest_text_and_break_ties_by_greater_value(play, lake):
    first_batch = [
        make_tweet_message(1),
        make_tweet_message(2, tweet_id=None),
        make_tweet_message(3, tweet_id="3"),
    ]
    second_batch = [
        make_tweet_message(4, at(days=-1), text="an older wording"),
        make_tweet_message(5, tweet_id=None, text="the desk is great"),
    ]
    play(
        layers.stream_silver_tweets,
        [first_batch],
        [
            [
                *second_batch,
                make_tweet_message(6, at(days=1), tweet_id="3", text="too short"),
            ]
        ],
    )
    expected = [("1", "Negative"), (None, "Positive"), ("3", "Negative")]
    assert_rows_equal(lake.read("silver.tweets"), expected, "tweet_id", "sentiment")


def test_late_message_merges_two_sessions(play, lake):
    separate_sessions = [
        make_tweet_message(1),
        make_tweet_message(2, at(minutes=60)),
        make_tweet_message(3, at(minutes=90, seconds=1)),
    ]
    play(
        monitors.stream_complaint_sessions,
        [separate_sessions],
        [[make_tweet_message(4, at(minutes=30), text="any news for me?")]],
    )
    expected = [
        ("7", at(), at(minutes=60), 3, 2),
        ("7", at(minutes=90, seconds=1), at(minutes=90, seconds=1), 1, 1),
    ]
    assert_rows_equal(lake.read(monitors.COMPLAINT_SESSIONS_TABLE), expected)


def test_alerts_are_deduplicated_across_resends_and_batch_replays(play, lake):
    edited_text = f"{DEFECT_TEXT}!"
    play(
        monitors.stream_defect_alerts,
        [[make_tweet_message(1), make_tweet_message(2)]],
        [[make_tweet_message(3, text=edited_text)]],
    )
    play(
        monitors.stream_defect_alerts,
        [
            [
                make_tweet_message(4, at(days=400)),
                make_tweet_message(5, text=edited_text),
            ]
        ],
    )
    assert_rows_equal(
        lake.read(monitors.DEFECT_ALERTS_TABLE),
        [("1", DEFECT_TEXT, "Furniture"), ("1", edited_text, "Furniture")],
    )
    assert not list(
        Path(lake.root).glob("checkpoints/*/*/state")
    ), "the stream must keep no state"


def test_alert_is_recovered_after_failure_before_commit(play, lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableVersion, "commit", lambda version: 1 / 0)
        play(monitors.stream_defect_alerts, [[make_tweet_message(1)]])
    play(monitors.stream_defect_alerts, [[make_tweet_message(2)]])
    assert rows_of(lake.read(monitors.DEFECT_ALERTS_TABLE), "tweet_id") == [("1",)]


def test_mentions_join_to_orders_regardless_of_arrival_order(play, lake):
    def make_mention(offset, timestamp):
        return make_tweet_message(offset, timestamp, text="wb-2024-1 or WB-2024-1")

    first_batch = [
        [sale(1)],
        [make_mention(11, at(days=7)), make_mention(12, at(seconds=-1))],
    ]
    second_batch = [
        [sale(2, at(days=1)), sale(3, sales=0.0)],
        [make_mention(13, at(days=7, seconds=1)), make_mention(14, at())],
    ]
    play(mentions.stream_order_mentions, first_batch, second_batch)
    offset_pairs = rows_of(
        lake.read(mentions.ORDER_MENTIONS_TABLE), "tweet_offset", "order_offset"
    )
    assert offset_pairs == [(11, 1), (11, 2), (13, 2), (14, 1)]


def test_high_watermark_persists_across_offset_blocks_and_restarts(play, lake):
    later_block_offset = 10 << lateness.OFFSET_BLOCK_BITS
    first_batch = [
        message(1, None, at(hours=5)),
        message(2, None, at(hours=4)),
        message(later_block_offset, None, at(hours=1)),
    ]
    second_batch = [
        message(later_block_offset + 1, None, at(hours=3, milliseconds=1)),
        message(1, None, at(), partition=1),
    ]
    play(lateness.stream_late_messages, [first_batch], [second_batch])
    expected = [
        (later_block_offset, at(hours=5), 14400),
        (later_block_offset + 1, at(hours=5), 7199),
    ]
    assert_rows_equal(
        lake.read(lateness.LATE_MESSAGES_TABLE),
        expected,
        "msg_offset",
        "high_mark",
        "late_seconds",
    )

    with pytest.raises(StreamingQueryException, match="went back"):
        play(lateness.stream_late_messages, [[message(3, None)]])


def test_watched_files_are_published_exactly_once(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    input_dir.mkdir()
    valid_line, invalid_line = (
        f"1{',' * 17}9.5,{quantity},," for quantity in ("2", "two")
    )

    def process_available_files():
        layers.stream_files(
            read_csv_stream(spark, str(input_dir), SALES), SALES, topic, lake
        ).awaitTermination()

    for filename in ("first.csv", "same again.csv"):
        (input_dir / filename).write_text(
            "\n".join([",".join(SALES.csv_header), valid_line, invalid_line, "too,few"])
        )
        process_available_files()
    remove_last_commit(lake)
    process_available_files()
    assert topic.read().count() == 2
    assert (
        rows_of(lake.read("quarantine.sales"), "outcome")
        == [("malformed",)] * 2 + [("rejected",)] * 2
    )
