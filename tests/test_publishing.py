"""Test publishing exported rows to topics and loading topics into bronze. All data is synthetic."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START_TIME,
    assert_rows_equal,
    failing,
    create_df,
    message,
    rows_of,
    create_topic_df,
)
from tillvoice.plans import load, publish
from tillvoice.reports.quality import reject_repairs
from tillvoice.schemas import ENVELOPE_SCHEMA, SALES, TWEET_EXPORT_SCHEMA, TWEETS
from tillvoice.sources.lake import TableVersion
from tillvoice.sources.topics import (
    FolderTopic,
    KafkaTopic,
    get_max_offsets,
    from_kafka_records,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def export(spark, *rows):
    return create_df(
        spark,
        SALES.csv_schema,
        [{"row_id": "1", "quantity": "1"} | row for row in rows],
    )


def test_valid_rows_are_published_as_keyless_compressed_messages_with_all_fields(
    spark, lake, topic, tmp_path
):
    valid_row = {"order_date": "8/3/2016", "sales": "NaN", "city": "Köln"}
    invalid_row = {"quantity": "two", "profit": "$1"}
    counts = publish.publish(export(spark, valid_row, invalid_row), SALES, topic, lake)
    assert counts == publish.FeedCounts(
        read=2, malformed=0, rejected=1, skipped=0, sent=1
    )

    [(topic_name, key, value)] = rows_of(topic.read(), "topic", "msg_key", "msg_value")
    payload = json.loads(value)
    sent_at = datetime.fromisoformat(payload.pop("ingestion_timestamp")).replace(
        tzinfo=UTC
    )
    non_null_fields = {
        "row_id": 1,
        "quantity": 1,
        "order_date": "2016-03-08T00:00:00",
        "city": "Köln",
    }
    assert (topic_name, key, payload) == (
        SALES.topic,
        None,
        dict.fromkeys(SALES.csv_columns) | non_null_fields,
    )
    assert abs((datetime.now(UTC) - sent_at).total_seconds()) < 600
    largest_file = max(
        tmp_path.glob("topic/*/*.parquet"), key=lambda file: file.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
    assert rows_of(lake.read("quarantine.sales"), "profit", "bad_fields") == [
        ("$1", "quantity,profit")
    ]


def test_only_inbound_tweets_are_published(spark, lake, topic):
    rows = [
        {"tweet_id": 2**62, "inbound": inbound, "text": ""}
        for inbound in (True, False, None)
    ]
    counts = publish.publish(
        create_df(spark, TWEET_EXPORT_SCHEMA, rows), TWEETS, topic, lake
    )
    [payload] = [json.loads(value) for (value,) in rows_of(topic.read(), "msg_value")]
    assert (counts.sent, counts.skipped) == (1, 2)
    assert (payload["tweet_id"], payload["text"], len(payload)) == (str(2**62), None, 7)


def test_repairs_normalise_only_unambiguous_numbers(spark):
    export_df = export(
        spark,
        {"order_id": "accepted anyway"},
        {
            "order_id": "a",
            "sales": " $1,204.50",
            "quantity": "3 pcs",
            "discount": "12.5%",
            "profit": "(1,000.25)",
        },
        {
            "order_id": "b",
            "sales": "18,40",
            "quantity": "2.0",
            "discount": "0,2",
            "profit": "-$3",
        },
        {
            "order_id": "c",
            "sales": "1,204",
            "quantity": "2.5",
            "discount": "20%",
            "profit": "5%",
        },
    )
    expected = [
        ("a", 1204.5, 3, 0.125, -1000.25, "", True),
        ("b", 18.4, 2, 0.2, -3.0, "", True),
        ("c", None, None, 0.2, None, "sales,quantity,profit", False),
    ]
    columns = [
        "order_id",
        "sales",
        "quantity",
        "discount",
        "profit",
        "bad_fields",
        "can_resend",
    ]
    assert_rows_equal(reject_repairs(export_df), expected, *columns)


def test_folder_topic_resumes_after_stored_offsets(spark, lake, topic):
    publish.publish(export(spark, {}, {}), SALES, topic, lake)
    offsets = get_max_offsets(topic.read())
    publish.publish(export(spark, {}, {}, {}).repartition(3), SALES, topic, lake)
    assert len(set(rows_of(topic.read(), "msg_partition", "msg_offset"))) == 5
    assert topic.read(offsets).count() == 3


def test_kafka_topic_resumes_after_stored_offsets(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "orders", partition_count=2)
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert json.loads(topic.read_options({1: 41})["startingOffsets"]) == {
        "orders": {"0": -2, "1": 42}
    }


def test_kafka_records_map_to_envelope_schema(spark):
    source_schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp,"
        " timestampType int, headers array<struct<key: string, value: binary>>"
    )
    records_df = create_df(
        spark, source_schema, [(None, b"{}", "orders", 2, 9, START_TIME, 0, None)]
    )
    assert rows_of(from_kafka_records(records_df), *ENVELOPE_SCHEMA.names) == [
        (9, 2, "orders", None, b"{}", START_TIME, 0)
    ]


def test_failed_load_aborts_run_and_leaves_tables_readable(spark, lake):
    initial_df = create_topic_df(spark, message(1, {}))
    updated_df = create_topic_df(spark, message(1, {}), message(2, None))
    assert load.load_topics({"sales": initial_df, "tweets": initial_df}, lake) == {
        "sales": 1,
        "tweets": 1,
    }
    with pytest.raises(Exception, match="made to fail"):
        load.load_topics({"sales": updated_df, "tweets": failing(updated_df)}, lake)
    assert (lake.read("bronze.sales").count(), lake.read("bronze.tweets").count()) == (
        2,
        1,
    )
    assert lake.read("bronze.sales").select("bronze_load_date").distinct().count() == 1


def test_retry_after_failure_between_write_and_offset_commit_is_idempotent(
    spark, lake, monkeypatch
):
    initial_messages = [message(5, {})]
    all_messages_df = create_topic_df(
        spark, *initial_messages, message(9, {}), message(1, {}, partition=3)
    )
    assert load.load_new_messages(
        create_topic_df(spark, *initial_messages), SALES, lake
    ) == {0: 5}

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableVersion, "commit", lambda version: 1 / 0)
        load.load_new_messages(all_messages_df, SALES, lake)
    assert load.get_committed_offsets(lake, SALES) == {0: 5}

    assert (
        load.load_new_messages(all_messages_df, SALES, lake)
        == load.load_new_messages(all_messages_df, SALES, lake)
        == {0: 9, 3: 1}
    )
    assert rows_of(lake.read("bronze.sales"), "msg_partition", "msg_offset") == [
        (0, 5),
        (0, 9),
        (3, 1),
    ]


def test_incremental_load_after_full_load_raises(spark, lake):
    messages_df = create_topic_df(spark, message(1, {}))
    load.load_topic(messages_df, SALES, lake)
    with pytest.raises(ValueError, match="without offsets"):
        load.load_new_messages(messages_df, SALES, lake)
