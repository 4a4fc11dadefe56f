"""Tests for reading CSV files from a directory and from an archive table. Malformed files are synthetic."""

import csv
import gzip
import io

import pyarrow.parquet as pq
import pytest

from tests.support import START_TIME, assert_rows_equal, create_df, rows_of
from tillvoice.schemas import FILE_ARCHIVE_SCHEMA, SALES, TWEETS
from tillvoice.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    MISSING_COLUMNS_PREFIX,
    read_csv,
    unpack_archive,
    read_csv_stream,
    filter_well_formed,
)

HEADER = b"tweet_id,author_id,inbound,created_at,text,response_tweet_id,in_response_to_tweet_id"


@pytest.fixture(params=["folder", "archive", "watched folder"])
def read(request, spark, tmp_path):
    def write_files(contents):
        (tmp_path / "files").mkdir()
        for index, content in enumerate(contents):
            (tmp_path / "files" / f"{index}.csv").write_bytes(content)
        return str(tmp_path / "files")

    def read_from_directory(contents, feed):
        return read_csv(spark, write_files(contents), feed)

    def read_from_stream(contents, feed):
        writer = read_csv_stream(
            spark, write_files(contents), feed
        ).writeStream.trigger(availableNow=True)
        writer.start(
            str(tmp_path / "records"), checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
        return spark.read.parquet(str(tmp_path / "records"))

    def read_from_archive(contents, feed):
        files = [
            (index, feed.name, f"{index}.csv", START_TIME, content)
            for index, content in enumerate(contents)
        ]
        return unpack_archive(create_df(spark, FILE_ARCHIVE_SCHEMA, files), feed)

    return {
        "folder": read_from_directory,
        "watched folder": read_from_stream,
        "archive": read_from_archive,
    }[request.param]


@pytest.mark.parametrize("feed", [SALES, TWEETS], ids=lambda feed: feed.name)
def test_parsing_matches_python_csv_module(read, data_root, feed):
    archive = pq.read_table(
        data_root / "sf0.01" / "csv_drops.parquet", filters=[("feed", "=", feed.name)]
    )
    contents = archive["file_bytes"].to_pylist()
    expected, num_columns = [], len(feed.csv_columns)
    for content in contents:
        records = [
            fields
            for fields in csv.reader(
                io.StringIO(content.decode(feed.csv_encoding), newline="")
            )
            if fields
        ]
        expected += [[field or None for field in fields] for fields in records[1:]]

    records = read(contents, feed)
    assert_rows_equal(
        filter_well_formed(records),
        [fields for fields in expected if len(fields) == num_columns],
        *feed.csv_columns,
    )
    assert records.count() == len(expected)


def test_preserves_newlines_quotes_and_whitespace_in_fields(read):
    content = (
        b"\xef\xbb\xbf"
        + HEADER
        + b'\r\n#1,,,,"a\r\nb\n""c"", \\",,\r\n\r\n\n2,,,, nan ,,""\n3,,,,"",,"9"\r\n'
    )
    expected = [
        ("#1", 'a\r\nb\n"c", \\', None, None),
        ("2", " nan ", None, None),
        ("3", None, "9", None),
    ]
    assert_rows_equal(
        read([content], TWEETS),
        expected,
        "tweet_id",
        "text",
        "in_response_to_tweet_id",
        CORRUPT_RECORD_COLUMN,
    )


def test_only_records_with_wrong_field_count_are_marked_corrupt(read):
    content = HEADER + b"\n1,,,,,\n2,,,,,,\n3,,,,,,,\n4" + b"," * 1_100_000
    actual = rows_of(
        read([content, b"", HEADER], TWEETS),
        "tweet_id",
        "file_name",
        CORRUPT_RECORD_COLUMN,
    )
    assert [
        (tweet_id, file_name, corrupt_record is None)
        for tweet_id, file_name, corrupt_record in actual
    ] == [
        ("1", "0.csv", False),
        ("2", "0.csv", True),
        ("3", "0.csv", False),
        ("4", "0.csv", False),
    ]


def test_malformed_quoting_and_encoding_do_not_affect_other_files(read):
    contents = [
        HEADER + b'\n1,,,,"never closed,,\n',
        HEADER + b"\n2,,,,caf\xe9,,\n",
        HEADER + b'\n3,,,,5" disk,,\n',
    ]
    assert rows_of(filter_well_formed(read(contents, TWEETS)), "tweet_id", "text") == [
        ("2", "caf\ufffd"),
        ("3", '5" disk'),
    ]


def test_file_is_split_into_partitions_when_multi_line_is_disabled(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "large.csv").write_bytes(HEADER + b"\r\n" + b'1,,,,"a, b",,\r\n' * 500)
    records_df = read_csv(spark, str(tmp_path), TWEETS, multi_line=False)
    assert records_df.rdd.getNumPartitions() > 5
    assert (
        rows_of(records_df, "text", "in_response_to_tweet_id", CORRUPT_RECORD_COLUMN)
        == [("a, b", None, None)] * 500
    )


def test_last_bmp_code_point_is_read_as_plain_text(read):
    text = f"a{chr(0xFFFF)}b"
    assert rows_of(
        read([HEADER + f'\n1,"x",,,{text},,'.encode()], TWEETS),
        "text",
        CORRUPT_RECORD_COLUMN,
    ) == [(text, None)]


@pytest.mark.parametrize("read", ["folder", "watched folder"], indirect=True)
def test_maps_columns_by_file_header_and_rejects_files_with_missing_columns(read):
    reversed_columns = (
        b",".join(reversed(HEADER.split(b","))) + b"\r\n,,backwards,,,,1\r\n"
    )
    extra_column = (
        b'"' + b"Note, long" * 900 + b'",' + HEADER + b"\nignored,2,,,,widened,,"
    )
    missing_column = HEADER.replace(b"text", b"Text") + b"\n3,,,,lost,,\n4,,,,lost,,"
    assert rows_of(
        read([reversed_columns, extra_column, missing_column], TWEETS),
        "file_name",
        "tweet_id",
        "text",
        CORRUPT_RECORD_COLUMN,
    ) == [
        ("0.csv", "1", "backwards", None),
        ("1.csv", "2", "widened", None),
        ("2.csv", None, None, MISSING_COLUMNS_PREFIX + "text"),
    ]


def test_reads_gzip_file_with_special_characters_in_name(spark, tmp_path):
    (tmp_path / "50% [a] {b}.csv.gz").write_bytes(gzip.compress(HEADER + b"\n1,,,,,,"))
    assert rows_of(read_csv(spark, str(tmp_path), TWEETS), "tweet_id") == [("1",)]
