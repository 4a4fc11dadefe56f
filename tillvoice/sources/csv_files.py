"""Read CSV files using a feed's declared columns and encoding.

Files come either from a path or from an archive table that stores each file's bytes. Both produce the same
record schema: file_id, file_name, arrived_at, the fields as untrimmed strings (empty becomes null), and
``malformed``, which holds the raw record if it has invalid quoting or the wrong field count, and is otherwise null.

Files read from a path map columns by exact header name and ignore unknown columns. A file missing a declared
column is rejected and yields one malformed record listing the missing columns. Archived files map columns by position.
"""

import csv
import io
import logging
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillvoice.operators.frames import (
    with_pushdown_barrier,
    create_empty_df,
    union_by_name,
)
from tillvoice.schemas import FILE_ARCHIVE_SCHEMA, STRING, Feed, build_schema
from tillvoice.session import run_concurrently
from tillvoice.sources.folders import Folder, glob_escaped

log = logging.getLogger(__name__)

CORRUPT_RECORD_COLUMN = "malformed"
FILE_COLUMNS = ("file_id", "file_name", "arrived_at")
MISSING_COLUMNS_PREFIX = "file refused, its header lacks: "

Header = tuple[str, ...]

_READER_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # Otherwise Spark infers the separator from a file's first line ending and alters line breaks inside fields.
    "lineSep": "\n",
    # With column pruning enabled, Spark would not detect a wrong field count.
    "columnPruning": False,
}
# Spark's CSV reader preallocates memory for maxColumns fields and fails the job if a record exceeds that limit.
_MAX_CELLS = 1 << 24
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# A record ends at the first unquoted line ending. A quote opens only at the start of a field, so a stray quote
# cannot corrupt other records. Possessive quantifiers keep matching linear and avoid stack overflows.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\ufeff)?+(?:\r?\n)*+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
# Splitting stops at the first quoted field that does not end with its closing quote.
_VALID_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def read_csv(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool = True
) -> DataFrame:
    """Read records from a CSV file or folder, using each file's modification time as ``arrived_at``.

    Fields may contain line breaks, so each file is streamed through a single task. For large files known to have
    no multiline fields, ``multi_line=False`` lets Spark split them across tasks.
    """
    dfs = [to_csv_records(create_empty_df(spark, feed.csv_schema), feed)]
    for header, files in group_files_by_header(spark, path, feed).items():
        patterns = list(map(glob_escaped, files))
        files_df = spark.read.format("binaryFile").load(patterns)
        if missing_columns := ", ".join(
            name for name in feed.csv_header if name not in header
        ):
            log.warning("refused for lack of %s: %s", missing_columns, ", ".join(files))
            dfs.append(
                to_csv_records(
                    files_df.select(
                        *_file_metadata_columns(),
                        F.lit(MISSING_COLUMNS_PREFIX + missing_columns).alias(
                            CORRUPT_RECORD_COLUMN
                        ),
                    ),
                    feed,
                )
            )
        else:
            reader = spark.read.options(
                multiLine=multi_line, maxColumns=_estimate_max_cells(files_df)
            )
            dfs.append(_read_files_with_header(reader, patterns, header, feed))
    return union_by_name(dfs)


def group_files_by_header(
    spark: SparkSession, path: str, feed: Feed
) -> dict[Header, list[str]]:
    """Group the non-blank files at a path by header, reading only the start of each file."""
    files = sorted(
        map(unquote, spark.read.format("binaryFile").load(path).inputFiles())
    )
    files_by_header = defaultdict(list)
    for file, header in zip(
        files,
        run_concurrently(spark, lambda file: _read_header(spark, file, feed), files),
    ):
        if header:
            files_by_header[header].append(file)
    return files_by_header


def _read_header(
    spark: SparkSession, file: str, feed: Feed, num_bytes: int = 1 << 12
) -> Header:
    folder, _, name = file.rpartition("/")
    head_bytes = Folder(spark, folder).read_start(name, num_bytes)
    lines = io.StringIO(
        head_bytes.decode(feed.csv_encoding, "replace").removeprefix("\ufeff"),
        newline="",
    )
    try:
        header = next(filter(None, csv.reader(lines)), ())
    except csv.Error:
        return ("",)
    return (
        tuple(header)
        if len(head_bytes) < num_bytes or lines.read(1)
        else _read_header(spark, file, feed, num_bytes * 16)
    )


def _estimate_max_cells(files_df: DataFrame) -> int:
    """Return an upper bound on fields per record. For an uncompressed file, its size in bytes gives the bound."""
    upper_bound = F.when(F.col("path").endswith(".csv"), F.col("length") + 1).otherwise(
        _MAX_CELLS
    )
    return min(files_df.agg(F.max(upper_bound)).first()[0], _MAX_CELLS)


def _read_files_with_header(
    reader: DataFrameReader, files: Sequence[str], header: Header, feed: Feed
) -> DataFrame:
    raw_names = [f"cell_{index}" for index in range(len(header))]
    reader = reader.schema(
        build_schema(**dict.fromkeys([*raw_names, CORRUPT_RECORD_COLUMN], STRING))
    )
    raw_df = reader.options(encoding=feed.csv_encoding, **_READER_OPTIONS).csv(
        list(files)
    )
    is_blank_line = F.col(raw_names[0]).eqNullSafe("\r") & F.instr(
        CORRUPT_RECORD_COLUMN, ","
    ).eqNullSafe(0)
    values = [
        *map(F.col, raw_names[:-1]),
        F.nullif(F.regexp_replace(raw_names[-1], r"\r\z", ""), F.lit("")),
    ]
    feed_columns = [
        values[header.index(header_name)].alias(name)
        for header_name, name in zip(feed.csv_header, feed.csv_columns)
    ]
    return raw_df.filter(~is_blank_line).select(
        *_file_metadata_columns(), *feed_columns, CORRUPT_RECORD_COLUMN
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    ]


def read_csv_stream(
    spark: SparkSession, path: str, feed: Feed, max_files: int | None = None
) -> DataFrame:
    """Stream records from existing and new files in a folder, with up to ``max_files`` files per micro-batch.

    Each file is loaded fully into memory by the task that parses it. Use ``read_csv`` to publish multi-gigabyte exports.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    binary_df = (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).load(path)
    decoded_df = with_pushdown_barrier(
        binary_df.select(*_file_metadata_columns(), "content"),
        "content",
        _decode_content("content", feed),
    )
    header = F.transform(
        _split_cells(F.regexp_extract("content", _RECORD_PATTERN, 1)), _unquote_cell
    )
    expected_header = F.lit(list(feed.csv_header))
    layout = F.struct(
        F.size("header").alias("width"),
        F.transform(
            expected_header,
            lambda header_name: F.array_position("header", header_name).cast("int") - 1,
        ).alias("places"),
        F.array_join(F.array_except(expected_header, "header"), ", ").alias("missing"),
    )
    layout_df = with_pushdown_barrier(
        with_pushdown_barrier(decoded_df, "header", header), "layout", layout
    )
    is_rejected = F.col("layout.missing") != ""
    records_df = _split_into_records(layout_df, F.col("content"), "layout").filter(
        (F.col("place") == 0) == is_rejected
    )
    column_indices = [
        F.when(~is_rejected, F.col("layout.places")[index])
        for index in range(len(feed.csv_columns))
    ]
    rejection_reason = F.when(
        is_rejected, F.concat(F.lit(MISSING_COLUMNS_PREFIX), "layout.missing")
    )
    return _parse_records(
        records_df,
        feed,
        column_indices,
        rejection_reason.when(_is_malformed(F.col("layout.width")), F.col("record")),
    )


def unpack_archive(archive_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's files from a batch or streaming DataFrame with ``schemas.FILE_ARCHIVE_SCHEMA``.

    Each file is parsed by the task that reads it. Materialise the result before using it more than once.
    """
    records_df = _split_into_records(
        archive_df.filter(F.col("feed") == feed.name),
        _decode_content("file_bytes", feed),
    ).filter(F.col("place") > 0)
    num_columns = len(feed.csv_columns)
    return _parse_records(
        records_df,
        feed,
        range(num_columns),
        F.when(_is_malformed(num_columns), F.col("record")),
    )


def _decode_content(column_name: str, feed: Feed) -> Column:
    if feed.csv_encoding == "UTF-8":
        return F.make_valid_utf8(F.col(column_name).cast("string"))
    return F.decode(column_name, feed.csv_encoding)


def _split_into_records(
    files_df: DataFrame, content: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode each file into raw ``record`` strings, with the record index in ``place``. The header has index 0."""
    exploded_records = F.posexplode(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)
    ).alias("place", "record")
    return files_df.select(
        *FILE_COLUMNS, *passthrough_columns, exploded_records
    ).filter(F.col("record") != "")


def _parse_records(
    records_df: DataFrame,
    feed: Feed,
    column_indices: Sequence[Column | int],
    corrupt_record: Column,
) -> DataFrame:
    split_df = with_pushdown_barrier(records_df, "cells", _split_cells(F.col("record")))
    feed_columns = [
        _unquote_cell(F.get("cells", index)).alias(name)
        for index, name in zip(column_indices, feed.csv_columns)
    ]
    return split_df.select(
        *FILE_COLUMNS, *feed_columns, corrupt_record.alias(CORRUPT_RECORD_COLUMN)
    )


def _split_cells(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Records without quotes use a plain split on commas."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_VALID_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _is_malformed(num_columns: Column | int) -> Column:
    return (F.size("cells") != num_columns) | (
        F.array_join("cells", ",") != F.col("record")
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def to_csv_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a DataFrame to the record schema. Export table rows become well-formed records with null file metadata."""
    column_types = {name: FILE_ARCHIVE_SCHEMA[name].dataType for name in FILE_COLUMNS}
    column_types |= dict.fromkeys([*feed.csv_columns, CORRUPT_RECORD_COLUMN], STRING)
    missing_columns = {
        name: F.lit(None).cast(column_types[name])
        for name in column_types.keys() - df.columns
    }
    return df.withColumns(missing_columns).select(*column_types)


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Filter out malformed records and drop the corrupt record column."""
    return records_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
        CORRUPT_RECORD_COLUMN
    )
