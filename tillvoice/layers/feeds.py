"""Validate, cast and encode exported rows as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.dates import format_producer_timestamp, slashed_date
from tillvoice.functions.json_messages import encode_fields
from tillvoice.functions.numbers import is_missing_amount, parse_number
from tillvoice.schemas import DOUBLE, ORDER_FIELDS, STRING, TWEET_FIELDS, Feed
from tillvoice.sources.topics import HEADERS_TYPE

NUMERIC_FIELDS = {
    name: data_type for name, data_type in ORDER_FIELDS.items() if data_type != STRING
}
DATE_FIELDS = ("order_date", "ship_date")

# Regex replacements that normalize unambiguous spreadsheet number formats.
_UNSIGNED_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_DECIMAL_COMMA_REPLACEMENTS = {r"(-?[0-9]+),([0-9][0-9]?)": "$1.$2"}
_CURRENCY_REPLACEMENTS = {
    rf"(-?)\${_UNSIGNED_NUMBER_PATTERN}": "$1$2",
    rf"\(\$?{_UNSIGNED_NUMBER_PATTERN}\)": "-$1",
    **_DECIMAL_COMMA_REPLACEMENTS,
}
_REPLACEMENTS_BY_FIELD = {
    "sales": _CURRENCY_REPLACEMENTS,
    "quantity": {r"([0-9]+)(?:\.0+| pcs)": "$1"},
    "discount": {
        f"{_UNSIGNED_NUMBER_PATTERN}%": "$1e-2",
        **_DECIMAL_COMMA_REPLACEMENTS,
    },
    "profit": _CURRENCY_REPLACEMENTS,
}
_GROUPED_THOUSANDS_PATTERN = r"^[-($]*[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]+\)?\z"


def _is_invalid_field(name: str) -> Column:
    value = F.col(name)
    data_type = NUMERIC_FIELDS[name]
    is_unparseable = parse_number(value, data_type).isNull()
    return (
        is_unparseable & ~is_missing_amount(value)
        if data_type == DOUBLE
        else is_unparseable
    )


def validate_sales(cells: DataFrame) -> DataFrame:
    """Add ``bad_fields``: the comma-separated names of the invalid fields, or '' for a valid row.

    row_id and quantity must be integers in range. Amounts may be missing, but must parse if present.
    Date and text fields never fail validation.
    """
    invalid_fields = [F.when(_is_invalid_field(name), name) for name in NUMERIC_FIELDS]
    return cells.withColumn("bad_fields", F.concat_ws(",", *invalid_fields))


def is_valid_row() -> Column:
    """Return whether a row passed ``validate_sales`` and can be published."""
    return F.col("bad_fields") == ""


def repair_sales(cells: DataFrame) -> DataFrame:
    """Normalize numbers such as '$1,204.50', '(3.20)', '20%', '0,2' and '3 pcs' so that they pass validation.

    Ambiguous values such as '1,204' and non-numeric values such as 'two' remain invalid.
    """

    def normalize_field(name: str) -> Column:
        value = F.trim(name)
        value = F.when(
            value.rlike(_GROUPED_THOUSANDS_PATTERN), F.replace(value, F.lit(","))
        ).otherwise(value)
        for pattern, replacement in _REPLACEMENTS_BY_FIELD[name].items():
            value = F.regexp_replace(value, rf"^{pattern}\z", replacement)
        return value

    return cells.withColumns(
        {name: normalize_field(name) for name in _REPLACEMENTS_BY_FIELD}
    )


def type_sales(cells: DataFrame) -> DataFrame:
    """Parse numeric fields and format day-first dates as ISO timestamps at midnight. Invalid dates become null."""
    numeric_columns = {
        name: parse_number(F.col(name), data_type)
        for name, data_type in NUMERIC_FIELDS.items()
    }
    date_columns = {
        name: F.concat(slashed_date(F.col(name)).cast("string"), F.lit("T00:00:00"))
        for name in DATE_FIELDS
    }
    return cells.withColumns(numeric_columns | date_columns)


def is_from_customer() -> Column:
    """Return whether ``inbound`` is true, either as a boolean or as a case-insensitive CSV string."""
    return F.col("inbound").cast("string").rlike(r"^(?i)true\z")


def type_tweets(tweets: DataFrame) -> DataFrame:
    """Cast every tweet field to string, with IDs in plain decimal form, and replace empty values with null."""
    return tweets.withColumns(
        {name: F.nullif(F.col(name).cast("string"), F.lit("")) for name in TWEET_FIELDS}
    )


def to_messages(records: DataFrame, feed: Feed) -> DataFrame:
    """Encode each typed record as a keyless JSON message, with the send time as its ingestion timestamp.

    Records from a delivered file carry its file_id in a header and use its arrival time as the message timestamp,
    so silver deduplication prefers the later file regardless of processing order.
    """
    file_header = F.array(
        F.struct(F.lit("file_id"), F.col("file_id").cast("string").cast("binary"))
    ).cast(HEADERS_TYPE)
    return records.withColumn(
        "ingestion_timestamp", format_producer_timestamp(F.current_timestamp())
    ).select(
        F.lit(feed.topic).alias("topic"),
        encode_fields(feed.message_schema.names).alias("msg_value"),
        F.coalesce("arrived_at", F.current_timestamp()).alias("msg_timestamp"),
        F.when(F.col("file_id").isNotNull(), file_header).alias("headers"),
    )
