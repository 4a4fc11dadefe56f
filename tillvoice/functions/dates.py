"""Strict date and timestamp parsing, independent of the session time zone. Invalid input returns null.

Spark's casts are more lenient than the feed formats ('2024' casts to a date), so each parser validates
the format with a regex first and relies on Spark only for calendar validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_SLASH_DATE_PATTERN = rf"^ *([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR_PATTERN}) *\z"
_TWEET_TIMESTAMP_PATTERN = (
    "^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    rf"[0-9]{{2}} {_TIME_PATTERN} [+-][0-9]{{4}} {_YEAR_PATTERN}\z"
)


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix that is followed by 'T', a space or the end of the string."""
    return F.when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}(?:[T ]|\z)"),
        F.substring(text, 1, 10).try_cast("date"),
    )


def slashed_date(text: Column, day_first: bool = True) -> Column:
    """Parse a date such as 8/3/2016, with optional zero padding, ignoring surrounding spaces."""
    year_first_text = F.regexp_replace(
        text, _SLASH_DATE_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    return F.when(text.rlike(_SLASH_DATE_PATTERN), year_first_text.try_cast("date"))


def _parse_as_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def created_time(text: Column) -> Column:
    """Parse a tweet's creation timestamp.

    Supports three formats: 'Tue Mar 05 14:07:09 +0530 2024' (the weekday is not checked against the date),
    '2024-03-05T14:07:09Z', and '2024-03-05 14:07:09', which is interpreted as UTC.
    """
    tweet_timestamp = F.try_to_timestamp(
        F.substr(text, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy")
    )
    is_iso = text.rlike(
        rf"^{_ISO_DATE_PATTERN}(?:T{_TIME_PATTERN}Z| {_TIME_PATTERN})\z"
    )
    return F.when(text.rlike(_TWEET_TIMESTAMP_PATTERN), tweet_timestamp).when(
        is_iso, _parse_as_utc(F.substring(text, 1, 19))
    )


def created_day(text: Column) -> Column:
    """Return the UTC date of a tweet's creation timestamp, which may differ from the local date in the string."""
    return to_utc_date(created_time(text))


def parse_producer_timestamp(text: Column) -> Column:
    """Parse a producer's UTC timestamp: yyyy-MM-ddTHH:mm:ss, with up to six fractional digits."""
    return F.when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?\z"),
        _parse_as_utc(text),
    )


def format_producer_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a string that ``parse_producer_timestamp`` accepts."""
    return F.translate(_to_utc_timestamp_ntz(timestamp).cast("string"), " ", "T")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
