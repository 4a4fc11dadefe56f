"""Strict number parsing and safe arithmetic. None of these expressions raise errors in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def is_positive_amount(number: Column) -> Column:
    """Return whether the number is finite and positive, using two comparisons that push down to the Parquet scan."""
    return (number > 0) & (number < math.inf)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain ASCII number, ignoring surrounding spaces; return null if invalid or out of range for the type."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return F.when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
    )


def is_missing_amount(text: Column) -> Column:
    """Return whether an exported amount is missing: null, blank or 'NaN'."""
    return text.isNull() | F.trim(text).isin("", "NaN")


def safe_percentage(numerator_col: str, denominator_col: str) -> Column:
    """Return one column as a percentage of another, or 0 if the denominator is null or not positive."""
    return F.when(
        F.col(denominator_col) > 0, F.col(numerator_col) / F.col(denominator_col) * 100
    ).otherwise(0.0)
