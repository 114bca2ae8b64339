"""Whitespace trimming and strict number and date parsing. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    rtrim,
    trim,
    try_to_date,
    when,
)

from coldspot.tables import MEASURE

WHITESPACE = " \t\r\n\x0b\x0c"

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A\s*+{_DIGITS}\s*+\z"
_SCIENTIFIC_NUMBER = rf"\A\s*+{_DIGITS}[eE][+-]?0*\d{{1,5}}\s*+\z"
# A zero mantissa with any exponent, or a huge negative exponent. The decimal cast rejects both.
_SCIENTIFIC_ZERO = (
    rf"\A\s*+(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_DIGITS}[eE]-0*+\d{{6,}})\s*+\z"
)

_FEED_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_REPORT_DATE = r"\A[A-Za-z]{3} \d\d?, (?!0000)\d{4}\z"


def strip(text: Column | str) -> Column:
    """Trim all ASCII whitespace; by default Spark's ``trim`` only removes spaces."""
    return trim(text, lit(WHITESPACE))


def strip_left(text: Column) -> Column:
    return ltrim(text, lit(WHITESPACE))


def strip_right(text: Column) -> Column:
    return rtrim(text, lit(WHITESPACE))


def size_in_bytes(text: Column | str) -> Column:
    return octet_length(text).cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse plain or scientific notation as a ``MEASURE`` decimal, rounded half away from zero to six places."""
    number = text.try_cast(MEASURE)
    return (
        when(text.rlike(_PLAIN_NUMBER), number)
        .when(text.rlike(_SCIENTIFIC_ZERO), lit(0).cast(MEASURE))
        .when(text.rlike(_SCIENTIFIC_NUMBER), number)
    )


def parse_feed_date(text: Column) -> Column:
    """Parse a valid date formatted as ``2026-03-06`` or ``2026-3-6``, with no surrounding characters."""
    return when(text.rlike(_FEED_DATE), text.try_cast("date"))


def parse_report_date(text: Column) -> Column:
    """Parse a valid date formatted as ``JAN 3, 1998``, ignoring case and padding."""
    normalized = regexp_replace(strip(text), " +", " ")
    return when(normalized.rlike(_REPORT_DATE), try_to_date(normalized, "MMM d, yyyy"))
