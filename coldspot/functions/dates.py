"""Date helpers for Saturday-to-Friday weeks, November-to-March winters and timezone-naive UTC timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    current_timestamp,
    date_sub,
    datediff,
    expr,
    lit,
    month,
    next_day,
    unix_micros,
    weekday,
    year,
)

from coldspot.settings import CALENDAR_START


def week_end(day: Column | str) -> Column:
    """Return the Friday on or after ``day``."""
    return next_day(date_sub(day, 1), "Friday")


def week_start(day: Column | str) -> Column:
    """Return the Saturday on or before ``day``."""
    return date_sub(week_end(day), 6)


def is_friday(day: Column | str) -> Column:
    return weekday(day) == 4


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return (datediff(end, start) / 7).cast("int")


def week_number(day: Column | str) -> Column:
    """Return the sequential week number since ``CALENDAR_START``, computed without ranking the calendar."""
    return weeks_between(lit(CALENDAR_START), week_end(day)) + 1


def heating_year(day: Column | str) -> Column:
    """Return the start year of the July-to-June period containing ``day``, so a winter never spans two years."""
    return year(add_months(day, -6))


def in_winter(day: Column | str) -> Column:
    return ~month(day).between(4, 10)


def as_utc(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC, regardless of the session time zone."""
    microsecond = expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + microsecond * unix_micros(
        timestamp
    )


def utc_now() -> Column:
    return as_utc(current_timestamp())
