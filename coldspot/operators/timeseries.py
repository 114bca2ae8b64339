"""Time series operators.

Each expects at most one row per key and date, as in the fact tables. The date range then bounds the rows per key,
so window partitions stay small regardless of the number of keys.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    first,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from coldspot.functions.dates import weeks_between
from coldspot.functions.stats import clamp
from coldspot.operators.sets import union_by_name


def date_window(date: str, *keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date, with range frames measured in days."""
    return Window.partitionBy(*keys).orderBy(unix_date(date))


def value_at_day_offset(value: Column | str, window: WindowSpec, days: int) -> Column:
    """Return the value exactly ``days`` later (earlier if negative). Unlike ``lag``, a missing date gives null."""
    return first(value).over(window.rangeBetween(days, days))


def explode_weeks(start: Column | str, end: Column | str) -> Column:
    """Generate one row every seven days from ``start`` through ``end``."""
    return explode(sequence(start, end, expr("INTERVAL 7 DAYS")))


def build_weekly_leads(
    df: DataFrame, key: str, date: str, value: str, max_lead: int
) -> DataFrame:
    """Return ``value`` from 0 to ``max_lead`` weeks ahead as ``value_0``, ``value_1`` and so on, per key and week.

    A week missing from the input still gets a row if any of its lead weeks is present.
    """
    window = date_window(date, key)
    span_start = greatest(
        date_add(lag(date).over(window), 7), date_sub(date, 7 * max_lead)
    )
    spans = df.select(key, value, span_start.alias("first"), col(date).alias("last"))
    observed_value = when(col(date) == col("last"), col(value))
    padded = spans.withColumn(date, explode_weeks("first", "last")).withColumn(
        value, observed_value
    )
    leads = (
        value_at_day_offset(value, window, 7 * lead).alias(f"{value}_{lead}")
        for lead in range(max_lead + 1)
    )
    return padded.select(key, date, *leads)


def with_weekly_runs(df: DataFrame, key: str, date: str) -> DataFrame:
    """Add ``run``, an ID for each sequence of consecutive weeks within a key (gaps and islands)."""
    row_number = F.row_number().over(date_window(date, key))
    return df.withColumn("run", unix_date(date) - row_number * 7)


def interpolate_weeks(readings: DataFrame, key: str, value: str) -> DataFrame:
    """Fill missing weeks between each key's first and last reading by linear interpolation.

    Returns the key, ``date``, ``value`` as a double, ``filled`` and the length of the gap in ``gap_weeks``.
    """
    window = date_window("date", key)
    spans = readings.select(
        key,
        col("date").alias("start"),
        col(value).alias("level"),
        coalesce(date_sub(F.lead("date").over(window), 7), "date").alias("end"),
        (F.lead(value).over(window) - col(value)).cast("double").alias("rise"),
    )
    week_offset = weeks_between("start", "date")
    gap_weeks = weeks_between("start", "end")
    delta = when(
        week_offset > 0, col("rise") * week_offset / (gap_weeks + 1)
    ).otherwise(0.0)
    return spans.withColumn("date", explode_weeks("start", "end")).select(
        key,
        "date",
        (col("level").cast("double") + delta).alias(value),
        (week_offset > 0).alias("filled"),
        when(week_offset > 0, gap_weeks).otherwise(0).alias("gap_weeks"),
    )


def forward_fill_spans(
    readings: dict[str, DataFrame], key: str, max_age_days: int
) -> DataFrame:
    """Forward-fill each key's latest reading of every measure into date spans from ``first_day`` to ``last_day``.

    ``readings`` maps each measure column to its DataFrame; in the result, that column is a struct of ``date`` and
    ``value``. A span starts at a reading and ends before the next, at most ``max_age_days`` after its start. Spans
    never overlap, so an as-of join becomes a range join to the one span that contains the date.
    """
    events = union_by_name(
        df.select(
            key, "date", struct("date", col(measure).alias("value")).alias(measure)
        )
        for measure, df in readings.items()
    )
    window = date_window("date", key)
    last_day = least(
        date_sub(F.lead("date").over(window), 1), date_add("date", max_age_days)
    )
    filled_cols = (
        last(measure, ignorenulls=True).over(window).alias(measure)
        for measure in readings
    )
    spans = events.select(
        key, col("date").alias("first_day"), last_day.alias("last_day"), *filled_cols
    )
    return spans.filter("last_day >= first_day")


def with_exponential_mean(
    df: DataFrame, key: str, date: str, value: str, alpha: float
) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average ``alpha * value + (1 - alpha) * previous_average``.

    The recurrence unrolls to a running sum of values divided by powers of the decay. That would overflow for
    long series, so the sum restarts in blocks over which the scale factor reaches 1e200. Each block adds the
    carry-over from the previous block; older contributions are far below double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = int(-200 / math.log10(decay))
    window = Window.partitionBy(key).orderBy(date)
    row_index = col("_place")
    offset = col("_place") % block_size
    weighted_value = when(row_index == 0, 1.0).otherwise(alpha) * col(value)
    block_window = Window.partitionBy(key, floor(row_index / block_size)).orderBy(date)
    block_sum = F.sum(weighted_value / F.pow(decay, offset)).over(block_window) * F.pow(
        decay, offset
    )
    last_block_sum = last(
        when(offset == block_size - 1, col("_in_block")), ignorenulls=True
    )
    carry_over = coalesce(
        last_block_sum.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    indexed = df.withColumns(
        {
            "_place": F.row_number().over(window) - 1,
            "_low": F.min(value).over(window),
            "_high": F.max(value).over(window),
        }
    )
    with_block_sum = indexed.withColumn("_in_block", block_sum)
    with_mean = with_block_sum.withColumn(
        "_mean", col("_in_block") + carry_over * F.pow(decay, offset + 1)
    )
    return with_mean.select(
        *df.columns, clamp(col("_mean"), col("_low"), col("_high")).alias("smoothed")
    )
