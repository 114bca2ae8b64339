"""Align the three fact tables on a common week and conformed dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    datediff,
    inline,
    lit,
    next_day,
    struct,
    trunc,
    when,
)

from coldspot.functions.dates import week_number
from coldspot.operators.constraints import calendar_violation
from coldspot.operators.dimensions import build_date_dimension
from coldspot.operators.timeseries import forward_fill_spans, explode_weeks
from coldspot.settings import RUN_DATE
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, FACTS, GAS_PRICE, GAS_STORAGE

GRAINS = ("month", "quarter", "year")

# Maximum age of a weekly reading matched to a price: long enough to cover one missing week.
MAX_READING_AGE_DAYS = 13


def weekly_panel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``weekly_panel``, the base analysis table of degree days, storage and price per region and Friday.

    Only weeks with all three are included; the price is the region's mean benchmark price from Saturday to Friday.
    ``draw`` is the decrease in storage since the previous Friday, or null if that week is missing.
    """
    star = Star(Warehouse(spark, data_dir, output_dir))
    weeks = star.priced_weeks("mean_price", "days").filter(col("gas_total").isNotNull())
    panel = weeks.join(star.regions(), "region_key").select(
        "region_key",
        "week_end",
        week_number("week_end").alias("week_number"),
        "region_name",
        "degree_days",
        "gas_total",
        "draw",
        "mean_price",
        col("days").alias("price_days"),
    )
    return star.warehouse.publish("weekly_panel", panel)


def daily_price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join daily benchmark prices to each region's latest storage level and degree days.

    Readings and prices are joined on Friday-to-Thursday buckets, the usual validity period of a reading. Regional
    data is therefore shuffled at about one row per week and only expands to daily grain in the join.
    """
    star = Star.load(spark, data_dir)

    def to_week_bucket(date_col: str) -> Column:
        return next_day(date_col, "Friday")

    def null_if_stale(reading_col: str) -> Column:
        return when(
            datediff("date", f"{reading_col}.date") <= MAX_READING_AGE_DAYS,
            col(reading_col),
        )

    readings = {
        fact.measure: star.readings(fact) for fact in (GAS_STORAGE, DEGREE_DAYS)
    }
    spans = forward_fill_spans(readings, "region_key", MAX_READING_AGE_DAYS)
    bucketed_spans = spans.withColumn(
        "bucket", explode_weeks(to_week_bucket("first_day"), to_week_bucket("last_day"))
    )
    prices = star.readings(GAS_PRICE, "benchmark_key").withColumn(
        "bucket", to_week_bucket("date")
    )
    joined = star.join_by_benchmark(bucketed_spans, prices, "bucket").filter(
        "date between first_day and last_day"
    )
    return joined.select(
        "region_key",
        "date",
        "gas_price",
        null_if_stale("gas_total")["date"].alias("storage_date"),
        null_if_stale("gas_total")["value"].alias("gas_total"),
        null_if_stale("degree_days")["date"].alias("degree_day_date"),
        null_if_stale("degree_days")["value"].alias("degree_days"),
    )


def star_calendar_rollup(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate all three fact tables by region and by month, quarter and year.

    ``grain`` and ``period_start`` identify the period. Null measures and rows missing a matching date or region
    are excluded. A weekly reading is assigned entirely to the period containing its date.
    """
    return roll_up_calendar(Star.load(spark, data_dir), run_date)


def roll_up_calendar(star: Star, run_date: date) -> DataFrame:
    """Aggregate the facts once to monthly grain, then roll up each region's months to quarters and years."""
    date_range = resolve_calendar(star.warehouse, run_date)
    valid_facts = star.facts(*FACTS).filter(
        col("value").isNotNull() & calendar_violation("date", date_range).isNull()
    )
    monthly = valid_facts.groupBy("source", "region_key", trunc("date", "month")).agg(
        F.min("date").alias("date"),
        count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    periods = (
        struct(lit(name).alias("grain"), col(f"start_of_{name}").alias("period_start"))
        for name in GRAINS
    )
    # The date dimension has one row per day regardless of fact table size, so it is safe to broadcast.
    dim_date = broadcast(build_date_dimension(star.warehouse.spark, date_range))
    by_region = (
        monthly.repartition("region_key")
        .join(star.regions(), "region_key")
        .join(dim_date, "date")
    )
    with_periods = by_region.select("*", inline(array(*periods)))
    return with_periods.groupBy(
        "source", "region_key", "grain", "period_start", "region_name"
    ).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        (F.sum("total").cast("double") / F.sum("readings")).alias("mean"),
    )
