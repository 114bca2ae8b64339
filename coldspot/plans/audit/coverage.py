"""Data freshness, coverage and gap audits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    weekday,
    when,
    xxhash64,
)

from coldspot.functions.dates import is_friday, week_number, week_start, weeks_between
from coldspot.operators.dimensions import build_date_dimension
from coldspot.operators.sets import union_by_name
from coldspot.operators.timeseries import date_window
from coldspot.settings import FEED_SOURCES, RUN_DATE
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.observations import (
    OBSERVATION_KEY,
    has_period_and_value,
    published_on,
    with_source,
)
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import (
    DEGREE_DAYS,
    FACTS,
    GAS_PRICE,
    GAS_STORAGE,
    OBSERVATIONS,
    SERIES_CATALOG,
    STATE_WEIGHTS,
)

# A theta sketch of 2**14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
SKETCH_BITS = 14


def source_freshness(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Audit each source and region after a run for freshness, null values, misdated rows and missing data.

    A region is ``expected`` if it appears in the catalog or the state weights. Expected regions have a row even
    without any facts, which exposes feeds that have never delivered data.
    """
    warehouse = Warehouse(spark, data_dir)
    group_key = ["source", "region_key"]
    date_with_value = when(col("value").isNotNull(), col("date"))
    feed_regions = (
        warehouse.read(SERIES_CATALOG)
        .filter(col("source").isin(*FEED_SOURCES))
        .select(*group_key)
        .dropna()
    )
    degree_day_regions = warehouse.read(STATE_WEIGHTS).select(
        lit(DEGREE_DAYS.source).alias("source"), "region_key"
    )
    expected_regions = feed_regions.unionByName(degree_day_regions).withColumn(
        "expected", lit(True)
    )
    by_region = union_by_name(
        [Star(warehouse).facts(*FACTS), expected_regions]
    ).groupBy(*group_key)
    return by_region.agg(
        (count("expected") > 0).alias("expected"),
        count("date").alias("row_count"),
        (count("date") - count("value")).alias("null_values"),
        count_if(~is_friday("date") & (col("source") != GAS_PRICE.source)).alias(
            "off_friday"
        ),
        F.min(date_with_value).alias("first_date"),
        F.max(date_with_value).alias("last_date"),
        datediff(lit(run_date), F.max(date_with_value)).alias("days_behind"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing Fridays within each region's storage and degree-day history.

    Returns one row per gap, with its first and last Friday. Null and non-Friday readings are treated as missing.
    """
    facts = Star.load(spark, data_dir).facts(GAS_STORAGE, DEGREE_DAYS)
    valid_readings = facts.filter(is_friday("date") & col("value").isNotNull())
    with_next_date = valid_readings.withColumn(
        "next_date", lead("date").over(date_window("date", "source", "region_key"))
    )
    return with_next_date.select(
        "source",
        "region_key",
        date_add("date", 7).alias("first_missing"),
        date_sub("next_date", 7).alias("last_missing"),
        (weeks_between("date", "next_date") - 1).alias("weeks"),
    ).filter("weeks > 0")


def calendar_coverage(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the date dimension with daily counts of the regions that have a non-null value in each fact table.

    A drop in a count indicates a provider or load failure across regions.
    """
    star = Star.load(spark, data_dir)
    facts = star.facts(*FACTS).filter(col("value").isNotNull())
    count_exprs = {
        f"{fact.source}_regions": count_if(col("source") == fact.source)
        for fact in FACTS
    }
    daily_counts = facts.groupBy("date").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    calendar = build_date_dimension(spark, resolve_calendar(star.warehouse, run_date))
    return calendar.join(daily_counts, "date", "left").fillna(0, list(count_exprs))


def observed_week_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the weeks that have data, overall and per series, alongside the calendar week number.

    A rank that falls behind the week number indicates missing weeks.
    """
    observation_keys = (
        Warehouse(spark, data_dir)
        .read(OBSERVATIONS)
        .filter(has_period_and_value())
        .select(*OBSERVATION_KEY)
    )
    weekday_bitmask = bit_or(call_function("shiftleft", lit(1), weekday("period")))
    series_weeks = observation_keys.groupBy(
        "series_id", week_start("period").alias("start_of_week")
    ).agg(bit_count(weekday_bitmask).alias("periods"))
    # At most 53 rows per year, so this is small enough to rank in an unpartitioned window and to broadcast.
    all_weeks = observation_keys.select(
        week_start("period").alias("start_of_week")
    ).distinct()
    ranked_weeks = all_weeks.withColumn(
        "overall_rank", row_number().over(Window.orderBy("start_of_week"))
    )
    return series_weeks.join(broadcast(ranked_weeks), "start_of_week").select(
        "series_id",
        "start_of_week",
        week_number("start_of_week").alias("week_number"),
        "overall_rank",
        row_number()
        .over(date_window("start_of_week", "series_id"))
        .alias("series_rank"),
        "periods",
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and approximate distinct series and data point counts per feed and month.

    The difference between rows and points is the data re-read by the lookback. The sketches depend only on the
    set of values, so duplicates and row order do not affect the estimates.
    """
    warehouse = Warehouse(spark, data_dir)
    records = with_source(warehouse, warehouse.read(OBSERVATIONS))
    month = trunc(published_on(), "month").alias("month")
    return records.groupBy("source", month).agg(
        count("*").alias("row_count"),
        _estimate_distinct_count(xxhash64("series_id")).alias("series"),
        _estimate_distinct_count(
            when(col("period").isNotNull(), xxhash64(*OBSERVATION_KEY))
        ).alias("points"),
    )


def _estimate_distinct_count(column: Column) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(column, SKETCH_BITS))
