"""Heating demand, and the response of storage and prices to high demand."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    dayofyear,
    desc,
    explode,
    least,
    lit,
    max_by,
    median,
    min_by,
    pmod,
    rank,
    sequence,
    struct,
    when,
)

from coldspot.functions.dates import heating_year, in_winter
from coldspot.functions.decimals import divide_half_even
from coldspot.operators.timeseries import with_weekly_runs
from coldspot.operators.weighting import weighted_sum
from coldspot.sources.star import Star
from coldspot.tables import DEGREE_DAYS, GAS_PRICE, GAS_STORAGE, STATE_WEIGHTS, Fact

# Week offsets from a year's coldest week: the price baseline, and the last week compared with it.
BASE_WEEK = -3
LAST_TRACED_WEEK = 4


def market_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted mean degree days per benchmark market and date.

    A region's weight is the total population of its states. Only regions with a value on that date are included,
    so a missing region does not make the market look warmer.
    """
    star = Star.load(spark, data_dir)
    states = star.warehouse.read(STATE_WEIGHTS)
    weights = states.groupBy("region_key").agg(F.sum("population").alias("weight"))
    demand = star.readings(DEGREE_DAYS).join(
        weights.join(star.benchmarks(), "region_key"), "region_key"
    )
    return demand.groupBy("benchmark_key", "date").agg(
        count("*").alias("regions"),
        F.sum("weight").alias("population"),
        divide_half_even(weighted_sum("degree_days", "weight"), F.sum("weight")).alias(
            "weighted_mean"
        ),
    )


def degree_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading with the region's normal for that week of the year, to remove seasonality.

    The normal is the mean of all years, including the reading's own, and a positive ``anomaly`` is colder than
    usual. Weeks are counted from 1 January, and week 52 includes the remaining days of the year.
    """
    readings = Star.load(spark, data_dir).readings(DEGREE_DAYS, "degree_day_region")
    season_week = least(ceil(dayofyear("date") / 7), lit(52)).cast("int")
    week_window = Window.partitionBy("degree_day_region", "season_week")
    with_normals = readings.withColumn("season_week", season_week).withColumns(
        {
            "samples": count("*").over(week_window).cast("int"),
            "normal": avg("degree_days").over(week_window),
        }
    )
    return with_normals.withColumn("anomaly", col("degree_days") - col("normal"))


def heating_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each region's winters: heating demand and its rank, net storage draw, and benchmark prices.

    A winter runs from November to March and is labelled by its starting year. ``cold_rank`` 1 is the region's
    coldest; ``weeks`` identifies winters that rank low because their data is incomplete.
    """
    star = Star.load(spark, data_dir)

    def group_by_winter(fact: Fact, key: str) -> GroupedData:
        winter_rows = star.readings(fact, key).filter(in_winter("date"))
        return winter_rows.groupBy(key, heating_year("date").alias("winter"))

    demand = group_by_winter(DEGREE_DAYS, "region_key").agg(
        count("*").cast("int").alias("weeks"),
        F.sum("degree_days").alias("degree_day_total"),
    )
    opening_level = min_by("gas_total", "date")
    closing_level = max_by("gas_total", "date")
    storage = group_by_winter(GAS_STORAGE, "region_key").agg(
        opening_level.alias("opening_storage"),
        closing_level.alias("closing_storage"),
        (opening_level - closing_level).alias("net_draw"),
    )
    prices = group_by_winter(GAS_PRICE, "benchmark_key").agg(
        (F.sum("gas_price").cast("double") / count("*")).alias("mean_price"),
        F.max("gas_price").alias("peak_price"),
    )
    cold_rank = rank().over(
        Window.partitionBy("region_key").orderBy(desc("degree_day_total"))
    )
    winters = demand.join(storage, ["region_key", "winter"], "left").withColumn(
        "cold_rank", cold_rank
    )
    with_prices = star.join_by_benchmark(winters, prices, "winter", how="left")
    return with_prices.select(
        *demand.columns, "cold_rank", *storage.columns[2:], *prices.columns[2:]
    )


def cold_snaps(
    spark: SparkSession, data_dir: str, *, percentile: int = 90
) -> DataFrame:
    """Find runs of two or more consecutive weeks at or above each region's ``percentile`` of degree days.

    Each run includes its storage draw and peak benchmark price.
    """
    star = Star.load(spark, data_dir)
    region_window = Window.partitionBy("region_key")
    region_weeks = star.region_weeks().filter(col("degree_days").isNotNull())
    meets_percentile = (
        count("*").over(region_window.orderBy("degree_days")) * 100
        >= count("*").over(region_window) * percentile
    )
    threshold = F.min(when(col("reaches"), col("degree_days"))).over(region_window)
    with_threshold = region_weeks.withColumn("reaches", meets_percentile).withColumn(
        "threshold", threshold
    )
    cold_weeks = with_weekly_runs(
        with_threshold.filter("reaches and degree_days > 0"), "region_key", "week_end"
    )
    by_run = star.with_prices(cold_weeks, "high_price", how="left").groupBy(
        "region_key", "run"
    )
    runs = by_run.agg(
        F.min("week_end").alias("first_week"),
        F.max("week_end").alias("last_week"),
        count("*").cast("int").alias("weeks"),
        F.min("threshold").alias("threshold"),
        F.sum("degree_days").alias("degree_day_total"),
        (min_by("previous_total", "week_end") - max_by("gas_total", "week_end")).alias(
            "storage_draw"
        ),
        F.max("high_price").alias("peak_price"),
    )
    return runs.filter("weeks >= 2").drop("run")


def cold_week_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative benchmark prices around each region's coldest week per heating year, averaged across years.

    The baseline is the price three weeks earlier, before forecasts of the cold weather could affect it.
    """
    star = Star.load(spark, data_dir)
    heating_weeks = star.fridays(DEGREE_DAYS).filter("degree_days > 0")
    coldest_week = F.min(struct(-col("degree_days"), "week_end"))["week_end"]
    events = heating_weeks.groupBy("region_key", heating_year("week_end")).agg(
        coldest_week.alias("event")
    )
    offsets = explode(sequence(lit(BASE_WEEK), lit(LAST_TRACED_WEEK)))
    event_offsets = events.select("region_key", "event", offsets.alias("offset_weeks"))
    event_weeks = event_offsets.withColumn(
        "week_end", date_add("event", col("offset_weeks") * 7)
    )
    is_base_week = col("offset_weeks") == BASE_WEEK
    base_price = F.max(when(is_base_week, col("price"))).over(
        Window.partitionBy("region_key", "event")
    )
    event_prices = (
        star.with_prices(event_weeks, "price")
        .withColumn("base", base_price)
        .filter(~is_base_week & (col("base") > 0))
    )
    return event_prices.groupBy("region_key", "offset_weeks").agg(
        count("*").alias("events"), avg(col("price") / col("base")).alias("mean_ratio")
    )


def demand_band_response(
    spark: SparkSession, data_dir: str, *, band_width: int = 50
) -> DataFrame:
    """Compute each region's median draw and mean price per degree-day band, without assuming a linear response.

    ``band`` is the lower bound of the band. The draw uses the median because it is robust to data entry errors.
    """
    band = (col("degree_days") - pmod("degree_days", lit(band_width))).alias("band")
    by_band = Star.load(spark, data_dir).samples("price").groupBy("region_key", band)
    return by_band.agg(
        count("*").alias("weeks"),
        count_if(col("draw") > 0).alias("withdrawal_weeks"),
        median("draw").alias("median_draw"),
        avg("price").alias("mean_price"),
    )
