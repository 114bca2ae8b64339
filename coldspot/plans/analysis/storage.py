"""Storage level analyses: weekly and yearly comparisons, outlier detection and gap filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from coldspot.functions.dates import is_friday
from coldspot.operators.timeseries import (
    value_at_day_offset,
    interpolate_weeks,
    date_window,
)
from coldspot.sources.star import Star, with_draw
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import GAS_STORAGE

# 52 weeks, so that a year earlier falls on the same weekday.
YEAR_DAYS = 364
BAND_YEARS = 5


def storage_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly withdrawals and injections, and the year-over-year change in storage level.

    ``draw`` is positive when inventory falls. The comparisons require a reading exactly 7 or 364 days earlier,
    and are null if that reading is missing.
    """
    prior_year_level = value_at_day_offset(
        "gas_total", date_window("date", "storage_region"), -YEAR_DAYS
    )
    levels = (
        Warehouse(spark, data_dir)
        .read(GAS_STORAGE)
        .select("storage_region", "date", "gas_total")
    )
    draw = col("draw")
    year_change = col("gas_total") - prior_year_level
    direction = (
        when(draw > 0, "withdrawal").when(draw < 0, "injection").when(draw == 0, "flat")
    )
    return with_draw(levels, "storage_region", "date").select(
        *levels.columns,
        draw,
        year_change.alias("year_change"),
        direction.alias("direction"),
    )


def storage_five_year_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each storage level with the same week of the previous five years, the industry-standard baseline.

    ``years`` counts the available prior readings, and levels with none are omitted. ``standing`` is
    ``below``, ``within`` or ``above`` the range of those readings.
    """
    region_window = date_window("date", "storage_region")
    prior_years = {
        f"year_{n}": value_at_day_offset("gas_total", region_window, -YEAR_DAYS * n)
        for n in range(1, BAND_YEARS + 1)
    }
    levels = Star.load(spark, data_dir).readings(GAS_STORAGE, "storage_region")
    year_count = sum(col(name).isNotNull().cast("int") for name in prior_years)
    total = sum(coalesce(name, lit(0)) for name in prior_years)
    low = least(*prior_years)
    high = greatest(*prior_years)
    level = col("gas_total")
    with_history = levels.withColumns(prior_years).filter(year_count > 0)
    return with_history.select(
        *levels.columns,
        year_count.alias("years"),
        low.alias("band_low"),
        high.alias("band_high"),
        (total.cast("double") / year_count).alias("band_mean"),
        when(level < low, "below")
        .when(level > high, "above")
        .otherwise("within")
        .alias("standing"),
    )


def market_storage_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's Friday inventory with its five-year average, and add that week's benchmark price.

    A ``surplus`` of -0.1 means inventory is 10% below average. Only regions with both values are included, so a
    region that starts reporting late or misses a week does not look like a change in supply.
    """
    star = Star.load(spark, data_dir)
    friday_levels = storage_five_year_band(spark, data_dir).filter(is_friday("date"))
    with_benchmark = friday_levels.join(
        star.benchmarks(), col("storage_region") == col("region_key")
    )
    total = F.sum("gas_total")
    normal_total = F.sum("band_mean")
    markets = with_benchmark.groupBy(
        "benchmark_key", col("date").alias("week_end")
    ).agg(
        count("*").alias("regions"),
        total.cast("decimal(38,6)").alias("gas_total"),
        normal_total.alias("normal_total"),
        (try_divide(total, normal_total) - 1).alias("surplus"),
    )
    return markets.join(
        star.benchmark_weeks("mean_price"), ["benchmark_key", "week_end"], "left"
    )


def storage_outliers(
    spark: SparkSession, data_dir: str, *, days: int = 14, factor: int = 3
) -> DataFrame:
    """Flag readings above ``factor`` times the rolling median, or below that median divided by ``factor``.

    The window extends ``days`` days on either side. Inventory changes slowly, so such a reading is most likely
    a data entry error, and it would distort two weekly draws.
    """
    centred_window = date_window("date", "storage_region").rangeBetween(-days, days)
    levels = Star.load(spark, data_dir).readings(GAS_STORAGE, "storage_region")
    with_neighbours = levels.withColumn(
        "nearby", sort_array(collect_list("gas_total").over(centred_window))
    )
    neighbour_count = size("nearby")
    lower_median = get("nearby", ((neighbour_count - 1) / 2).cast("int"))
    with_median = with_neighbours.withColumns(
        {"local_median": lower_median, "neighbours": neighbour_count}
    ).drop("nearby")
    level = col("gas_total")
    median = col("local_median")
    outlier_kind = when(level > median * factor, "high").when(
        level * factor < median, "low"
    )
    return with_median.withColumn("kind", outlier_kind).filter(
        "neighbours >= 3 and local_median > 0 and kind is not null"
    )


def fill_weekly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous weekly storage series per region for charts and lags, flagging interpolated weeks.

    Missing Fridays are linearly interpolated from the surrounding readings, and ``gap_weeks`` is the length of
    the gap. No values are extrapolated before a region's first reading or after its last.
    """
    readings = (
        Star.load(spark, data_dir)
        .fridays(GAS_STORAGE)
        .toDF("storage_region", "date", "gas_total")
    )
    return interpolate_weeks(readings, "storage_region", "gas_total")
