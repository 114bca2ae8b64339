"""Build the date dimension and assign surrogate keys to new rows of the region dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    trunc,
    year,
)

from coldspot.functions.dates import week_number, week_start
from coldspot.functions.text import strip
from coldspot.operators.numbering import with_row_number
from coldspot.settings import Calendar
from coldspot.tables import DIM_REGION


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per calendar day, with its week, month, quarter and year."""
    n_days = (calendar.end - calendar.start).days + 1
    day = date_add(lit(calendar.start), col("id").cast("int"))
    return spark.range(0, n_days, numPartitions=1).select(
        day.alias("date"),
        week_number(day).alias("week_number"),
        month(day).alias("month_number"),
        quarter(day).alias("quarter_number"),
        year(day).alias("year"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        week_start(day).alias("start_of_week"),
        *(
            trunc(day, grain).alias(f"start_of_{grain}")
            for grain in ("month", "quarter", "year")
        ),
    )


def build_new_region_rows(catalog: DataFrame, regions: DataFrame) -> DataFrame:
    """Build dimension rows for new region names used by series that have no ``region_key``.

    Surrogate keys continue from the current maximum.
    """
    region_name = strip("region_name").alias("region_name")
    candidates = (
        catalog.filter(col("region_key").isNull())
        .select(region_name, "region_code")
        .filter("region_name <> ''")
    )
    deduplicated = candidates.groupBy("region_name").agg(
        F.min("region_code").alias("region_code")
    )
    new_regions = deduplicated.join(
        regions.select(region_name).distinct(), "region_name", "left_anti"
    )
    max_key = regions.agg(F.max("region_key")).first()[0] or 0
    numbered = with_row_number(new_regions, [], ["region_name"], "place")
    with_keys = numbered.withColumns(
        {"region_key": col("place") + max_key, "benchmark_key": lit(None)}
    )
    return DIM_REGION.conform(with_keys)
