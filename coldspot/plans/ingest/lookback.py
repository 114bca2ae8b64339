"""Incremental fetches. Each re-reads a lookback window of a few weeks, because providers revise recent values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from coldspot.runtime import checkpoint
from coldspot.settings import PRICE_FEED, RUN_DATE, STORAGE_FEED, Feed
from coldspot.sources.landing import LandingZone
from coldspot.sources.observations import get_latest_values, with_recency_rank
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import OBSERVATIONS, SERIES_CATALOG


def fetch_gas_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Land each price series' 21 most recent prices from the last 21 days as a JSON file, and return them.

    Each period has its latest published value, even if that value is null. A series with no records is written as
    an empty array, and a rerun for the same date overwrites the files.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    records, _ = land_lookback(
        warehouse, LandingZone(warehouse, landing_dir), PRICE_FEED, run_date
    )
    return records


def fetch_gas_storage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Land each storage series' 4 most recent readings from the last 28 days as a JSON file, and return them.

    Files are written as in ``fetch_gas_prices``. If the lookback window contains five Fridays, the oldest is dropped.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    records, _ = land_lookback(
        warehouse, LandingZone(warehouse, landing_dir), STORAGE_FEED, run_date
    )
    return records


def land_lookback(
    warehouse: Warehouse, landing_zone: LandingZone, feed: Feed, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Land one file per series in the feed (an empty array if it has no records), and return the records and files."""
    start_date = feed.lookback_start(run_date)
    file_name = lit(f"{feed.source}_{start_date}_to_{run_date}.txt")
    series = (
        warehouse.read(SERIES_CATALOG)
        .filter(col("source") == feed.source)
        .select("series_id", "units")
    )
    latest = get_latest_values(
        warehouse.read(OBSERVATIONS).filter(col("period").between(start_date, run_date))
    )
    ranked = with_recency_rank(latest.join(series, "series_id", "left_semi"))
    top_records = ranked.filter(col("record_no") <= feed.lookback_records)
    records = checkpoint(
        top_records.select("series_id", "period", "record_no", "value")
    )

    # Serialise values as strings: the loader treats an unquoted zero as missing, but zero is a valid price.
    element = struct(
        "period",
        col("series_id").alias("series"),
        col("value").cast("string").alias("value"),
        "units",
    )
    elements = sort_array(
        collect_list(when(col("period").isNotNull(), element)), asc=False
    )
    by_series = series.join(records, "series_id", "left").groupBy("series_id")
    json_arrays = by_series.agg(
        to_json(elements, {"ignoreNullFields": "false"}).alias("text")
    )
    files = landing_zone.write(
        json_arrays, [lit(feed.source), "series_id", file_name], col("text")
    )
    return records.withColumn("file_name", file_name), files
