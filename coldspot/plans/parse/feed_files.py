"""Jobs that parse, validate and profile the raw JSON feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, year

from coldspot.operators.joins import lookup_join
from coldspot.runtime import checkpoint
from coldspot.sources.feeds import (
    explode_valid_readings,
    count_field_types,
    parse_feeds,
)
from coldspot.sources.raw_files import feed_files
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import QUARANTINE, SERIES_CATALOG


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid feed files into typed rows with their file path, element number and region.

    Blank elements are skipped. An invalid element excludes its whole file but never fails the job.
    """
    warehouse = Warehouse(spark, data_dir)
    series_regions = warehouse.read(SERIES_CATALOG).select("series_id", "region_key")
    files = feed_files(warehouse)
    enriched = lookup_join(
        parse_feeds(files),
        series_regions,
        ["series_id"],
        "left",
        salt_by="path",
        counted_in=files,
    )
    readings = explode_valid_readings(
        enriched, "path", "source", "series_id", "region_key"
    )
    return readings.select(
        "path", "element_no", "source", "series_id", "date", "value", "region_key"
    )


def quarantine_feed_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine feed files that cannot be loaded, recording each file's most severe error and its position.

    In descending severity, the errors are ``bad_json``, ``missing_field``, ``bad_date``, ``bad_number`` and
    ``repeated_date``. Rejections are appended to ``quarantined_files``; the raw files are not moved.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    rejected = checkpoint(
        parse_feeds(feed_files(warehouse)).filter("reason is not null").drop("readings")
    )
    warehouse.append(QUARANTINE, rejected)
    first_element = col("position").alias("first_element")
    return rejected.select(
        "path", "source", "series_id", "reason", first_element, "bad_elements"
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fields and JSON types per feed and year, to detect renamed fields and type changes.

    Covers the top-level fields of every well-formed file, including files that a load would reject for invalid values.
    """
    files = feed_files(Warehouse(spark, data_dir)).select(
        "path",
        "source",
        "series_id",
        year("modification_time").alias("landed_year"),
        "content",
    )
    by_field = count_field_types(files).groupBy(
        "source", "landed_year", "field_name", "json_type"
    )
    return by_field.agg(
        F.sum("elements").alias("elements"),
        count("*").alias("files"),
        count_distinct("series_id").alias("series"),
    )
