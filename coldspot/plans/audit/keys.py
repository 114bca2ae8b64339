"""Primary and foreign key checks on incoming records and the stored star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from coldspot.operators.constraints import (
    calendar_violation,
    star_violations,
    with_series_region,
)
from coldspot.settings import RUN_DATE
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.observations import ROW_INDEX_COLUMN
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DIM_REGION, OBSERVATIONS, SERIES_CATALOG


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate periods within one publication of a series, which would violate a primary key.

    Duplicates with different values are marked ``conflicting``: dropping exact duplicates would not resolve them.
    """
    primary_key = ("series_id", "published_at", "period")
    value_counts = (
        Warehouse(spark, data_dir)
        .read(OBSERVATIONS)
        .groupBy(*primary_key, "value")
        .count()
    )
    key_counts = value_counts.groupBy(*primary_key).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_values")
    )
    violation = (
        when(col("period").isNull(), "null_key")
        .when(col("distinct_values") > 1, "conflicting")
        .when(col("row_count") > 1, "repeated")
    )
    checked = key_counts.select(
        *primary_key, violation.alias("violation"), "row_count", "distinct_values"
    )
    return checked.filter(col("violation").isNotNull())


def foreign_key_violations(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find records whose region or date is missing from the dimensions, one row per record and violated constraint.

    ``reason`` gives the cause: ``unlisted_series``, ``no_region`` or ``unknown_region`` for the region,
    ``before_calendar`` or ``after_calendar`` for the date.
    """
    warehouse = Warehouse(spark, data_dir)
    catalog = warehouse.read(SERIES_CATALOG)
    regions = warehouse.read(DIM_REGION)
    records = with_series_region(
        warehouse.read(OBSERVATIONS), catalog, regions, salt_by=ROW_INDEX_COLUMN
    )
    detail_columns = ["series_id", "period", "region_key"]
    fk_checks = {
        "fk_region": col("region_fault"),
        "fk_date": calendar_violation("period", resolve_calendar(warehouse, run_date)),
    }
    checked = records.withColumns(fk_checks).select(
        "obs_id", *detail_columns, *fk_checks
    )
    invalid_records = checked.dropna(how="all", subset=list(fk_checks)).distinct()
    by_constraint = invalid_records.unpivot(
        ["obs_id", *detail_columns], list(fk_checks), "constraint_name", "reason"
    )
    return by_constraint.filter("reason is not null").select(
        "obs_id", "constraint_name", "reason", *detail_columns
    )


def warehouse_key_audit(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the stored rows that violate each primary and foreign key constraint of the star schema.

    A warehouse without a stored calendar is checked against the calendar for the run date.
    """
    return star_violations(Star.load(spark, data_dir).tables(run_date))
