"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from coldspot.operators.joins import lookup_join
from coldspot.operators.sets import union_by_name
from coldspot.settings import Calendar
from coldspot.tables import DIM_DATE, DIM_REGION, FACTS, Table

CALENDAR_VIOLATIONS = BEFORE_CALENDAR, AFTER_CALENDAR = (
    "before_calendar",
    "after_calendar",
)


class ConstraintError(ValueError):
    """Raised when a table violates a key constraint."""


def has_null_key(table: Table) -> Column:
    return expr(" or ".join(f"`{name}` is null" for name in table.key))


def find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the primary keys that are duplicated or contain a null, each with its ``row_count``."""
    key_counts = df.groupBy(*table.key).agg(count("*").alias("row_count"))
    return key_counts.filter((col("row_count") > 1) | has_null_key(table))


def find_orphan_keys(
    df: DataFrame, foreign_key: str, dimension: DataFrame, dimension_key: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values missing from the dimension, each with its ``row_count``."""
    key_counts = (
        df.filter(col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(
        dimension.select(col(dimension_key).alias(foreign_key)),
        foreign_key,
        "left_anti",
    )


def star_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violating rows for each ``table_name`` and ``constraint_name`` in the star schema."""
    dates = tables[DIM_DATE.name]
    regions = tables[DIM_REGION.name]
    checks = [
        (DIM_DATE, "primary_key", find_primary_key_violations(dates, DIM_DATE)),
        (DIM_REGION, "primary_key", find_primary_key_violations(regions, DIM_REGION)),
    ]
    for fact in FACTS:
        fact_df = tables[fact.name]
        checks += [
            (fact, "primary_key", find_primary_key_violations(fact_df, fact)),
            (fact, "fk_date", find_orphan_keys(fact_df, "date", dates, "date")),
            (
                fact,
                "fk_region",
                find_orphan_keys(fact_df, fact.region, regions, "region_key"),
            ),
        ]
    return union_by_name(
        violations.agg(
            lit(table.name).alias("table_name"),
            lit(constraint).alias("constraint_name"),
            coalesce(F.sum("row_count"), lit(0)).alias("violations"),
        )
        for table, constraint, violations in checks
    )


def calendar_violation(date_col: str, calendar: Calendar) -> Column:
    """Return the reason a date is missing from the date dimension, or null if there is no violation.

    The calendar has no gaps, so a range check is enough and no join is needed.
    """
    is_before = col(date_col) < calendar.start
    is_after = col(date_col) > calendar.end
    return when(is_before, BEFORE_CALENDAR).when(is_after, AFTER_CALENDAR)


def with_region_violation(
    df: DataFrame,
    regions: DataFrame,
    *,
    salt_by: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add ``region_fault``: the reason ``region_key`` has no match in the dimension, or null if it has one.

    Keyword arguments are passed to ``lookup_join``.
    """
    region_keys = regions.groupBy("region_key").agg(count("*").alias("_known"))
    joined = lookup_join(
        df, region_keys, ["region_key"], "left", salt_by=salt_by, counted_in=counted_in
    )
    violation = when(col("region_key").isNull(), "no_region").when(
        col("_known").isNull(), "unknown_region"
    )
    return joined.withColumn("region_fault", violation).drop("_known")


def with_series_region(
    df: DataFrame,
    catalog: DataFrame,
    regions: DataFrame,
    *,
    salt_by: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Look up ``region_key`` by series, setting ``region_fault`` if the series is unlisted or its region is invalid."""
    catalog_series = catalog.select(
        "series_id", "region_key", lit(True).alias("_listed")
    )
    series_regions = with_region_violation(catalog_series, regions, salt_by="series_id")
    joined = lookup_join(
        df,
        series_regions,
        ["series_id"],
        "left",
        salt_by=salt_by,
        counted_in=counted_in,
    )
    violation = when(col("_listed"), col("region_fault")).otherwise("unlisted_series")
    return joined.withColumn("region_fault", violation).drop("_listed")
