"""Build and refresh the dashboard tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by, row_number

from coldspot.functions.dates import week_number
from coldspot.operators.joins import lookup_join
from coldspot.operators.sets import union_by_name
from coldspot.plans.analysis.alignment import roll_up_calendar
from coldspot.runtime import literal_rows, run_concurrently
from coldspot.settings import RUN_DATE
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.fingerprints import (
    FINGERPRINT_COLUMNS,
    changed_years,
    fingerprints,
)
from coldspot.sources.star import Star, with_draw
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, GAS_PRICE, GAS_STORAGE, Fact, Table

# Per-year fingerprints of the fact tables as of the last refresh.
DASHBOARD_STATE = Table("dashboard_facts", FINGERPRINT_COLUMNS)

BuildFn = Callable[[Star], DataFrame]


def region_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the snapshot table: one row per region with its latest storage level, draw, degree days and price.

    Each measure has its own date: the latest on or before the run date, regardless of age. A region without a
    benchmark uses its own price, and a region without any facts still gets a row.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.publish(
        "region_snapshot", _build_snapshot(Star(warehouse), run_date)
    )


def dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Incrementally refresh the dashboard tables for the years whose facts changed, and return a summary.

    ``dashboard_weeks`` has the available measures per region and week, ``dashboard_prices`` the weekly
    prices, ``dashboard_periods`` the monthly, quarterly and yearly totals, and ``region_snapshot`` the
    latest values. The result has row counts per table and year, with a ``refreshed`` flag.
    The state is cleared first and saved last, so an interrupted run triggers a full refresh next time.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    outputs = warehouse.outputs()
    previous_state = [
        row.asDict() for row in outputs.read_or_empty(DASHBOARD_STATE).collect()
    ]
    current_state = fingerprints(
        warehouse, resolve_calendar(warehouse, run_date), previous_state
    )
    changed = changed_years(previous_state, current_state)
    # A year's first weeks depend on the previous year's data, so a change also invalidates the following year.
    stale = changed | {year + 1 for year in changed} if previous_state else None

    def refresh_snapshot() -> DataFrame:
        snapshot = region_snapshot(
            spark, data_dir, output_dir=warehouse.output_dir, run_date=run_date
        )
        return snapshot.agg(
            lit("region_snapshot").alias("table_name"),
            lit(run_date.year).alias("year"),
            count("*").alias("row_count"),
            lit(True).alias("refreshed"),
        )

    if previous_state:
        _save_state(outputs, [])
    refresh = partial(_refresh_table, warehouse, stale)
    summaries = run_concurrently(
        spark,
        partial(refresh, "dashboard_weeks", "week_end", _weeks),
        partial(refresh, "dashboard_prices", "week_end", _build_weekly_prices),
        partial(
            refresh,
            "dashboard_periods",
            "period_start",
            partial(roll_up_calendar, run_date=run_date),
        ),
        refresh_snapshot,
    )
    _save_state(outputs, current_state)
    return union_by_name(summaries)


def _save_state(outputs: Warehouse, state: list[dict]) -> None:
    outputs.replace(
        DASHBOARD_STATE, literal_rows(outputs.spark, DASHBOARD_STATE, state).coalesce(1)
    )


def _refresh_table(
    warehouse: Warehouse,
    stale: set[int] | None,
    name: str,
    dated_by: str,
    build: BuildFn,
) -> DataFrame:
    """Refresh a table's ``stale`` years, falling back to a full rebuild, and return its row counts per year."""
    full_df = build(Star(warehouse))
    table = Table(name, dict(full_df.dtypes), dated_by=dated_by)
    is_incremental = stale is not None and warehouse.outputs().has(table)
    if not is_incremental:
        warehouse.replace(table, full_df)
    elif stale:
        input_years = frozenset(stale | {year - 1 for year in stale})
        warehouse.replace_years(
            table,
            build(Star(warehouse, input_years)).filter(F.year(dated_by).isin(*stale)),
            stale,
        )
    by_year = warehouse.read(table).groupBy(F.year(dated_by).alias("year"))
    is_refreshed = col("year").isin(*stale) if is_incremental else lit(True)
    counts = by_year.agg(count("*").alias("row_count"))
    return counts.select(
        lit(name).alias("table_name"), "*", is_refreshed.alias("refreshed")
    )


def _weeks(star: Star) -> DataFrame:
    return star.with_prices(star.region_weeks(), "mean_price", how="left").select(
        "region_key",
        "benchmark_key",
        "week_end",
        week_number("week_end").alias("week_number"),
        "degree_days",
        "gas_total",
        "draw",
        "mean_price",
    )


def _build_weekly_prices(star: Star) -> DataFrame:
    return star.price_weeks("price_region").drop("scaled_price", "price")


def _build_snapshot(star: Star, run_date: date) -> DataFrame:
    def read_to_run_date(fact: Fact, key: str = "region_key") -> DataFrame:
        return star.readings(fact, key).filter(col("date") <= run_date)

    def get_latest(
        readings: DataFrame, key: str, date_alias: str, *value_cols: str
    ) -> DataFrame:
        latest_values = (
            max_by(value_col, "date").alias(value_col) for value_col in value_cols
        )
        return readings.groupBy(key).agg(
            F.max("date").alias(date_alias), *latest_values
        )

    # The latest eight readings cover the last week, and the rank filter lets Spark drop the rest before the shuffle.
    recency_rank = row_number().over(
        Window.partitionBy("region_key").orderBy(desc("date"))
    )
    recent = (
        read_to_run_date(GAS_STORAGE)
        .withColumn("recency", recency_rank)
        .filter("recency <= 8")
    )
    storage = get_latest(
        with_draw(recent, "region_key", "date"),
        "region_key",
        "storage_date",
        "gas_total",
        "draw",
    )
    demand = get_latest(
        read_to_run_date(DEGREE_DAYS), "region_key", "degree_day_date", "degree_days"
    )
    prices = get_latest(
        read_to_run_date(GAS_PRICE, "price_region"),
        "price_region",
        "price_date",
        "gas_price",
    )
    regions = star.regions().withColumn(
        "price_region", coalesce("benchmark_key", "region_key")
    )
    region_prices = lookup_join(
        regions, prices, ["price_region"], "left", salt_by="region_key"
    )
    snapshot = region_prices.join(storage, "region_key", "left").join(
        demand, "region_key", "left"
    )
    return snapshot.select(
        "region_key",
        "region_name",
        *storage.columns[1:],
        *demand.columns[1:],
        *prices.columns[1:]
    )
