"""Create the star schema, and fully rebuild it from the raw files."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldspot.functions.dates import week_number
from coldspot.operators.constraints import ConstraintError, star_violations
from coldspot.operators.dimensions import build_date_dimension
from coldspot.operators.sets import union_by_name
from coldspot.plans.ingest.archives import backfill_degree_days
from coldspot.plans.ingest.history import backfill_gas_price, backfill_gas_storage
from coldspot.plans.load.staging import FILE_ORDER, StagedBatch, stage
from coldspot.runtime import literal_rows, run_concurrently
from coldspot.settings import CALENDAR_START, RUN_DATE, Calendar
from coldspot.sources import ledger
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.landing import LandingZone
from coldspot.sources.raw_files import RawFileSource
from coldspot.sources.seeds import SEED_ROWS
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import (
    DIM_DATE,
    DIM_REGION,
    FACTS,
    FILE_LEDGER,
    QUARANTINE,
    REJECTED_ROWS,
    Fact,
)


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    calendar_start: date = CALENDAR_START,
) -> DataFrame:
    """Seed the data directory with the US East region and its national benchmark, and return the region dimension.

    Existing tables are left unchanged, except for the date dimension, which is extended back to ``calendar_start``
    and forward as the run date requires. Subsequent loads accept the dates in this stored dimension.
    """
    warehouse = Warehouse(spark, data_dir, data_dir)
    warehouse.append(
        DIM_DATE, build_date_dimension(spark, Calendar.of_run(run_date, calendar_start))
    )
    for table, rows in (*SEED_ROWS, *((fact, []) for fact in FACTS)):
        if not warehouse.has(table):
            warehouse.append(table, literal_rows(spark, table, rows))
    return warehouse.read(DIM_REGION)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    calendar_start: date | None = None,
    calendar_end: date | None = None,
) -> DataFrame:
    """Rebuild both dimensions and the three fact tables from all raw files, and return the fact rows.

    The existing fact tables and ledger are ignored, so rows not present in any raw file are dropped. The new tables
    and ledger are built in a draft warehouse, and swapped in together only if all key constraints pass. The calendar
    covers its stored dates and the run date, unless overridden by ``calendar_start`` or ``calendar_end``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    default_calendar = resolve_calendar(warehouse, run_date)
    calendar = Calendar(
        calendar_start or default_calendar.start, calendar_end or default_calendar.end
    )
    return _rebuild(warehouse, landing_dir, calendar, FILE_ORDER)


def backfill_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run an end-to-end backfill from the providers' responses to a new star schema, and return the fact rows.

    The three backfills populate the landing directory, and the warehouse is then built from its files. The files land
    at the same time, so conflicts are resolved by the path that sorts last, which for a series is its latest pull.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    landing_dir = LandingZone(warehouse, landing_dir).folder
    dir_kwargs = {"output_dir": warehouse.output_dir, "landing_dir": landing_dir}
    run_concurrently(
        spark,
        partial(backfill_gas_price, spark, data_dir, **dir_kwargs),
        partial(backfill_gas_storage, spark, data_dir, **dir_kwargs),
        partial(backfill_degree_days, spark, data_dir, run_date=run_date, **dir_kwargs),
    )
    return _rebuild(
        warehouse, landing_dir, resolve_calendar(warehouse, run_date), ["path"]
    )


def _rebuild(
    warehouse: Warehouse,
    landing_dir: str | None,
    calendar: Calendar,
    order: Sequence[str],
) -> DataFrame:
    file_source = RawFileSource(warehouse, landing_dir)
    draft = warehouse.draft()

    def rebuild_fact(fact: Fact) -> StagedBatch:
        batch = stage(
            warehouse,
            fact.source,
            file_source.files(fact.source),
            file_source.open,
            calendar,
            order,
        )
        draft.replace(fact, fact.from_common(batch.loadable))
        return batch

    def check_key_constraints() -> None:
        tables = {table.name: draft.read(table) for table in (DIM_DATE, *FACTS)} | {
            DIM_REGION.name: regions
        }
        violations = star_violations(tables).filter("violations > 0").collect()
        if violations:
            raise ConstraintError(
                f"the rebuilt warehouse breaks its keys: {violations}"
            )

    *batches, _, regions = run_concurrently(
        warehouse.spark,
        *(partial(rebuild_fact, fact) for fact in FACTS),
        lambda: draft.replace(
            DIM_DATE, build_date_dimension(warehouse.spark, calendar)
        ),
        lambda: warehouse.adopt(DIM_REGION),
    )
    run_concurrently(
        warehouse.spark,
        check_key_constraints,
        lambda: draft.replace(
            QUARANTINE, union_by_name(batch.rejected_files for batch in batches)
        ),
        lambda: draft.replace(
            REJECTED_ROWS, union_by_name(batch.set_aside for batch in batches)
        ),
        lambda: ledger.overwrite_entries(
            draft, union_by_name(batch.files for batch in batches)
        ),
    )
    warehouse.take_over(
        draft, (DIM_DATE, *FACTS, QUARANTINE, REJECTED_ROWS, FILE_LEDGER)
    )

    enriched = (
        Star(warehouse)
        .facts(*FACTS)
        .join(regions, "region_key")
        .withColumn("week_number", week_number("date"))
    )
    return enriched.select(
        "source", "date", "region_key", "value", "region_name", "week_number"
    )
