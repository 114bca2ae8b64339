"""Repair fact tables that earlier loads left incomplete."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldspot.operators.sets import union_by_name
from coldspot.operators.upsert import is_change
from coldspot.plans.load.staging import stage
from coldspot.runtime import run_concurrently
from coldspot.settings import RUN_DATE
from coldspot.sources.calendar import extend_calendar
from coldspot.sources.raw_files import RawFileSource
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import FACTS, Fact


def repair_lost_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Re-read the processed files, insert any rows missing from the fact tables, and return the inserted rows.

    A loader that marks a file as processed before writing its rows loses them if it fails in between. Only missing
    keys are inserted, because an existing value may come from a newer file that has since been deleted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    file_source = RawFileSource(warehouse, landing_dir)
    calendar = extend_calendar(warehouse, run_date)

    def repair_fact(fact: Fact) -> DataFrame:
        batch = stage(
            warehouse,
            fact.source,
            file_source.processed(fact.source),
            file_source.open,
            calendar,
        )
        return insert_missing(warehouse, fact, batch.loadable)

    return union_by_name(
        run_concurrently(spark, *(partial(repair_fact, fact) for fact in FACTS))
    )


def insert_missing(warehouse: Warehouse, fact: Fact, rows: DataFrame) -> DataFrame:
    """Insert and return the rows whose key is not in the fact table. ``rows`` must use the common column names."""
    upsert = warehouse.prepare(
        fact, fact.from_common(rows), replaces=lambda *_: lit(False)
    )
    warehouse.apply(upsert)
    return fact.to_common(upsert.rows.filter(is_change())).select(
        "source", "region_key", "date", "value"
    )
