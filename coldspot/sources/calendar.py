"""Resolve the date range for which the warehouse accepts facts."""

from datetime import date

from pyspark.sql import functions as F

from coldspot.operators.dimensions import build_date_dimension
from coldspot.settings import Calendar
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DIM_DATE


def resolve_calendar(warehouse: Warehouse, run_date: date) -> Calendar:
    """Return the stored calendar extended for the run date, or the run date's default calendar if none is stored."""
    return _extend_for_run_date(_read_stored_calendar(warehouse), run_date)


def extend_calendar(warehouse: Warehouse, run_date: date) -> Calendar:
    """Like ``resolve_calendar``, but append missing dates to an existing date dimension. For jobs that write facts."""
    stored = _read_stored_calendar(warehouse)
    calendar = _extend_for_run_date(stored, run_date)
    if stored and stored != calendar:
        warehouse.append(DIM_DATE, build_date_dimension(warehouse.spark, calendar))
    return calendar


def _read_stored_calendar(warehouse: Warehouse) -> Calendar | None:
    if not warehouse.has(DIM_DATE):
        return None
    start, end = warehouse.read(DIM_DATE).agg(F.min("date"), F.max("date")).first()
    return start and Calendar(start, end)


def _extend_for_run_date(stored: Calendar | None, run_date: date) -> Calendar:
    required = Calendar.of_run(run_date)
    return Calendar(stored.start, max(stored.end, required.end)) if stored else required
