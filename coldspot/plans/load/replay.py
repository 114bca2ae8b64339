"""Replay rows that were rejected for falling outside the calendar's previous date range."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, when

from coldspot.functions.decimals import round_to_integer
from coldspot.operators.constraints import CALENDAR_VIOLATIONS
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.dimensions import build_date_dimension
from coldspot.operators.sets import union_by_name
from coldspot.plans.load.repair import insert_missing
from coldspot.plans.load.staging import FACT_KEY, FILE_ORDER
from coldspot.runtime import checkpoint_with_metrics, run_concurrently
from coldspot.settings import CALENDAR_START, RUN_DATE, Calendar
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, DIM_DATE, FACTS, REJECTED_ROWS


def widen_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    calendar_start: date = CALENDAR_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Extend the date dimension at both ends, load rejected rows now in range, and return them with date attributes.

    When files conflict, the latest takes precedence. Existing dates and values are never changed. The dimension is
    written first, then the fact tables, and only then are the rows removed from ``rejected_rows``. A rerun therefore
    completes an interrupted run and is otherwise a no-op.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    current_calendar = resolve_calendar(warehouse, run_date)
    warehouse.append(
        DIM_DATE,
        build_date_dimension(
            spark,
            Calendar(min(calendar_start, current_calendar.start), current_calendar.end),
        ),
    )
    # The date dimension has one row per day regardless of fact table size, so it is safe to broadcast.
    dim_date = broadcast(warehouse.read(DIM_DATE))

    rejected_rows = warehouse.read_or_empty(REJECTED_ROWS).join(
        dim_date, "date", "left"
    )
    is_replayable = (
        col("reason").isin(*CALENDAR_VIOLATIONS) & col("week_number").isNotNull()
    )
    latest = deduplicate_keep_last(
        rejected_rows.filter(is_replayable).select(*FACT_KEY, *FILE_ORDER, "value"),
        FACT_KEY,
        FILE_ORDER,
    )
    value = when(
        col("source") == DEGREE_DAYS.source, round_to_integer(col("value"))
    ).otherwise(col("value"))
    replay_rows, replay_count = checkpoint_with_metrics(
        latest.select(*FACT_KEY, value.alias("value")), count("*")
    )
    inserted = union_by_name(
        run_concurrently(
            spark,
            *(partial(insert_missing, warehouse, fact, replay_rows) for fact in FACTS),
        )
    )
    if replay_count:
        warehouse.replace(REJECTED_ROWS, rejected_rows.filter(~is_replayable))
    return inserted.join(dim_date, "date").select(*FACT_KEY, "value", *DIM_DATE.values)
