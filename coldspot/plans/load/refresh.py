"""Routine refreshes of the warehouse."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from coldspot.functions.dates import utc_now
from coldspot.operators.constraints import calendar_violation
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.sets import union_by_name
from coldspot.operators.upsert import INSERTED, UNCHANGED, UPDATED, is_change
from coldspot.plans.ingest.lookback import land_lookback
from coldspot.plans.load.incremental import FactLoader
from coldspot.plans.load.staging import FACT_KEY
from coldspot.runtime import checkpoint, literal_rows, run_concurrently
from coldspot.settings import FEED_SOURCES, FEEDS, PRICE_FEED, RUN_DATE
from coldspot.sources import ledger
from coldspot.sources.calendar import extend_calendar
from coldspot.sources.landing import LandingZone
from coldspot.sources.observations import (
    PUBLICATION_ORDER,
    has_period_and_value,
    filter_by_sources,
)
from coldspot.sources.raw_files import RawFileSource
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import (
    DIM_REGION,
    FACTS,
    GAS_PRICE,
    MEASURE,
    OBSERVATIONS,
    TIMESTAMP,
    Fact,
    Table,
)

log = logging.getLogger(__name__)

COUNT_COLUMNS = (
    "files_skipped",
    "files_rejected",
    "files_accepted",
    "rows_inserted",
    "rows_updated",
    "rows_unchanged",
    "rows_after",
)
RUN_REPORTS = Table(
    "run_reports",
    dict(
        run_id="string",
        run_date="date",
        finished_at=TIMESTAMP,
        source="string",
        error="string",
    )
    | dict.fromkeys(COUNT_COLUMNS, "bigint"),
)
CHANGE_LOG = Table(
    "change_log",
    dict(
        source="string",
        region_key="bigint",
        date="date",
        action="string",
        old_value=MEASURE,
        new_value=MEASURE,
        obs_id="bigint",
    ),
    key=("source", "region_key", "date", "obs_id", "old_value"),
)


class RefreshError(RuntimeError):
    """At least one source of a scheduled refresh failed."""


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    reload_changed: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the three incremental loads concurrently, and return file and row counts for each.

    A failed source does not block the others: its report line shows its partial progress and the fact table's actual
    row count, and its error is logged and recorded in the ``run_reports`` table. With ``strict``, the job then raises
    ``RefreshError`` so that a scheduler detects the failure.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    file_source = RawFileSource(warehouse, landing_dir, reload_changed)
    run_id = uuid.uuid4().hex

    def refresh_fact(fact: Fact) -> dict:
        line = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "run_id": run_id,
            "run_date": run_date,
            "source": fact.source,
        }
        with _capture_errors(line):
            line["files_skipped"] = file_source.skipped_paths(fact.source).count()
            _load_and_count(FactLoader(warehouse, fact, run_date), file_source, line)
        with _capture_errors(line):
            line["rows_after"] = warehouse.read_or_empty(fact).count()
        return line

    report_lines = run_concurrently(
        spark, *(partial(refresh_fact, fact) for fact in FACTS)
    )
    report = literal_rows(spark, RUN_REPORTS, report_lines).withColumn(
        "finished_at", utc_now()
    )
    warehouse.append(RUN_REPORTS, report)
    failed_sources = [line["source"] for line in report_lines if "error" in line]
    if failed_sources and strict:
        raise RefreshError(f"run {run_id} failed for {', '.join(failed_sources)}")
    return (
        warehouse.read(RUN_REPORTS)
        .filter(col("run_id") == run_id)
        .select("source", *COUNT_COLUMNS)
    )


def incremental_price_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Fetch and land the price lookback window, load only those files, and return the old and new prices.

    The ledger check is skipped, because a second fetch on the same day reuses the file names with newer content.
    The files are equally recent, so ties between series in the same region are broken by the highest ``series_id``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    landing_zone = LandingZone(warehouse, landing_dir)
    _, files = land_lookback(warehouse, landing_zone, PRICE_FEED, run_date)
    loader = FactLoader(warehouse, GAS_PRICE, run_date, order=["series_id"])
    merged = loader.commit(loader.stage(files, landing_zone.open)).rows
    loaded = merged.filter(col("outcome").isin(INSERTED, UPDATED, UNCHANGED))
    return loaded.select(
        "date",
        "price_region",
        "gas_price",
        col("stored.gas_price").alias("old_price"),
        "outcome",
    )


def upsert_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert the latest published values directly into the price and storage fact tables, and log the changes.

    The ``change_log`` table is written before the fact tables, so that a crash cannot lose an overwritten value.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    in_calendar = calendar_violation(
        "period", extend_calendar(warehouse, run_date)
    ).isNull()
    valid_rows = warehouse.read(OBSERVATIONS).filter(
        has_period_and_value() & in_calendar
    )
    records = (
        filter_by_sources(warehouse, valid_rows, *FEED_SOURCES)
        .withColumnRenamed("period", "date")
        .drop("series_id")
    )
    latest = deduplicate_keep_last(records, FACT_KEY, PUBLICATION_ORDER).drop(
        "published_at"
    )
    matched = checkpoint(
        latest.join(warehouse.read(DIM_REGION), "region_key", "left_semi")
    )

    facts = [feed.fact for feed in FEEDS]
    upserts = run_concurrently(
        spark,
        *(
            partial(warehouse.prepare, fact, fact.from_common(matched))
            for fact in facts
        ),
    )
    changes = union_by_name(
        _build_change_log(fact, upsert.rows)
        for fact, upsert in zip(facts, upserts, strict=True)
    )
    warehouse.append(CHANGE_LOG, changes)
    run_concurrently(spark, *(partial(warehouse.apply, upsert) for upsert in upserts))
    return changes


@contextmanager
def _capture_errors(line: dict) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.exception("the %s load failed", line["source"])
        line.setdefault("error", f"{type(error).__name__}: {error}")


def _load_and_count(loader: FactLoader, file_source: RawFileSource, line: dict) -> None:
    """Load pending files, recording counts right after the write so they stay accurate if the ledger update fails."""
    batch = loader.stage_pending(file_source)
    count_files = batch.files.agg(count("*"), count("reason")).first
    upsert, (file_count, rejected_count) = run_concurrently(
        loader.warehouse.spark, partial(loader.store, batch), count_files
    )
    line.update(
        {
            f"rows_{outcome}": upsert.outcomes[outcome]
            for outcome in (INSERTED, UPDATED, UNCHANGED)
        }
    )
    line.update(
        files_rejected=rejected_count, files_accepted=file_count - rejected_count
    )
    ledger.mark_processed(loader.warehouse, batch.files)


def _build_change_log(fact: Fact, merged: DataFrame) -> DataFrame:
    change_columns = {
        "action": when(col("outcome") == INSERTED, "insert").otherwise("update"),
        "old_value": col("stored")[fact.measure],
        "new_value": col("value"),
    }
    return CHANGE_LOG.conform(
        fact.to_common(merged.filter(is_change())).withColumns(change_columns)
    )
