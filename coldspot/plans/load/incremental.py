"""Incremental loads: upsert new raw files into the fact tables.

A load writes its facts first and records its files in the ledger last. If it fails in between, the next run
reprocesses those files, which is safe because every write before the ledger update is idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldspot.plans.load.staging import (
    NON_NULL_PRIORITY_ORDER,
    FILE_ORDER,
    StagedBatch,
    stage,
)
from coldspot.runtime import run_concurrently
from coldspot.settings import RUN_DATE
from coldspot.sources import ledger
from coldspot.sources.calendar import extend_calendar
from coldspot.sources.raw_files import RawFileSource
from coldspot.sources.warehouse import Upsert, Warehouse
from coldspot.tables import DEGREE_DAYS, GAS_PRICE, GAS_STORAGE, TIMESTAMP, Fact

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactLoader:
    """Stateless loader for one fact table. Only the data that a step writes persists between steps.

    When files have conflicting values for a key, the last file by ``order`` takes precedence.
    """

    warehouse: Warehouse
    fact: Fact
    run_date: date
    order: Sequence[str] = FILE_ORDER

    def stage(
        self, listed: DataFrame, open_files: Callable[[DataFrame], DataFrame]
    ) -> StagedBatch:
        calendar = extend_calendar(self.warehouse, self.run_date)
        return stage(
            self.warehouse, self.fact.source, listed, open_files, calendar, self.order
        )

    def stage_pending(
        self, file_source: RawFileSource, landed_before: date | None = None
    ) -> StagedBatch:
        files = file_source.pending(self.fact.source)
        if landed_before:
            files = files.filter(
                col("modification_time") < lit(landed_before).cast(TIMESTAMP)
            )
        return self.stage(files, file_source.open)

    def store(self, batch: StagedBatch) -> Upsert:
        """Upsert the batch into the fact table, and write its rejected files and rows."""

        def upsert_fact() -> Upsert:
            upsert = self.warehouse.prepare(
                self.fact, self.fact.from_common(batch.loadable)
            )
            self.warehouse.apply(upsert)
            return upsert

        upsert, _ = run_concurrently(
            self.warehouse.spark,
            upsert_fact,
            lambda: batch.keep_rejects(self.warehouse),
        )
        log.info(
            "%s: %s, in %d changed months",
            self.fact.name,
            dict(upsert.outcomes),
            len(upsert.changed_months),
        )
        return upsert

    def commit(self, batch: StagedBatch) -> Upsert:
        """Write the batch, then mark all its files as processed in the ledger, including rejected ones."""
        upsert = self.store(batch)
        ledger.mark_processed(self.warehouse, batch.files)
        return upsert

    def run(self, landing_dir: str | None, reload_changed: bool) -> DataFrame:
        """Load the pending files, and return the full fact table with each row's upsert outcome."""
        batch = self.stage_pending(
            RawFileSource(self.warehouse, landing_dir, reload_changed)
        )
        return self.warehouse.with_outcomes(self.commit(batch))


def load_gas_price(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    reload_changed: bool = False,
) -> DataFrame:
    """Load new price files into the price fact table, and return the full table with each row's upsert outcome.

    Files are read from ``landing_dir`` if given, otherwise from the ``feed_files`` table. A file is new if its path
    is not in the ledger or, with ``reload_changed``, if it has been overwritten since it was processed.
    """
    loader = FactLoader(Warehouse(spark, data_dir, output_dir), GAS_PRICE, run_date)
    return loader.run(landing_dir, reload_changed)


def load_gas_storage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    reload_changed: bool = False,
) -> DataFrame:
    """Load new storage files into the storage fact table, and return the full table with each row's upsert outcome.

    See ``load_gas_price`` for the options.
    """
    loader = FactLoader(Warehouse(spark, data_dir, output_dir), GAS_STORAGE, run_date)
    return loader.run(landing_dir, reload_changed)


def load_degree_days(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    reload_changed: bool = False,
    prefer_non_null: bool = False,
) -> DataFrame:
    """Load new reports into the degree-day fact table, and return the full table with each row's upsert outcome.

    The table stores integers, so a revision that rounds to the stored value is a no-op; loaded rows also include
    ``exact_mean`` to two decimal places. A week's latest report takes precedence even if its value is null,
    unless ``prefer_non_null`` is set. See ``load_gas_price`` for the other options.
    """
    order = NON_NULL_PRIORITY_ORDER if prefer_non_null else FILE_ORDER
    loader = FactLoader(
        Warehouse(spark, data_dir, output_dir), DEGREE_DAYS, run_date, order
    )
    return loader.run(landing_dir, reload_changed)


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    completed_days_ago: int = 20,
    interrupted_days_ago: int = 6,
) -> DataFrame:
    """Simulate failure recovery for the storage load, and return the fact table, which matches a single clean run.

    The first run loads the files that had landed by ``completed_days_ago``. The second writes those that had landed
    by ``interrupted_days_ago`` but skips the ledger update. The third catches up using only persisted state.
    """
    output_dir = Warehouse(spark, data_dir, output_dir).output_dir

    def start_run(landed_before: date | None) -> tuple[FactLoader, StagedBatch]:
        loader = FactLoader(
            Warehouse(spark, data_dir, output_dir), GAS_STORAGE, run_date
        )
        return loader, loader.stage_pending(
            RawFileSource(loader.warehouse, landing_dir), landed_before
        )

    completed_loader, batch = start_run(run_date - timedelta(days=completed_days_ago))
    completed_loader.commit(batch)
    interrupted_loader, batch = start_run(
        run_date - timedelta(days=interrupted_days_ago)
    )
    interrupted_loader.store(batch)
    resumed_loader, batch = start_run(None)
    resumed_loader.commit(batch)
    return resumed_loader.warehouse.read_or_empty(GAS_STORAGE).select(
        *GAS_STORAGE.key, GAS_STORAGE.measure
    )
