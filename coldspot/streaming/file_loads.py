"""Load raw files into the fact tables as they arrive.

Each stored row records its source file and can only be overwritten from a later file. Late-arriving older
files therefore never overwrite newer data, and batches are safe to replay.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from coldspot.operators.sets import union_by_name
from coldspot.plans.load.staging import EXACT_MEAN_TYPE, FILE_ORDER, stage
from coldspot.runtime import checkpoint, run_concurrently, repartition_if_small
from coldspot.settings import FEEDS, RUN_DATE
from coldspot.sources.calendar import extend_calendar
from coldspot.sources.landing import LandingZone
from coldspot.sources.raw_files import with_listing_columns
from coldspot.sources.warehouse import Warehouse
from coldspot.streaming.runner import Stream
from coldspot.tables import (
    DEGREE_DAYS,
    FEED_FILES,
    REPORT_FILES,
    TIMESTAMP,
    Fact,
    Table,
)

LINEAGE_COLUMNS = dict(path="string", modification_time=TIMESTAMP)
FEED_FACTS = tuple(
    replace(feed.fact, streamed=True).with_columns(**LINEAGE_COLUMNS) for feed in FEEDS
)
LATEST_REPORT_FACT = replace(DEGREE_DAYS, streamed=True).with_columns(
    exact_mean=EXACT_MEAN_TYPE, **LINEAGE_COLUMNS
)


def stream_feed_file_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream price and storage files into the output fact tables and return each row with its source path.

    Files are validated as in ``load_gas_price``, but progress is tracked by the stream instead of the ledger.
    """
    stream = Stream(
        Warehouse(spark, data_dir, output_dir),
        "feed_file_loads",
        files_per_batch,
        interval,
    )
    sink = _load_files(stream, FEED_FILES, FEED_FACTS, landing_dir, run_date)
    facts_df = union_by_name(
        fact.to_common(sink.read_or_empty(fact)) for fact in FEED_FACTS
    )
    return facts_df.select("source", "region_key", "date", "value", "path")


def stream_report_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream reports into the output degree-day fact table and return each value with its source path.

    If the latest reissue has no valid value, it is stored with a null measure as a tombstone. This retracts
    the earlier value and prevents a late-arriving older report from being applied.
    """
    stream = Stream(
        Warehouse(spark, data_dir, output_dir),
        "report_loads",
        files_per_batch,
        interval,
    )
    sink = _load_files(
        stream, REPORT_FILES, (LATEST_REPORT_FACT,), landing_dir, run_date
    )
    degree_days_df = sink.read_or_empty(LATEST_REPORT_FACT).filter(
        col("degree_days").isNotNull()
    )
    return degree_days_df.select(
        "date", "degree_day_region", "degree_days", "exact_mean", "path"
    )


def _load_files(
    stream: Stream,
    raw_files_table: Table,
    facts: tuple[Fact, ...],
    landing_dir: str | None,
    run_date: date,
) -> Warehouse:
    """Run the stream for facts that share a file format and return the output warehouse.

    Spark's file source skips empty and hidden files, so the landing directory is checked for them at startup
    and, if the stream has a trigger interval, after every micro-batch.
    """
    sink = stream.warehouse.outputs()
    landing_zone = LandingZone(stream.warehouse, landing_dir)
    sources = [fact.source for fact in facts]
    calendar = extend_calendar(stream.warehouse, run_date)

    def ingest_files(
        listing_df: DataFrame, read_files: Callable[[DataFrame], DataFrame]
    ) -> None:
        staged_batch = stage(
            stream.warehouse, sources[0], listing_df, read_files, calendar
        )
        run_concurrently(
            sink.spark,
            *(
                partial(
                    sink.upsert,
                    fact,
                    fact.from_common(staged_batch.winners),
                    _is_from_later_file,
                )
                for fact in facts
            ),
            partial(staged_batch.keep_rejects, sink),
        )

    def ingest_skipped_files() -> None:
        skipped_df = union_by_name(
            landing_zone.skipped_by_scans(source) for source in sources
        )
        if not skipped_df.isEmpty():
            ingest_files(skipped_df, landing_zone.open)

    def write_batch(batch_df: DataFrame) -> None:
        ingest_files(checkpoint(repartition_if_small(batch_df, "path")), lambda df: df)
        if landing_dir and stream.interval:
            ingest_skipped_files()

    if landing_dir:
        ingest_skipped_files()
        stream.run(stream.read_landing(landing_dir, *sources), write_batch)
    else:
        stream.run(
            with_listing_columns(stream.read_table(raw_files_table)).filter(
                col("source").isin(*sources)
            ),
            write_batch,
        )
    return sink


def _is_from_later_file(stored: Column, incoming: Column) -> Column:
    stored_file, incoming_file = (
        struct(*(row[name] for name in FILE_ORDER)) for row in (stored, incoming)
    )
    return incoming_file > stored_file
