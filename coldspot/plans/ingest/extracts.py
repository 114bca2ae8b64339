"""Range extracts and paginated exports of the provider's current records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, min_by

from coldspot.operators.numbering import with_row_number
from coldspot.settings import FEEDS, PAGE_SIZE, RUN_DATE
from coldspot.sources.observations import (
    get_latest_values,
    feed_setting,
    with_recency_rank,
)
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import MEASURE, OBSERVATIONS, SERIES_CATALOG, Table

# Partitioning by page would create millions of small files, so consecutive pages share a partition.
VOLUME_SIZE = 20_000 * PAGE_SIZE

EXPORT_PAGES = Table(
    "export_pages",
    dict(
        source="string",
        volume="bigint",
        page_offset="bigint",
        record_no="bigint",
        period="date",
        series_id="string",
        value=MEASURE,
    ),
    split_by=("volume",),
)


def series_range_extract(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract each series' current history as a backfill would receive it: newest first, with page offsets.

    The history runs from the feed's start date to the run date. Each period has its latest published value, even
    if that value is null.
    """
    earliest_start = min(feed.history_start for feed in FEEDS)
    warehouse = Warehouse(spark, data_dir)
    latest = get_latest_values(
        warehouse.read(OBSERVATIONS).filter(
            col("period").between(earliest_start, run_date)
        )
    )
    enriched = latest.join(warehouse.read(SERIES_CATALOG), "series_id")
    ranked = with_recency_rank(
        enriched.filter(col("period") >= feed_setting(lambda f: f.history_start))
    )
    page_offset = _block_start_offset(PAGE_SIZE).alias("page_offset")
    return ranked.select(
        "series_id", "period", "source", "units", "value", "record_no", page_offset
    )


def paged_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each source's current records in deterministic pages of 5000, newest first, and return page summaries.

    The records are written to the ``export_pages`` table. Use ``read_page`` to read a single page.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    latest = get_latest_values(warehouse.read(OBSERVATIONS)).join(
        warehouse.read(SERIES_CATALOG), "series_id"
    )
    records = latest.select("source", "period", "series_id", "value")
    numbered = with_row_number(
        records, ["source"], [desc("period"), "series_id"], "record_no"
    )
    offset_columns = {
        "page_offset": _block_start_offset(PAGE_SIZE),
        "volume": _block_start_offset(VOLUME_SIZE),
    }
    exported = warehouse.replace(
        EXPORT_PAGES, numbered.withColumns(offset_columns), clustered=True
    )
    return exported.groupBy("source", "page_offset").agg(
        count("*").alias("records"),
        min_by("period", "record_no").alias("first_period"),
        min_by("series_id", "record_no").alias("first_series"),
        max_by("period", "record_no").alias("last_period"),
        max_by("series_id", "record_no").alias("last_series"),
        F.sum("value").cast("decimal(38,6)").alias("value_sum"),
    )


def read_page(
    spark: SparkSession, export_dir: str, source: str, page_offset: int
) -> DataFrame:
    """Return one page of an export in record order, scanning only the partition that contains it."""
    volume = page_offset - page_offset % VOLUME_SIZE
    records = (
        Warehouse(spark, export_dir).read(EXPORT_PAGES).filter(col("volume") == volume)
    )
    page = records.filter(
        (col("source") == source) & (col("page_offset") == page_offset)
    )
    return page.orderBy("record_no").select("record_no", "period", "series_id", "value")


def _block_start_offset(block_size: int) -> Column:
    offset = col("record_no") - 1
    return offset - offset % block_size
