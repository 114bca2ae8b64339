"""Backfills: land the full history of each series from its paginated API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, struct, xxhash64

from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.joins import broadcast_if_small
from coldspot.runtime import checkpoint, run_concurrently
from coldspot.settings import PRICE_FEED, STORAGE_FEED, Feed
from coldspot.sources import api
from coldspot.sources.landing import LandingZone
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import API_PAGES, Table

FAILED_PULLS = Table(
    "failed_pulls",
    dict(
        pull_id="bigint",
        source="string",
        series_id="string",
        failed_offset="int",
        reason="string",
        status="int",
        records_lost="bigint",
    ),
    key=("pull_id",),
)


def backfill_gas_price(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Land each complete pull of price history as one JSON file, and return the landed records.

    No records are filtered out: ``record_no`` is the element's position in its file, and an invalid period or value
    is returned as null. Incomplete pulls produce no file and are recorded in the ``failed_pulls`` table.
    """
    pages = _land_pulls(Warehouse(spark, data_dir, output_dir), PRICE_FEED, landing_dir)
    elements = api.explode_page_elements(
        pages, "pull_id", "series_id", "file_name", "records_before"
    )
    record_no = (
        (col("records_before") + col("index") + 1).cast("int").alias("record_no")
    )
    return elements.filter(col("index").isNotNull()).select(
        "pull_id", record_no, "series_id", "file_name", "period", "value"
    )


def backfill_gas_storage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Land each complete pull of storage history as one JSON file, and return a summary of each file.

    Each file's record count, range of valid periods and sum of valid values can be reconciled against the
    provider. Incomplete pulls produce no file and are recorded in the ``failed_pulls`` table.
    """
    pages = _land_pulls(
        Warehouse(spark, data_dir, output_dir), STORAGE_FEED, landing_dir
    )
    file_key = ("series_id", "file_name", "pull_id")
    by_file = api.explode_page_elements(pages, *file_key).groupBy(*file_key)
    return by_file.agg(
        count("index").alias("records"),
        F.min("period").alias("oldest_period"),
        F.max("period").alias("newest_period"),
        F.sum("value").cast("decimal(38,6)").alias("value_sum"),
    )


def failed_api_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history pulls to retry, with the failed offset, the reason and the record count before the failure.

    ``reason`` is ``missing_page``, ``no_response``, ``http_error`` or ``bad_body``. A pull stays listed even if a
    later one for its series has succeeded.
    """
    pages = api.parse_pages(Warehouse(spark, data_dir).read(API_PAGES))
    return _select_failed_pulls(api.summarise_pulls(api.trace_pagination(pages)))


def _land_pulls(warehouse: Warehouse, feed: Feed, landing_dir: str | None) -> DataFrame:
    """Land the latest complete pull per series and day, and return its parsed pages.

    Pulls are validated without their response bodies, which are then read from the log only for the selected pulls.
    The join key is the row's position in the log, so at most one copy of a duplicated page is carried forward.
    """
    log_row_id = struct(
        xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    all_pages = warehouse.read(API_PAGES).withColumn("log_row", log_row_id)
    feed_pull_ids = (
        all_pages.filter(col("source") == feed.source).select("pull_id").distinct()
    )
    feed_pages = all_pages.join(
        broadcast_if_small(feed_pull_ids), "pull_id", "left_semi"
    )
    parsed_pages = checkpoint(api.parse_pages(feed_pages))
    pagination = checkpoint(api.trace_pagination(parsed_pages))
    pulls = api.summarise_pulls(pagination).filter(col("source") == feed.source)

    pull_date = col("fetched_at").cast("date").cast("string")
    file_name = format_string(
        f"{feed.source}_backfill_{feed.history_start}_to_%s.txt", pull_date
    ).alias("file_name")
    complete_pulls = pulls.filter(col("reason").isNull()).select(
        "pull_id", "series_id", file_name, "stop_offset"
    )
    latest_pulls = deduplicate_keep_last(
        complete_pulls, ["series_id", "file_name"], ["pull_id"]
    )
    first_log_rows = parsed_pages.groupBy(api.PAGE_KEY).agg(
        F.min("log_row").alias("log_row")
    )
    reached_pages = pagination.filter("reached").select(*api.PAGE_KEY, "records_before")
    selected_pages = broadcast_if_small(
        reached_pages.join(latest_pulls, "pull_id").join(first_log_rows, api.PAGE_KEY)
    )

    def join_selected_pages(df: DataFrame, column: str) -> DataFrame:
        return df.select("log_row", column).join(selected_pages, "log_row")

    def write_files() -> None:
        path_parts = [lit(feed.source), "series_id", "file_name"]
        LandingZone(warehouse, landing_dir).write(
            join_selected_pages(all_pages, "body"),
            path_parts,
            api.json_array_fragment(),
            "page_offset",
        )

    run_concurrently(
        warehouse.spark,
        write_files,
        lambda: warehouse.append(FAILED_PULLS, _select_failed_pulls(pulls)),
    )
    return join_selected_pages(parsed_pages, "elements")


def _select_failed_pulls(pulls: DataFrame) -> DataFrame:
    failed = pulls.filter(col("reason").isNotNull())
    return FAILED_PULLS.conform(
        failed.withColumnsRenamed(
            {"stop_offset": "failed_offset", "records": "records_lost"}
        )
    )
