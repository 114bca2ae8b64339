"""Crawl the degree-day archive listings and write their reports to the landing zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from coldspot.functions.text import size_in_bytes
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.joins import broadcast_if_small
from coldspot.operators.traversal import extend_reachable, find_reachable_nodes
from coldspot.runtime import checkpoint, checkpoint_large_rows, run_concurrently
from coldspot.settings import RAW_ROOT, RUN_DATE
from coldspot.sources import ledger, listings
from coldspot.sources.landing import LandingZone
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import ARCHIVE_FETCHES, DEGREE_DAYS


def backfill_degree_days(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
    last_year: int | None = None,
) -> DataFrame:
    """Land every downloaded report linked from the archives' year listings, and return a manifest with checksums.

    Reports keep their year folder because file names repeat across years. ``last_year`` defaults to the year of
    ``run_date``. Failed listings and downloads are skipped and recorded in the ``unusable_urls`` table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    metadata_columns = {
        "size_bytes": size_in_bytes("body"),
        "sha256": sha2("body", 256),
    }
    pages = checkpoint_large_rows(
        listings.get_latest_responses(
            warehouse.read(ARCHIVE_FETCHES).withColumns(metadata_columns)
        )
    )
    reports = _land_reports(
        warehouse,
        listings.crawl_archives(pages, last_year or run_date.year),
        landing_dir,
    )
    return reports.filter("usable").select(
        "archive", "year", "file_name", "url", *metadata_columns
    )


def fetch_degree_days(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally land the listed reports that have not been processed yet, and return the status of each.

    The ledger is not modified. Failed downloads are not recorded in it, so the next run retries them.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    pages = checkpoint_large_rows(
        listings.get_latest_responses(warehouse.read(ARCHIVE_FETCHES))
    )
    crawl_results = listings.crawl_archives(pages, run_date.year)
    pending = crawl_results.join(
        ledger.recorded_paths(warehouse), _ledger_path() == col("path"), "left_anti"
    )
    reports = _land_reports(warehouse, pending, landing_dir)
    return reports.select(
        _ledger_path().alias("path"), "url", col("usable").alias("landed"), "status"
    )


def extract_listing_links(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract the links from every usable folder listing and classify each as navigation, year, folder or file.

    A listing is the latest response for a URL that ends in a slash. ``link_no`` is the link's position in the page,
    and ``target`` is the URL that the crawler would follow.
    """
    folders = Warehouse(spark, data_dir).read(ARCHIVE_FETCHES).filter(_is_folder("url"))
    links = listings.explode_page_links(
        listings.get_latest_responses(folders)
    ).withColumn("kind", listings.link_kind(run_date.year))
    file_name = when(col("kind") == "file", listings.linked_name()).alias("file_name")
    return links.select(
        "url", "link_no", "href", "link_text", "kind", file_name, "target"
    )


def failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs with at least one failed fetch, and the current outcome of each.

    ``outcome`` is ``recovered`` if the latest fetch succeeded, ``lost`` if only an earlier one did, and otherwise
    ``never_fetched``.
    """
    fetches = (
        Warehouse(spark, data_dir)
        .read(ARCHIVE_FETCHES)
        .withColumn("ok", listings.is_successful_fetch())
    )
    url_stats = fetches.groupBy("url").agg(
        count("*").alias("attempts"),
        count_if(~col("ok")).alias("failures"),
        max_by(struct("archive", "status", "fetched_at", "ok"), "fetch_id").alias(
            "last"
        ),
    )
    outcome = when(col("last.ok"), "recovered").when(
        col("failures") < col("attempts"), "lost"
    )
    return url_stats.filter("failures > 0").select(
        "url",
        "last.archive",
        "attempts",
        "failures",
        col("last.status").alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
        outcome.otherwise("never_fetched").alias("outcome"),
    )


def crawl_archive_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each archive's folders to any depth, to reveal files that the two-level backfill misses.

    A link's target is longer than its page's URL, so the link graph is acyclic. Only folders are traversed;
    the far more numerous files are joined to them in a final step.
    """
    pages = checkpoint_large_rows(
        listings.get_latest_responses(Warehouse(spark, data_dir).read(ARCHIVE_FETCHES))
    )
    child_links = listings.explode_page_links(pages).filter(
        ~listings.is_navigation() & (col("href") != "")
    )
    edges = child_links.select(col("url").alias("parent"), col("target").alias("child"))
    roots = pages.filter("is_root").select(col("url").alias("root"))
    folders = find_reachable_nodes(roots, edges.filter(_is_folder("child")))
    reachable_urls = extend_reachable(
        folders, edges.filter(~_is_folder("child")), 1
    ).toDF("root_url", "url", "depth")
    return reachable_urls.join(pages.select("url", "usable"), "url", "left").select(
        "root_url",
        "url",
        "depth",
        ((col("depth") == 0) | _is_folder("url")).alias("is_folder"),
        coalesce("usable", lit(False)).alias("usable"),
    )


def _is_folder(url_column: str) -> Column:
    return col(url_column).endswith("/")


def _landing_path_parts() -> list[Column]:
    return [
        lit(DEGREE_DAYS.source),
        col("archive"),
        col("year").cast("string"),
        col("file_name"),
    ]


def _ledger_path() -> Column:
    return when(
        col("file_name").isNotNull(),
        concat_ws("/", lit(RAW_ROOT), *_landing_path_parts()),
    )


def _land_reports(
    warehouse: Warehouse, crawl_results: DataFrame, landing_dir: str | None
) -> DataFrame:
    """Select one link per report, land the usable downloads, record failures, and return the selected links.

    Listings show a reissued report below the file it replaces, so the last usable link is preferred. Crawl results
    exclude response bodies; only those of the selected downloads are retrieved from the fetch log.
    """
    crawl_results = checkpoint(crawl_results)
    failures = (
        crawl_results.filter(~col("usable"))
        .select("archive", "level", "url", "status")
        .distinct()
    )
    reports = crawl_results.filter(col("level") == "report")
    selected_links = deduplicate_keep_last(
        reports, ["archive", "year", "file_name"], ["usable", "link_no", "url"]
    )

    def write_reports() -> None:
        usable_links = selected_links.filter("usable").select(
            "archive", "year", "file_name", "fetch_id"
        )
        bodies = warehouse.read(ARCHIVE_FETCHES).select("fetch_id", "body")
        downloads = bodies.join(broadcast_if_small(usable_links), "fetch_id")
        LandingZone(warehouse, landing_dir).write(
            downloads, _landing_path_parts(), col("body")
        )

    run_concurrently(
        warehouse.spark,
        write_reports,
        lambda: warehouse.publish("unusable_urls", failures),
    )
    return selected_links
