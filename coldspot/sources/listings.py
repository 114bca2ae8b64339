"""Reconstruct the report archives from the fetch log: HTML listings, their links and the downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    substring_index,
    when,
)

from coldspot.functions.html_links import html_links
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.sets import union_by_name
from coldspot.runtime import repartition_if_small
from coldspot.settings import CALENDAR_START

# Labels of the sort and parent links in a listing, which are not files. Matched case-insensitively.
NAVIGATION_LABELS = ("Name", "Last Modified", "Size", "Parent Directory")


def is_successful_fetch() -> Column:
    return col("status").eqNullSafe(200) & col("body").isNotNull()


def get_latest_responses(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL, adding a ``usable`` flag and replacing the body with its ``links``.

    Most bodies are reports with no anchor tags. These are dropped before the shuffle and never sent to Python.
    """
    html_body = when(is_successful_fetch() & col("body").rlike("<[aA]"), col("body"))
    flagged = fetches.withColumns(
        {"usable": is_successful_fetch(), "body": html_body}
    ).drop("fetched_at")
    latest = repartition_if_small(
        deduplicate_keep_last(flagged, ["url"], ["fetch_id"]), "fetch_id"
    )
    return latest.withColumn("links", html_links("body")).drop("body")


def explode_page_links(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per link: ``url``, the given columns, ``link_no``, ``href``, ``link_text`` and ``target``."""
    # A plain explode would add a filter on the array, which would parse each page a second time.
    exploded = pages.select(
        "url", *columns, posexplode_outer("links").alias("index", "link")
    )
    link_no = col("index") + 1
    target = concat("url", "link.href")
    links = exploded.filter(col("index").isNotNull())
    return links.select(
        "url", *columns, link_no.alias("link_no"), "link.*", target.alias("target")
    )


def is_navigation() -> Column:
    return lower("link_text").isin(*(label.lower() for label in NAVIGATION_LABELS))


def linked_year(last_year: int) -> Column:
    """Extract the year from link text such as ``1998/``, or null if it is outside the range to collect."""
    year = regexp_extract("link_text", r"\A(\d{4})/\z", 1).try_cast("int")
    return when(year.between(CALENDAR_START.year, last_year), year)


def linked_name() -> Column:
    """Return the link text without the ``;1`` version suffix that some servers add."""
    return substring_index("link_text", ";", 1)


def link_kind(last_year: int) -> Column:
    return (
        when(is_navigation(), "navigation")
        .when(linked_year(last_year).isNotNull(), "year")
        .when(col("link_text").endswith("/"), "folder")
        .otherwise("file")
    )


def crawl_archives(pages: DataFrame, last_year: int) -> DataFrame:
    """Follow the links from each archive root through its year listings to the reports.

    Returns one row per visit, with its ``level`` (root, year or report), the root's ``archive``, ``year``,
    ``file_name``, ``link_no``, ``url`` and that URL's response columns. ``pages`` is scanned several times.
    """
    responses = pages.drop("archive", "is_root")

    def join_responses(links: DataFrame) -> DataFrame:
        return (
            links.withColumnRenamed("target", "url")
            .join(responses, "url", "left")
            .fillna(False, ["usable"])
        )

    roots = pages.filter("is_root").drop("is_root")
    year_links = explode_page_links(roots, "archive").select(
        "archive", linked_year(last_year).alias("year"), "target"
    )
    years = join_responses(year_links.filter(col("year").isNotNull()).distinct())
    name = col("file_name")
    named_links = explode_page_links(years, "archive", "year").withColumn(
        "file_name", linked_name()
    )
    file_links = named_links.filter(
        ~is_navigation() & (name != "") & ~name.contains("/")
    )
    reports = join_responses(
        file_links.groupBy("archive", "year", name, "target").agg(
            F.max("link_no").alias("link_no")
        )
    )
    levels = {"root": roots, "year": years, "report": reports}
    return union_by_name(
        visits.drop("links").withColumn("level", lit(level))
        for level, visits in levels.items()
    )
