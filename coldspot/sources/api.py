"""Parsing of paginated API history pulls. Pages are at offsets 0, 5000 and so on, and an empty page ends the pull."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    length,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from coldspot.functions.binding import let, with_column_once
from coldspot.functions.json_text import member_verbatim, parse_strict, quote_numbers
from coldspot.functions.text import parse_feed_date, parse_number
from coldspot.runtime import repartition_if_small
from coldspot.settings import PAGE_SIZE

ELEMENT_SCHEMA = "struct<period: string, value: string>"
BODY_SCHEMA = "struct<response: struct<data: array<{element}>>>"
PAGE_KEY = ["pull_id", "page_offset"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``elements``, their count in ``records``, and any failure ``reason``."""
    elements = when(
        col("status") == 200, let(quote_numbers(col("body"), "value"), _parse_elements)
    )
    reason = (
        when(col("status").isNull(), "no_response")
        .when(col("status") != 200, "http_error")
        .when(col("elements").isNull(), "bad_body")
    )
    parsed = with_column_once(repartition_if_small(pages), "elements", elements).drop(
        "body"
    )
    return parsed.withColumns({"records": array_size("elements"), "reason": reason})


def trace_pagination(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate pages, flag those that pagination ``reached``, and add the running total ``records_before``.

    Pages with a negative or misaligned offset collapse into one row per pull, with a null offset. This bounds each
    window partition to one small row per multiple of ``PAGE_SIZE`` in the integer range.
    """
    offset = col("page_offset")
    origin = struct(offset.alias("offset"), "source", "series_id", "fetched_at")
    normalised = parsed_pages.select(
        "pull_id",
        when((offset >= 0) & (offset % PAGE_SIZE == 0), offset).alias("page_offset"),
        origin.alias("origin"),
        struct("status", "records", "reason").alias("page"),
    )
    deduplicated = normalised.groupBy(PAGE_KEY).agg(
        F.min("origin").alias("origin"), F.min("page").alias("page")
    )
    pull_window = Window.partitionBy("pull_id").orderBy(offset.asc_nulls_last())
    preceding_window = pull_window.rowsBetween(Window.unboundedPreceding, -1)
    return deduplicated.withColumns(
        {
            "reached": offset
            == count_if(col("page.records") > 0).over(preceding_window) * PAGE_SIZE,
            "records_before": coalesce(
                F.sum("page.records").over(preceding_window), lit(0)
            ),
        }
    )


def summarise_pulls(traced_pages: DataFrame) -> DataFrame:
    """Return one row per pull, with the ``stop_offset`` where pagination ended and the ``records`` fetched before it.

    ``reason`` is null if pagination ended on an empty page, and ``status`` comes from the page at ``stop_offset``.
    ``source``, ``series_id`` and ``fetched_at`` come from offset 0 for a complete pull, else from the lowest offset.
    """
    reached = col("reached")
    has_records = coalesce(col("page.records") > 0, lit(False))
    stop_page = F.max(when(reached & ~has_records, col("page")))
    reason = when(stop_page.isNull(), "missing_page").otherwise(stop_page["reason"])
    origin = when(reason.isNull(), F.min(when(reached, col("origin")))).otherwise(
        F.min("origin")
    )
    return traced_pages.groupBy("pull_id").agg(
        *(origin[name].alias(name) for name in ("source", "series_id", "fetched_at")),
        (count_if(reached & has_records) * PAGE_SIZE).cast("int").alias("stop_offset"),
        F.sum(when(reached & has_records, col("page.records")).otherwise(0)).alias(
            "records"
        ),
        stop_page["status"].alias("status"),
        reason.alias("reason"),
    )


def explode_page_elements(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per element, with ``columns``, its zero-based ``index`` in the page, ``period`` and ``value``.

    An empty page produces one row with a null ``index``.
    """
    elements = pages.select(
        *columns, posexplode_outer("elements").alias("index", "element")
    )
    period = parse_feed_date(col("element.period"))
    value = parse_number(col("element.value"))
    return elements.select(
        *columns, "index", period.alias("period"), value.alias("value")
    )


def json_array_fragment() -> Column:
    """Return a page's fragment of the single JSON array written for its pull, preserving its elements verbatim."""
    raw_array = member_verbatim(col("body"), "response", "data")
    elements = raw_array.substr(lit(2), length(raw_array) - 2)
    is_last_page = col("page_offset") == col("stop_offset")
    prefix = when(col("page_offset") == 0, "[").when(is_last_page, "").otherwise(",")
    return concat(prefix, when(is_last_page, "]").otherwise(elements))


def _parse_elements(body: Column) -> Column:
    """Parse the data array in one pass, falling back to per-element parsing if it contains a non-object element."""

    def parse_data(element_schema: str) -> Column:
        return parse_strict(body, BODY_SCHEMA.format(element=element_schema))[
            "response"
        ]["data"]

    return coalesce(
        parse_data(ELEMENT_SCHEMA),
        transform(parse_data("string"), lambda text: from_json(text, ELEMENT_SCHEMA)),
    )
