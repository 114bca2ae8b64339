"""The provider's published records, in which a period may be republished and revised any number of times."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from coldspot.operators.joins import lookup_join
from coldspot.settings import FEEDS, Feed
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import OBSERVATIONS, SERIES_CATALOG

OBSERVATION_KEY = ("series_id", "period")
PUBLICATION_ORDER = ("published_at", "obs_id")

# Duplicate records are identical in every column, so only their row index can spread them across salt buckets.
ROW_INDEX_COLUMN = "_metadata.row_index"
SKEW_SAMPLE_FILES = 64


def has_period_and_value() -> Column:
    return col("period").isNotNull() & col("value").isNotNull()


def publication_struct() -> Column:
    """Return the record as a struct that sorts in publication order."""
    return struct(*PUBLICATION_ORDER, "value")


def published_on() -> Column:
    return col("published_at").cast("date")


def feed_setting(getter: Callable[[Feed], object]) -> Column:
    """Look up a feed setting by the row's ``source``, returning null if the source is not a feed."""
    return coalesce(
        *(when(col("source") == feed.source, lit(getter(feed))) for feed in FEEDS)
    )


def get_latest_values(observations: DataFrame) -> DataFrame:
    """Return the latest published ``value`` for each series and period, even if it is null."""
    with_period = observations.filter(col("period").isNotNull())
    return with_period.groupBy(*OBSERVATION_KEY).agg(
        F.max(publication_struct())["value"].alias("value")
    )


def with_recency_rank(latest_values: DataFrame) -> DataFrame:
    """Add ``record_no`` per series, newest first. With one row per period, the calendar bounds the window size."""
    recency_window = Window.partitionBy("series_id").orderBy(desc("period"))
    return latest_values.withColumn("record_no", row_number().over(recency_window))


def filter_by_sources(
    warehouse: Warehouse, records: DataFrame, *sources: str
) -> DataFrame:
    """Filter batch or streaming records to the given sources' series, adding ``source`` and ``region_key``."""
    series = warehouse.read(SERIES_CATALOG).filter(col("source").isin(*sources))
    return _join_series(
        warehouse, records, series.select("series_id", "source", "region_key"), "inner"
    )


def with_source(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Add ``source`` to batch or streaming records, defaulting to ``unlisted`` for series not in the catalog."""
    series = warehouse.read(SERIES_CATALOG).select("series_id", "source")
    return _join_series(warehouse, records, series, "left").fillna(
        "unlisted", ["source"]
    )


def _join_series(
    warehouse: Warehouse, records: DataFrame, series: DataFrame, how: str
) -> DataFrame:
    """Join records to their series. A stream cannot be counted, so its hot keys are estimated from history."""
    history = _sample_history(warehouse) if records.isStreaming else None
    return lookup_join(
        records,
        series,
        ["series_id"],
        how,
        salt_by=ROW_INDEX_COLUMN,
        counted_in=history,
    )


def _sample_history(warehouse: Warehouse) -> DataFrame:
    """Sample evenly spaced observation files. They only decide which series to salt, so restarts need no full scan."""
    history = warehouse.read(OBSERVATIONS)
    files = sorted(history.inputFiles())
    sampled_names = {
        file.rpartition("/")[2]
        for file in files[:: len(files) // SKEW_SAMPLE_FILES + 1]
    }
    return history.filter(col("_metadata.file_name").isin(*sampled_names))
