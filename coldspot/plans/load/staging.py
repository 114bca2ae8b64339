"""Staging: parse, validate and deduplicate raw files into fact rows, and track rejected files and rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from coldspot.functions.decimals import round_to_integer
from coldspot.operators.constraints import (
    calendar_violation,
    with_region_violation,
    with_series_region,
)
from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.weighting import regional_means
from coldspot.runtime import checkpoint, checkpoint_large_rows, run_concurrently
from coldspot.settings import Calendar
from coldspot.sources.feeds import explode_valid_readings, parse_feeds
from coldspot.sources.reports import select_valid_reports, parse_reports
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import (
    DEGREE_DAYS,
    DIM_REGION,
    MEASURE,
    QUARANTINE,
    REJECTED_ROWS,
    SERIES_CATALOG,
    STATE_WEIGHTS,
)

# Deduplication order: when files conflict, the last by these columns takes precedence, regardless of read order.
FILE_ORDER = ("modification_time", "path")
# Reports only: like FILE_ORDER, but a report with a valid value takes precedence over one without.
NON_NULL_PRIORITY_ORDER = ("has_figure", *FILE_ORDER)

FACT_KEY = ("source", "date", "region_key")
EXACT_MEAN_TYPE = "decimal(6,2)"
NO_POPULATION_REASON = "no_population"


@dataclass(frozen=True)
class StagedBatch:
    """A batch of staged files. All three DataFrames derive from a checkpoint, so no file is parsed twice.

    ``files`` has one row per file, with a ``reason`` if it is rejected. ``winners`` has the deduplicated ``value``
    and its file per source, date and region, for keys that exist in the dimensions; that value is null if the
    selected report has no valid mean. ``set_aside`` has the rejected rows, each with its ``reason``.
    """

    files: DataFrame
    winners: DataFrame
    set_aside: DataFrame

    @property
    def loadable(self) -> DataFrame:
        """The deduplicated rows with a non-null value, without the file metadata columns."""
        return self.winners.filter(col("value").isNotNull()).drop(*FILE_ORDER)

    @property
    def rejected_files(self) -> DataFrame:
        return QUARANTINE.conform(self.files.filter(col("reason").isNotNull()))

    def keep_rejects(self, warehouse: Warehouse) -> None:
        """Append the rejected files and rows to their tables. This is idempotent."""
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(QUARANTINE, self.rejected_files),
            lambda: warehouse.append(REJECTED_ROWS, self.set_aside),
        )


def stage(
    warehouse: Warehouse,
    source: str,
    listed: DataFrame,
    open_files: Callable[[DataFrame], DataFrame],
    calendar: Calendar,
    order: Sequence[str] = FILE_ORDER,
) -> StagedBatch:
    """Stage files in their source's format. Skewed keys are counted from the listing, so each file is read once."""
    stage_files = _stage_reports if source == DEGREE_DAYS.source else _stage_feeds
    return stage_files(warehouse, open_files(listed), listed, calendar, order)


def parse_feeds_with_regions(
    warehouse: Warehouse, files: DataFrame, listed: DataFrame
) -> DataFrame:
    """Parse feed files, and add the ``region_key`` or ``region_fault`` of each file's series."""
    catalog = warehouse.read(SERIES_CATALOG)
    regions = warehouse.read(DIM_REGION)
    return with_series_region(
        parse_feeds(files), catalog, regions, salt_by="path", counted_in=listed
    )


def judge_feeds(
    warehouse: Warehouse, files: DataFrame, listed: DataFrame, calendar: Calendar
) -> tuple[DataFrame, DataFrame]:
    """Validate feed files, and return the files and all records of the valid ones, before deduplication.

    ``has_place`` is true if a record's date and region exist in the dimensions. Rejected records have a ``reason``.
    """
    parsed = checkpoint_large_rows(parse_feeds_with_regions(warehouse, files, listed))
    readings = explode_valid_readings(
        parsed, "source", "series_id", "region_key", "region_fault", *FILE_ORDER
    )
    key_violation = coalesce("region_fault", calendar_violation("date", calendar))
    records = readings.withColumns(
        {"reason": key_violation, "has_place": key_violation.isNull()}
    )
    return parsed.drop("readings"), records.drop("region_fault", "element_no")


def judge_reports(
    warehouse: Warehouse, files: DataFrame, listed: DataFrame, calendar: Calendar
) -> tuple[DataFrame, DataFrame]:
    """Validate reports as ``judge_feeds`` does feeds. A report's records are the means for its archive's regions."""
    reports, means = _compute_report_means(warehouse, files, listed)
    return reports, _validate_means(warehouse, means, calendar)


def _stage_feeds(
    warehouse: Warehouse,
    files: DataFrame,
    listed: DataFrame,
    calendar: Calendar,
    order: Sequence[str],
) -> StagedBatch:
    feeds, records = judge_feeds(warehouse, files, listed, calendar)
    valid_rows = records.filter("has_place").drop("reason", "has_place")
    return StagedBatch(
        feeds,
        deduplicate_keep_last(valid_rows, FACT_KEY, order).drop("series_id"),
        _select_rejected_rows(records),
    )


def _stage_reports(
    warehouse: Warehouse,
    files: DataFrame,
    listed: DataFrame,
    calendar: Calendar,
    order: Sequence[str],
) -> StagedBatch:
    """Stage reports, deduplicating each week before validation, so an empty reissue supersedes the earlier report."""
    reports, means = _compute_report_means(warehouse, files, listed)
    validated = checkpoint(
        _validate_means(
            warehouse,
            deduplicate_keep_last(means, ["date", "region_key"], order),
            calendar,
        )
    )
    matched = validated.filter("has_place").select(
        *FACT_KEY, "value", "exact_mean", *FILE_ORDER
    )
    return StagedBatch(
        reports,
        matched,
        _select_rejected_rows(
            validated.withColumn("value", col("weighted_mean").try_cast(MEASURE))
        ),
    )


def _compute_report_means(
    warehouse: Warehouse, files: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    weights = warehouse.read(STATE_WEIGHTS)
    parsed = checkpoint(parse_reports(files, weights, listed=listed))
    has_valid_mean = (
        col("weighted_mean").try_cast(EXACT_MEAN_TYPE).isNotNull().alias("has_figure")
    )
    means = regional_means(select_valid_reports(parsed), weights)
    return parsed.drop("states"), means.select(
        "date", "region_key", "weighted_mean", has_valid_mean, *FILE_ORDER
    )


def _validate_means(
    warehouse: Warehouse, means: DataFrame, calendar: Calendar
) -> DataFrame:
    regions = warehouse.read(DIM_REGION)
    weights = warehouse.read(STATE_WEIGHTS)
    exact_mean = col("weighted_mean").try_cast(EXACT_MEAN_TYPE)
    key_violation = coalesce("region_fault", calendar_violation("date", calendar))
    value_violation = when(col("weighted_mean").isNull(), NO_POPULATION_REASON).when(
        exact_mean.isNull(), "out_of_range"
    )
    return with_region_violation(
        means, regions, salt_by="date", counted_in=weights
    ).withColumns(
        {
            "source": lit(DEGREE_DAYS.source),
            "value": round_to_integer(exact_mean).cast(MEASURE),
            "exact_mean": exact_mean,
            "reason": value_violation.otherwise(key_violation),
            "has_place": key_violation.isNull(),
        }
    )


def _select_rejected_rows(df: DataFrame) -> DataFrame:
    return REJECTED_ROWS.conform(df.filter(col("reason").isNotNull()))
