"""Data lineage: trace records from raw files to fact tables, and stored values back to their raw files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from coldspot.operators.dedupe import deduplicate_keep_last
from coldspot.operators.sets import union_by_name
from coldspot.plans.load.staging import (
    FACT_KEY,
    FILE_ORDER,
    NO_POPULATION_REASON,
    judge_feeds,
    judge_reports,
)
from coldspot.runtime import run_concurrently
from coldspot.settings import FEED_SOURCES, RUN_DATE
from coldspot.sources.calendar import resolve_calendar
from coldspot.sources.raw_files import RawFileSource
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import FACTS


def account_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a reconciliation of how a rebuild would handle each raw file and its records, to catch silent data loss.

    A file is ``accepted``, ``rejected`` with a reason, or ``ignored`` if its source is unknown. The records of an
    accepted file are a feed's elements, or the regions of a report's archive. Each is ``blank``, ``set_aside``
    for an invalid region, date or magnitude, ``superseded`` by a later file, or ``stored``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    files, records = _validate_raw_files(warehouse, landing_dir, run_date)
    stored_records = deduplicate_keep_last(
        records.filter("has_place"), FACT_KEY, FILE_ORDER
    ).filter("reason is null")
    partial_counts = [
        files.selectExpr(
            "file_kind",
            "path",
            "status",
            "reason",
            "if(status = 'accepted', blanks, 0) as blank",
        ),
        records.selectExpr(
            "file_kind",
            "path",
            f"int(reason = '{NO_POPULATION_REASON}') as blank",
            f"int(reason != '{NO_POPULATION_REASON}') as set_aside",
            "int(reason is null) as superseded",
        ),
        # Every valid record is counted as superseded above, so subtract those retained after deduplication.
        stored_records.selectExpr(
            "file_kind", "path", "-1 as superseded", "1 as stored"
        ),
    ]
    outcome_counts = {
        name: coalesce(F.sum(name), lit(0))
        for name in ("blank", "set_aside", "superseded", "stored")
    }
    by_file = union_by_name(partial_counts).groupBy("file_kind", "path")
    reconciliation = by_file.agg(
        *(F.max(name).alias(name) for name in ("status", "reason")),
        sum(outcome_counts.values()).alias("records"),
        *(count.alias(name) for name, count in outcome_counts.items()),
    )
    return warehouse.publish("file_account", reconciliation)


def trace_fact_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Trace each stored value to its raw file, and report whether a rebuild would keep, change or lose it.

    ``files`` counts the files with a valid value for the fact key, and ``origin_path`` is the latest one that matches
    the stored value exactly. Run this before ``rebuild_warehouse``, which restores only the data in the raw files.
    """
    warehouse = Warehouse(spark, data_dir)
    candidates = _validate_raw_files(warehouse, landing_dir, run_date)[1].filter(
        "has_place"
    )
    return _with_source_candidates(
        Star(warehouse).facts(*FACTS), candidates
    ).selectExpr(
        *FACT_KEY,
        "value as stored_value",
        "coalesce(files, 0) as files",
        "origin_path",
        "rebuilt_value",
        "if(rebuilt_value is null, 'lost', if(rebuilt_value = value, 'kept', 'changed')) as on_rebuild",
    )


def _with_source_candidates(facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``files`` and ``rebuilt_value`` for each fact row's key, and ``origin_path`` for its value.

    A join on the key and another on the value would each shuffle the facts; windows over the union shuffle them once.
    Candidates are pre-aggregated, so a window has one candidate per distinct value, however many files repeat it.
    """
    # Put the region first, because Spark sorts fastest when the leading column has high cardinality.
    key_columns = ["region_key", "date", "source"]
    by_value = candidates.groupBy(*key_columns, "value").agg(
        F.count("value").alias("files"), F.max(struct(*FILE_ORDER)).alias("latest")
    )
    key_window = Window.partitionBy(key_columns).orderBy("value")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_value_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    with_lineage = union_by_name([facts, by_value]).withColumns(
        {
            "files": F.sum("files").over(unbounded_window),
            "rebuilt_value": max_by("value", "latest").over(unbounded_window),
            "origin_path": when(
                col("value").isNotNull(),
                F.max("latest").over(same_value_window)["path"],
            ),
        }
    )
    return with_lineage.filter(col("latest").isNull()).drop("latest")


def _validate_raw_files(
    warehouse: Warehouse, landing_dir: str | None, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return all raw files with their ``status``, regardless of the ledger, and the records of accepted files."""
    file_source = RawFileSource(warehouse, landing_dir)
    calendar = resolve_calendar(warehouse, run_date)
    all_feeds, reports = file_source.feeds_and_reports()
    is_known_source = coalesce(col("source").isin(*FEED_SOURCES), lit(False))
    feeds = all_feeds.filter(is_known_source)
    validation_results = run_concurrently(
        warehouse.spark,
        partial(judge_feeds, warehouse, file_source.open(feeds), feeds, calendar),
        partial(judge_reports, warehouse, file_source.open(reports), reports, calendar),
    )
    files, records = (
        union_by_name(
            df.withColumn("file_kind", lit(kind))
            for kind, df in zip(("feed", "report"), dfs, strict=True)
        )
        for dfs in zip(*validation_results, strict=True)
    )
    ignored_files = all_feeds.filter(~is_known_source).selectExpr(
        "'feed' as file_kind", "path", "'ignored' as status"
    )
    return (
        union_by_name(
            [
                files.withColumn(
                    "status", expr("if(reason is null, 'accepted', 'rejected')")
                ),
                ignored_files,
            ]
        ),
        records,
    )
