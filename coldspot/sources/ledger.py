"""The ledger of processed files, which makes loads incremental."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    first,
    lit,
    struct,
    when,
)

from coldspot.functions.dates import utc_now
from coldspot.functions.text import strip
from coldspot.operators.joins import broadcast_if_small, is_small_on_disk
from coldspot.operators.sets import union_by_name
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import FILE_LEDGER


def read_entries(warehouse: Warehouse) -> DataFrame:
    """Read the ledger, trimming paths for comparison."""
    return warehouse.read_or_empty(FILE_LEDGER).withColumn("path", strip("path"))


def recorded_paths(warehouse: Warehouse) -> DataFrame:
    return read_entries(warehouse).select("path").distinct()


def filter_unprocessed(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files whose path is not in the ledger."""
    return _match_against_ledger(
        warehouse, files, with_ledger="left_anti", with_new_paths="left_semi"
    )


def filter_processed(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files whose path is in the ledger."""
    return _match_against_ledger(
        warehouse, files, with_ledger="left_semi", with_new_paths="left_anti"
    )


def filter_new_or_changed(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files with no matching ledger entry, with ``reason`` set to ``new`` or ``changed``.

    ``files`` is a listing with ``modification_time`` and ``length``. A null in a ledger entry is a wildcard,
    so each file has four candidate keys. Grouping on those keys, instead of joining on the path,
    avoids skew when one path has many entries.
    """
    version_columns = ("modification_time", "length")
    candidates = files.select("path", struct("*").alias("file"))
    for name in version_columns:
        candidates = candidates.withColumn(
            name, explode(array(col("file")[name], lit(None)))
        )
    entries = read_entries(warehouse).select(
        "path", *version_columns, lit(True).alias("logged")
    )
    aggregates = [
        first(name, ignorenulls=True).alias(name) for name in ("file", "logged")
    ]
    by_version = (
        union_by_name([candidates, entries])
        .groupBy("path", *version_columns)
        .agg(*aggregates)
    )
    match_count = count_if(col("logged") & col("file").isNotNull())
    by_path = by_version.groupBy("path").agg(*aggregates, match_count.alias("matches"))
    reason = when(col("logged"), "changed").otherwise("new")
    return by_path.filter("file is not null and matches = 0").select(
        "file.*", reason.alias("reason")
    )


def mark_processed(warehouse: Warehouse, files: DataFrame) -> None:
    """Record files as processed. Call this only after their rows are written, so they are reprocessed after a crash."""
    warehouse.append(FILE_LEDGER, files.withColumn("processed_at", utc_now()))


def overwrite_entries(warehouse: Warehouse, files: DataFrame) -> None:
    """Overwrite the ledger with entries for these files only."""
    warehouse.replace(FILE_LEDGER, files.withColumn("processed_at", utc_now()))


def _match_against_ledger(
    warehouse: Warehouse, files: DataFrame, with_ledger: str, with_new_paths: str
) -> DataFrame:
    """Join files to the ledger. If it is large, find the new paths (usually few) first to avoid shuffling content."""
    ledger_paths = recorded_paths(warehouse)
    if is_small_on_disk(ledger_paths):
        return files.join(ledger_paths, "path", with_ledger)
    new_paths = files.select("path").join(ledger_paths, "path", "left_anti")
    return files.join(broadcast_if_small(new_paths), "path", with_new_paths)
