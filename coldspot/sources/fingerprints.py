"""Detect which years of the fact tables have changed, reading only the partitions whose files changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    lit,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from coldspot.operators.sets import union_by_name
from coldspot.settings import Calendar
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DIM_REGION, FACTS, Table

# One row per fact table and year. ``files`` fingerprints the year's partition, or the whole table if unpartitioned.
FINGERPRINT_COLUMNS = dict(
    table_name="string",
    year="int",
    files="string",
    rows="string",
    last_day="date",
    covered="string",
)


def fingerprints(
    warehouse: Warehouse, calendar: Calendar, previous: list[dict]
) -> list[dict]:
    """Compute current fact fingerprints, reusing ``previous`` for years whose files and regions are unchanged."""
    file_hashes = union_by_name(
        _files(warehouse, table) for table in (*FACTS, DIM_REGION)
    )
    folder_hashes = {
        (name, year): file_hash for name, year, file_hash in file_hashes.collect()
    }
    region_hash = folder_hashes.pop((DIM_REGION.name, None), None)

    def get_signature(name: str, year: int | None) -> str:
        return f"{folder_hashes.get((name, year), folder_hashes.get((name, None)))} {region_hash}"

    unchanged = [
        row
        for row in previous
        if row["files"] == get_signature(row["table_name"], row["year"])
    ]
    known_signatures = {(row["table_name"], row["files"]) for row in unchanged}
    stale = [
        folder
        for folder in folder_hashes
        if (folder[0], get_signature(*folder)) not in known_signatures
    ]
    updated = [
        row | {"files": get_signature(row["table_name"], row["year"])}
        for row in _hash_rows(warehouse, stale)
    ]
    return [
        row | {"covered": f"{calendar.start} {min(row['last_day'], calendar.end)}"}
        for row in unchanged + updated
    ]


def changed_years(previous: list[dict], current: list[dict]) -> set[int]:
    old, new = (
        {(r["year"], r["table_name"], r["rows"], r["covered"]) for r in rows}
        for rows in (previous, current)
    )
    return {year for year, *_ in old ^ new}


def _files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Hash the file paths, sizes and modification times of each year partition."""
    files = (
        warehouse.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(warehouse.path(table))
    )
    year = (
        regexp_extract("path", r"/year=(\d+)/[^/]+\z", 1).try_cast("int").alias("year")
    )
    file_hash = bit_xor(xxhash64("path", "length", "modificationTime")).alias("files")
    return files.groupBy(lit(table.name).alias("table_name"), year).agg(file_hash)


def _hash_rows(
    warehouse: Warehouse, folders: list[tuple[str, int | None]]
) -> list[dict]:
    """Hash each year's rows and their regions, ignoring order. A new region affects only the years it appears in."""
    fact_dfs = []
    for fact in FACTS:
        if years := {year for name, year in folders if name == fact.name}:
            rows = fact.to_common(
                warehouse.read(fact, None if None in years else years)
            )
            fact_dfs.append(
                rows.withColumns({"table_name": lit(fact.name), "year": F.year("date")})
            )
    if not fact_dfs:
        return []
    by_region = union_by_name(fact_dfs).groupBy("table_name", "year", "region_key")
    hashed = by_region.agg(
        bit_xor(xxhash64("date", "value")).alias("hash"),
        F.max("date").alias("last_day"),
    )
    by_year = hashed.join(warehouse.read(DIM_REGION), "region_key", "left").groupBy(
        "table_name", "year"
    )
    region_hash = xxhash64("hash", to_json(struct(*DIM_REGION.columns)))
    years = by_year.agg(
        bit_xor(region_hash).cast("string").alias("rows"),
        F.max("last_day").alias("last_day"),
    )
    return [row.asDict() for row in years.collect()]
