"""Compact a landing directory into tables, which are far cheaper to list and scan than millions of small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coldspot.operators.sets import union_by_name
from coldspot.settings import FEED_SOURCES
from coldspot.sources.raw_files import RawFileSource, list_landed_files
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, FEED_FILES, REPORT_FILES


def pack_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    output_dir: str | None = None
) -> DataFrame:
    """Append newly landed files to ``feed_files`` and ``report_files``, and return file and byte totals per source.

    The jobs that parse, profile and audit raw files read these two tables. Each path is appended only once, and
    nothing is deleted from the landing directory or the tables.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    file_source = RawFileSource(warehouse, landing_dir)
    for table, sources in (
        (FEED_FILES, FEED_SOURCES),
        (REPORT_FILES, [DEGREE_DAYS.source]),
    ):
        listed = union_by_name(file_source.files(source) for source in sources)
        warehouse.append(
            table,
            file_source.open(
                listed.join(warehouse.read_or_empty(table), "path", "left_anti")
            ),
        )
    return (
        list_landed_files(warehouse)
        .groupBy("source")
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )
