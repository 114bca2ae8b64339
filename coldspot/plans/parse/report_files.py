"""Jobs that parse, validate and profile the raw fixed-width degree-day reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    size,
    struct,
    when,
    year,
)

from coldspot.functions.decimals import round_to_integer
from coldspot.operators.joins import lookup_join
from coldspot.operators.weighting import regional_means
from coldspot.runtime import checkpoint
from coldspot.sources.raw_files import report_files
from coldspot.sources.reports import (
    select_valid_reports,
    clean_lines,
    parse_reports,
    with_sections,
)
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import QUARANTINE, STATE_WEIGHTS


def clean_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every report into the cleaned, numbered lines that the parser uses, including blank lines.

    Form feeds are removed, which realigns the fixed-width columns after them, and line ends are trimmed.
    """
    files = report_files(Warehouse(spark, data_dir))
    lines = files.select(
        "path", posexplode(clean_lines(col("content"))).alias("index", "line")
    )
    return lines.select("path", (col("index") + 1).alias("line_no"), "line")


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section marker positions and reporting week of every report, including malformed ones.

    Positions are line numbers, or null if the marker is missing. ``shifted_date`` is the day before the printed
    date and identifies the week in the fact tables.
    """
    return with_sections(report_files(Warehouse(spark, data_dir))).select(
        "path",
        size("lines").alias("line_count"),
        "date_line",
        "start_line",
        "end_line",
        "body_lines",
        "report_date",
        col("date").alias("shifted_date"),
    )


def parse_report_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each weighted state's degree days from the valid reports, with its line number and region.

    Returns one row per line, so repeated states and reissued weeks are not deduplicated. States with no weight in
    the report's archive are ignored, even if their values are invalid.
    """
    reports = select_valid_reports(_read_parsed_reports(Warehouse(spark, data_dir)))
    states = reports.select("path", "archive", "date", inline("states"))
    return states.select(
        "path", "line_no", "archive", "date", "state", "region_key", "value"
    )


def quarantine_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine reports with no valid date or an invalid number for a weighted state, returning the offending line.

    ``reason`` is ``no_date_line``, ``bad_date`` or ``bad_number``. Rejections are appended to
    ``quarantined_files``; the raw files are not moved.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    rejected = checkpoint(
        _read_parsed_reports(warehouse).filter("reason is not null").drop("states")
    )
    warehouse.append(QUARANTINE, rejected)
    return rejected.select(
        "path", "archive", "reason", col("position").alias("line_no"), "line"
    )


def weighted_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report's state values into population-weighted and unweighted means per region.

    Weighting reflects that heating demand scales with population. ``degree_days`` is rounded from the
    two-decimal mean rather than the exact one: 10.496 becomes 10.50 and then 11.
    """
    warehouse = Warehouse(spark, data_dir)
    reports = checkpoint(select_valid_reports(_read_parsed_reports(warehouse)))
    return regional_means(reports, warehouse.read(STATE_WEIGHTS)).select(
        "path",
        "region_key",
        "date",
        "state_lines",
        "population",
        "weighted_mean",
        round_to_integer("weighted_mean").alias("degree_days"),
        "simple_mean",
    )


def report_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid report for each archive and week, along with the latest one that has state rows.

    If the two differ, an empty reissue has superseded valid data.
    """
    warehouse = Warehouse(spark, data_dir)
    files = report_files(warehouse).withColumn("digest", sha2("content", 256))
    parsed = parse_reports(files, warehouse.read(STATE_WEIGHTS), "digest").filter(
        "reason is null"
    )
    reports = parsed.withColumn("lines", size("states"))
    recency_key = struct("modification_time", "path", "lines")
    return reports.groupBy("archive", "date").agg(
        count("*").alias("files"),
        count_distinct("digest").alias("distinct_contents"),
        F.max(recency_key)["path"].alias("winner_path"),
        F.max(recency_key)["lines"].alias("winner_lines"),
        F.max(when(col("lines") > 0, recency_key))["path"].alias("fallback_path"),
    )


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or duplicated states in each valid report, with the state and region populations.

    ``state_lines`` is 0 for a missing state. The larger its share of ``region_population``, the less reliable the
    report's regional mean.
    """
    warehouse = Warehouse(spark, data_dir)
    weights = warehouse.read(STATE_WEIGHTS)
    region_totals = weights.groupBy("archive", "region_key").agg(
        F.sum("population").alias("region_population")
    )
    state_lookup = weights.join(region_totals, ["archive", "region_key"])
    reports = checkpoint(
        select_valid_reports(_read_parsed_reports(warehouse)).withColumn(
            "states", col("states.state")
        )
    )
    state_counts = (
        reports.select("path", explode("states").alias("state"))
        .groupBy("path", "state")
        .count()
    )
    expected_states = lookup_join(
        reports.drop("states"), state_lookup, ["archive"], salt_by="path"
    )
    state_lines = coalesce("count", lit(0)).cast("int").alias("state_lines")
    coverage = expected_states.join(state_counts, ["path", "state"], "left").select(
        "path",
        "state",
        "date",
        "region_key",
        state_lines,
        "population",
        "region_population",
    )
    return coverage.filter("state_lines <> 1")


def report_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile reports by year, file extension and line ending, counting those with form feeds or missing markers.

    Each file is counted once. Files without a valid date are grouped under year 0.
    """
    content = col("content")
    patterns = {"crlf": r"\r\n", "cr": r"\r(?!\n)", "lf": r"\n(?<!\r\n)"}
    detected_endings = concat_ws(
        "+", *(when(content.rlike(pattern), kind) for kind, pattern in patterns.items())
    )
    reports = with_sections(report_files(Warehouse(spark, data_dir))).withColumn(
        "found", detected_endings
    )
    line_ending = when(col("found") == "", "none").when(
        col("found").contains("+"), "mixed"
    )
    return reports.groupBy(
        coalesce(year("report_date"), lit(0)).alias("report_year"),
        lower(regexp_extract("path", r"\.([^./]*)\z", 1)).alias("extension"),
        line_ending.otherwise(col("found")).alias("line_ends"),
    ).agg(
        count("*").alias("files"),
        count_distinct("archive").alias("archives"),
        count_if(content.contains("\f")).alias("with_form_feed"),
        count_if(col("start_line").isNull()).alias("without_start"),
        count_if(col("end_line").isNull()).alias("without_end"),
    )


def _read_parsed_reports(warehouse: Warehouse) -> DataFrame:
    return parse_reports(report_files(warehouse), warehouse.read(STATE_WEIGHTS))
