"""Aggregate a report's state-level values into population-weighted means for its archive's regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from coldspot.functions.decimals import divide_half_even
from coldspot.operators.joins import lookup_join


def weighted_sum(value: str, weight: str) -> Column:
    """Return an aggregate for the exact sum of values multiplied by integer weights."""
    return F.sum(col(value) * col(weight).cast("decimal(19,0)"))


def regional_means(reports: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per parsed report and region in its archive, including regions missing from the report.

    Adds ``state_lines``, ``population``, ``weighted_mean`` and ``simple_mean``. Only reported states are
    weighted, so a missing state does not bias the mean towards zero. ``reports`` is read twice.
    """
    state_rows = reports.select("path", inline("states"))
    totals = state_rows.groupBy("path", "region_key").agg(
        count("*").cast("int").alias("state_lines"),
        F.sum("population").alias("population"),
        weighted_sum("value", "population").alias("weighted"),
        F.sum("value").alias("plain"),
    )
    means = totals.withColumns(
        {
            "weighted_mean": divide_half_even(col("weighted"), col("population")),
            "simple_mean": divide_half_even(col("plain"), col("state_lines")),
        }
    ).drop("weighted", "plain")
    regions = weights.select("archive", "region_key").distinct()
    report_regions = lookup_join(
        reports.drop("states"), regions, ["archive"], salt_by="path"
    )
    return report_regions.join(means, ["path", "region_key"], "left").fillna(
        0, ["state_lines", "population"]
    )
