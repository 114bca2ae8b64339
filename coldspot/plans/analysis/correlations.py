"""Correlations between heating degree days, storage draws and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, month, posexplode, when

from coldspot.functions.stats import mean_rank, pearson
from coldspot.operators.correlation import with_trailing_correlation
from coldspot.operators.timeseries import (
    value_at_day_offset,
    date_window,
    build_weekly_leads,
)
from coldspot.sources.star import Star


def demand_storage_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each region's degree days, storage draws and benchmark price over a common set of weeks.

    A week is included if it has degree days, a draw and a price change. The price level drifts for reasons other
    than weather, so its weekly change is correlated as well. A correlation is null if there are fewer than three
    weeks or either variable is constant.
    """
    by_region = (
        Star.load(spark, data_dir)
        .samples("price", "price_change")
        .groupBy("region_key")
    )
    return by_region.agg(
        count("*").alias("weeks"),
        pearson("degree_days", "draw").alias("demand_draw"),
        pearson("degree_days", "price").alias("demand_price"),
        pearson("degree_days", "price_change").alias("demand_price_change"),
        pearson("draw", "price_change").alias("draw_price_change"),
    )


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate degree days, draws and prices by rank, so that outliers and data entry errors do not dominate.

    Computes Spearman's correlation per region over the Fridays that have all three measures.
    """
    weeks = (
        Star.load(spark, data_dir)
        .priced_weeks("scaled_price")
        .filter(col("draw").isNotNull())
    )
    ranked = weeks.select(
        "region_key",
        mean_rank("degree_days", "region_key").alias("demand_rank"),
        mean_rank("draw", "region_key").alias("draw_rank"),
        mean_rank("scaled_price", "region_key").alias("price_rank"),
    )
    return ranked.groupBy("region_key").agg(
        count("*").alias("weeks"),
        pearson("demand_rank", "draw_rank").alias("demand_draw"),
        pearson("demand_rank", "price_rank").alias("demand_price"),
        pearson("draw_rank", "price_rank").alias("draw_price"),
    )


def monthly_correlation(
    spark: SparkSession, data_dir: str, *, min_weeks: int = 8
) -> DataFrame:
    """Compute correlations within each calendar month to control for seasonality.

    Returns one row per region and month of the year with at least ``min_weeks`` Fridays across all years. Summer
    months often have no heating demand, in which case the correlation is null.
    """
    weeks = Star.load(spark, data_dir).samples("price_change")
    monthly = weeks.groupBy("region_key", month("week_end").alias("month_number")).agg(
        count("*").alias("weeks"),
        pearson("degree_days", "draw").alias("demand_draw"),
        pearson("degree_days", "price_change").alias("demand_price_change"),
    )
    return monthly.filter(col("weeks") >= min_weeks)


def lagged_correlation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 8
) -> DataFrame:
    """Correlate degree days with draws and prices up to ``max_lag`` weeks later to find lead-lag relationships.

    Each week holds its future draws and prices as columns. They are exploded into pairs only after the last
    shuffle, in the aggregation stage, so each week is shuffled as one row regardless of the number of lags.
    """
    star = Star.load(spark, data_dir)
    lags = range(max_lag + 1)
    price_leads = build_weekly_leads(
        star.price_weeks(), "benchmark_key", "week_end", "price", max_lag
    )
    weeks = star.region_weeks(price_leads)
    draw_leads = (
        value_at_day_offset("draw", date_window("week_end", "region_key"), 7 * lag)
        for lag in lags
    )
    lead_values = array(*draw_leads, *(f"price_{lag}" for lag in lags))
    with_leads = weeks.withColumn("draw", col("draw").cast("double")).withColumn(
        "later", lead_values
    )
    pairs = with_leads.select(
        "region_key", "degree_days", posexplode("later").alias("slot", "value")
    ).dropna()
    lead_index = col("slot")
    correlations = pairs.groupBy("region_key", lead_index).agg(
        when(lead_index < len(lags), "draw").otherwise("price").alias("target"),
        (lead_index % len(lags)).alias("lag_weeks"),
        count("*").alias("pairs"),
        pearson("degree_days", "value").alias("correlation"),
    )
    return correlations.filter("pairs >= 3").drop("slot")


def rolling_correlation(
    spark: SparkSession, data_dir: str, *, weeks: int = 52, min_pairs: int = 26
) -> DataFrame:
    """Correlate degree days with draws over trailing windows of calendar weeks to track changes over time.

    Returns one row per region and Friday with at least ``min_pairs`` pairs in the trailing ``weeks``. A missing week
    reduces the sample size rather than extending the window, and no row depends on future data.
    """
    samples = Star.load(spark, data_dir).samples().withColumnRenamed("week_end", "date")
    correlations = with_trailing_correlation(
        samples, "region_key", "date", "degree_days", "draw", 7 * weeks
    )
    return correlations.filter(col("pairs") >= min_pairs).select(
        "region_key", "date", "pairs", "correlation"
    )
