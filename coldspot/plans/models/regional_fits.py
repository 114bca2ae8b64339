"""Models fitted separately for every region."""

import logging
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from coldspot.functions.stats import clamp, varies
from coldspot.operators.fitting import (
    FitFn,
    bootstrap_correlation,
    fit_series,
    fit_lad_regression,
)
from coldspot.settings import HOLDOUT_START
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Two predictors are treated as collinear above this squared correlation, as their effects cannot be separated.
COLLINEARITY_THRESHOLD = 0.999999


def robust_draw_sensitivity(
    spark: SparkSession, data_dir: str, *, min_weeks: int = 10
) -> DataFrame:
    """Estimate each region's storage draw per degree day with least absolute deviations (LAD) regression.

    One mistyped storage reading produces two outlier draws, which would skew least squares but not LAD.
    """
    samples = Star.load(spark, data_dir).samples()
    fits = _fit_draws(
        samples,
        lambda _, x, y: fit_lad_regression(x, y),
        "intercept",
        "slope",
        "abs_error",
    )
    return fits.filter((col("weeks") >= min_weeks) & col("slope").isNotNull())


def correlation_intervals(
    spark: SparkSession, data_dir: str, *, min_weeks: int = 30, resamples: int = 1000
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each region's correlation of degree days with storage draws.

    Resampling is seeded with the region key, so results are deterministic across reruns and task retries.
    """

    def fit(region_key: int, x: np.ndarray, y: np.ndarray) -> tuple:
        return bootstrap_correlation(x, y, resamples, seed=region_key)

    intervals = _fit_draws(
        Star.load(spark, data_dir).samples(), fit, "correlation", "low", "high"
    )
    return intervals.filter(
        (col("weeks") >= min_weeks) & col("correlation").isNotNull()
    )


def draw_price_regression(
    spark: SparkSession, data_dir: str, *, min_weeks: int = 10
) -> DataFrame:
    """Regress the benchmark's weekly price change on each region's degree days and storage draw.

    With two predictors the normal equations have a closed form, so one aggregation fits all regions. The
    coefficients are null where a variable is constant or the predictors are collinear.
    """
    demand = "degree_days"
    draw = "draw"
    price_change = "price_change"
    demand_var = var_pop(demand)
    draw_var = var_pop(draw)
    predictor_cov = covar_pop(demand, draw)
    demand_cov = covar_pop(demand, price_change)
    draw_cov = covar_pop(draw, price_change)
    all_vary = varies(demand) & varies(draw) & varies(price_change)
    not_collinear = predictor_cov**2 <= COLLINEARITY_THRESHOLD * demand_var * draw_var
    determinant = when(
        all_vary & not_collinear, demand_var * draw_var - predictor_cov**2
    )
    demand_slope = try_divide(
        demand_cov * draw_var - draw_cov * predictor_cov, determinant
    )
    draw_slope = try_divide(
        draw_cov * demand_var - demand_cov * predictor_cov, determinant
    )
    r_squared = try_divide(
        demand_slope * demand_cov + draw_slope * draw_cov, var_pop(price_change)
    )
    by_region = Star.load(spark, data_dir).samples(price_change).groupBy("region_key")
    fits = by_region.agg(
        count("*").alias("weeks"),
        (avg(price_change) - demand_slope * avg(demand) - draw_slope * avg(draw)).alias(
            "intercept"
        ),
        demand_slope.alias("demand_slope"),
        draw_slope.alias("draw_slope"),
        r_squared.alias("r_squared"),
    )
    eligible_fits = fits.filter(col("weeks") >= min_weeks)
    return eligible_fits.withColumn("r_squared", clamp(col("r_squared"), 0.0, 1.0))


def storage_draw_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    min_weeks: int = 52,
) -> DataFrame:
    """Predict each holdout week's storage draw from its degree days, which are available days earlier.

    A LAD regression is fitted per region on the weeks before ``holdout_start``, with their median draw as the
    baseline. The median absolute errors of both are logged and written to ``storage_draw_forecast_errors``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    train_samples = Star(warehouse).samples().filter(col("week_end") < holdout_start)
    # The first holdout draw needs the previous week's storage level.
    holdout_samples = Star(
        warehouse, since=holdout_start - timedelta(weeks=1)
    ).samples()

    def fit(_: int, x: np.ndarray, y: np.ndarray) -> tuple:
        intercept, slope, _ = fit_lad_regression(x, y)
        return intercept, slope or 0.0, np.median(y)

    models = _fit_draws(train_samples, fit, "intercept", "slope", "baseline_draw")
    with_models = holdout_samples.join(
        models.filter(col("weeks") >= min_weeks).hint("shuffle_hash"), "region_key"
    )
    forecast = warehouse.publish(
        "storage_draw_forecast",
        with_models.select(
            "region_key",
            col("week_end").alias("date"),
            col("draw").cast("double").alias("actual_draw"),
            "baseline_draw",
            (col("intercept") + col("slope") * col("degree_days")).alias(
                "predicted_draw"
            ),
        ),
    )
    median_errors = (
        percentile_approx(F.abs(col(f"{name}_draw") - col("actual_draw")), 0.5).alias(
            f"{name}_error"
        )
        for name in ("predicted", "baseline")
    )
    errors = forecast.agg(count("*").alias("weeks"), *median_errors)
    report = warehouse.publish("storage_draw_forecast_errors", errors)
    log.info("median draw errors: %s", report.first())
    return forecast


def _fit_draws(samples: DataFrame, fit_fn: FitFn, *result_cols: str) -> DataFrame:
    return fit_series(
        samples, "region_key", "week_end", "degree_days", "draw", fit_fn, *result_cols
    )
