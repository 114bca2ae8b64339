"""Grid search for correlations among degree days, storage draws and prices, corrected for multiple testing."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atanh,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    signum,
    sqrt,
    struct,
    unix_date,
    when,
)

from coldspot.functions.dates import in_winter
from coldspot.functions.stats import clamp, pair_sums, pooled_pearson
from coldspot.operators.timeseries import value_at_day_offset, date_window
from coldspot.runtime import checkpoint_with_metrics, parallel_tasks
from coldspot.settings import HOLDOUT_START
from coldspot.sources.star import Star

VARIABLES = ("degree_days", "draw", "price")
VARIABLE_PAIRS = (("degree_days", "draw"), ("degree_days", "price"), ("draw", "price"))
TRANSFORMATIONS = ("level", "clipped_level", "weekly_change", "seasonal_anomaly")
SEASONS = ("all_year", "winter", "summer")

# All (predictor, response, transformation) combinations. The trial column indexes this list until the final select.
SEARCH_GRID = [
    (*pair, transformation)
    for pair in VARIABLE_PAIRS
    for transformation in TRANSFORMATIONS
]

# Levels are clipped this many interquartile ranges beyond the quartiles, to limit the effect of data entry errors.
OUTLIER_FENCE_FACTOR = 3
# The year is split into this many bins. The seasonal baseline is a linear fit within each bin that has enough weeks.
SEASONAL_BINS = 24
MIN_WEEKS_PER_BIN = 4
DAYS_PER_YEAR = 365.2425


def relationship_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    max_lag: int = 4,
    significance: float = 0.05,
    min_train_weeks: int = 26,
    min_test_weeks: int = 10,
) -> DataFrame:
    """Search each region's variable pairs, transformations, lags and seasons for correlations that hold out of sample.

    A candidate is returned if it is significant before ``holdout_start``, after a Bonferroni correction across
    all candidates and regions. ``holds`` is true if the holdout correlation has the same sign and is significant
    on its own. Both tests reduce the effective sample size when the two series are autocorrelated.
    ``region_rank`` orders by ``holds``, then by the weaker of the train and test correlations, both descending.
    """
    scored = _score_candidates(
        _aggregate_pair_sums(
            _build_weekly_features(Star.load(spark, data_dir), holdout_start), max_lag
        )
    )
    has_enough_weeks = (col("train_weeks") >= min_train_weeks) & (
        col("test_weeks") >= min_test_weeks
    )
    candidates, candidate_count = checkpoint_with_metrics(
        scored.filter(has_enough_weeks), count("*")
    )
    inv_cdf = NormalDist().inv_cdf
    significant = candidates.filter(
        F.abs("train_z") >= -inv_cdf(significance / max(candidate_count, 1) / 2)
    )
    holds = coalesce(
        signum("train_z") * col("test_z") >= inv_cdf(1 - significance), lit(False)
    )
    strength = F.round(least(F.abs("train_correlation"), F.abs("test_correlation")), 9)
    rank_window = Window.partitionBy("region_key").orderBy(
        holds.desc(), strength.desc(), "trial", "lag_weeks", "season"
    )
    trial_params = lit([list(params) for params in SEARCH_GRID])[col("trial")]
    return significant.select(
        "region_key",
        *(
            trial_params[i].alias(name)
            for i, name in enumerate(("predictor", "response", "transformation"))
        ),
        *significant.drop("region_key", "trial").columns,
        holds.alias("holds"),
        row_number().over(rank_window).alias("region_rank"),
    )


def _build_weekly_features(star: Star, holdout_start: date) -> DataFrame:
    """Return each region's weekly rows, with every transformation of every variable in the ``now`` struct.

    Outlier fences, means and seasonal baselines use training weeks only. Levels are also mean-centred, which does
    not affect correlations. A constant baseline per bin would leave the seasonal trend in every variable and cause
    spurious correlations, so the baseline is piecewise linear.
    """
    with_prices = star.with_prices(star.region_weeks(), "price", how="left").select(
        "region_key",
        "week_end",
        (col("week_end") < holdout_start).alias("training"),
        *(col(name).cast("double") for name in VARIABLES),
    )
    weeks = with_prices.repartition(parallel_tasks(star.warehouse.spark), "region_key")
    phase = pmod(unix_date("week_end") / DAYS_PER_YEAR, lit(1.0)) * SEASONAL_BINS
    region_window = Window.partitionBy("region_key")
    bin_window = Window.partitionBy("region_key", "stretch")

    def compute_training_stats(name: str) -> Column:
        train_value = _training_value(name)
        slope = regr_slope(train_value, "phase").over(bin_window)
        baseline = regr_intercept(train_value, "phase").over(bin_window) + slope * col(
            "phase"
        )
        return struct(
            avg(train_value).over(region_window).alias("mean"),
            percentile(train_value, [0.25, 0.75])
            .over(region_window)
            .alias("quartiles"),
            when(
                count(train_value).over(bin_window) >= MIN_WEEKS_PER_BIN, baseline
            ).alias("normal"),
        )

    def build_features(name: str) -> list[Column]:
        value, stats = col(name), col(f"usual_{name}")
        q1 = stats["quartiles"][0]
        q3 = stats["quartiles"][1]
        features = (
            value - stats["mean"],
            clamp(
                value,
                q1 - OUTLIER_FENCE_FACTOR * (q3 - q1),
                q3 + OUTLIER_FENCE_FACTOR * (q3 - q1),
            )
            - stats["mean"],
            value
            - value_at_day_offset(name, date_window("week_end", "region_key"), -7),
            value - stats["normal"],
        )
        return [
            column.alias(f"{name}_{suffix}")
            for suffix, column in zip(TRANSFORMATIONS, features, strict=True)
        ]

    binned = weeks.withColumns({"phase": phase, "stretch": floor(phase)})
    with_stats = binned.withColumns(
        {f"usual_{name}": compute_training_stats(name) for name in VARIABLES}
    )
    return with_stats.withColumn(
        "now",
        struct(*(feature for name in VARIABLES for feature in build_features(name))),
    )


def _aggregate_pair_sums(weeks: DataFrame, max_lag: int) -> DataFrame:
    """Aggregate the sums needed for the correlation at each lag and for each variable's lag-1 autocorrelation.

    Rows are grouped by region, trial, train/test split and winter/summer. The input is already partitioned
    by region, so the aggregation needs no shuffle.
    """
    region_window = date_window("week_end", "region_key")
    lags = {
        f"lag_{lag}": value_at_day_offset("now", region_window, -7 * lag)
        for lag in range(1, max(max_lag, 1) + 1)
    }

    def build_trial_values(
        predictor: str, response: str, transformation: str
    ) -> Column:
        xs = (
            col(name)[f"{predictor}_{transformation}"].alias(f"x{lag}")
            for lag, name in enumerate(["now", *lags])
        )
        ys = (
            col(name)[f"{response}_{transformation}"].alias(f"y{lag}")
            for lag, name in enumerate(["now", "lag_1"])
        )
        return struct(*xs, *ys)

    trials = posexplode(
        array(*(build_trial_values(*trial) for trial in SEARCH_GRID))
    ).alias("trial", "values")
    exploded = weeks.withColumns(lags).select(
        "region_key", "training", in_winter("week_end").alias("winter"), trials
    )
    values = col("values")
    return exploded.groupBy("region_key", "trial", "training", "winter").agg(
        array(
            *(pair_sums(values[f"x{lag}"], values["y0"]) for lag in range(max_lag + 1))
        ).alias("lags"),
        pair_sums(values["x0"], values["x1"]).alias("x_memory"),
        pair_sums(values["y0"], values["y1"]).alias("y_memory"),
    )


def _score_candidates(partial_sums: DataFrame) -> DataFrame:
    """Compute each candidate's week count, correlation and Fisher z-score for the train and test splits.

    Bartlett's formula gives the effective sample size from the two autocorrelations. For seasonal anomalies, the
    training split loses two degrees of freedom per bin to the baseline's slope and intercept.
    """
    all_year, winter, summer = SEASONS
    seasons = array(lit(all_year), when(col("winter"), winter).otherwise(summer))
    by_lag = partial_sums.select("*", posexplode("lags").alias("lag_weeks", "sums"))
    split_sums = {
        "train": _training_value("sums"),
        "test": when(~col("training"), col("sums")),
    }
    grouped = by_lag.withColumn("season", explode(seasons)).groupBy(
        "region_key", "trial", "lag_weeks", "season"
    )
    candidates = grouped.agg(
        *(
            F.sum(sums["n"]).alias(f"{split}_weeks")
            for split, sums in split_sums.items()
        ),
        *(
            pooled_pearson(sums).alias(f"{split}_correlation")
            for split, sums in split_sums.items()
        ),
        (
            pooled_pearson(_training_value("x_memory"))
            * pooled_pearson(_training_value("y_memory"))
        ).alias("memory"),
    )
    autocorr_product = greatest("memory", lit(0.0))
    is_anomaly = col("trial").isin(
        [i for i, trial in enumerate(SEARCH_GRID) if "seasonal_anomaly" in trial]
    )
    num_params = {"train": when(is_anomaly, 2 * SEASONAL_BINS).otherwise(0), "test": 0}

    def fisher_z(split: str) -> Column:
        effective_n = (
            (col(f"{split}_weeks") - num_params[split])
            * (1 - autocorr_product)
            / (1 + autocorr_product)
        )
        correlation = clamp(col(f"{split}_correlation"), -0.999999, 0.999999)
        return atanh(correlation) * sqrt(greatest(effective_n - 3, lit(0.0)))

    return candidates.withColumns(
        {f"{split}_z": fisher_z(split) for split in split_sums}
    ).drop("memory")


def _training_value(name: str) -> Column:
    return when(col("training"), col(name))
