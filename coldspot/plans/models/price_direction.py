"""Classification of a benchmark's weekly price direction from weather and storage features."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, floor, lit, try_divide

from coldspot.functions.stats import clamp
from coldspot.operators.timeseries import value_at_day_offset, date_window
from coldspot.runtime import checkpoint, literal_rows
from coldspot.settings import HOLDOUT_START
from coldspot.sources.star import Star
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DEGREE_DAYS, Table

log = logging.getLogger(__name__)

MARKET_WEEK_KEY = ["benchmark_key", "week_end"]
FEATURES = ("demand", "demand_change", "draw_change", "last_return", "trend_gap")
# Relative changes are clipped to this magnitude so that data entry errors and price spikes do not dominate the fit.
MAX_RELATIVE_CHANGE = 0.3
TREND_WEEKS = 8
SCORE_BINS = 10_000

CLASSIFIER_SCORE = Table(
    "price_move_classifier_score", dict(weeks="bigint", area_under_roc="double")
)


def price_move_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability that a benchmark's mean price rose, for each week from ``holdout_start`` on.

    A single logistic regression is trained on the earlier weeks of all markets. Its features use the current week's
    weather and storage but only lagged prices. The holdout ROC AUC is logged and written to the
    ``price_move_classifier_score`` table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    samples = checkpoint(_build_samples(Star(warehouse)))
    is_holdout = col("week_end") >= holdout_start
    # Distributed floating-point sums vary slightly between runs; round to keep the output reproducible.
    probability = F.round(_train(samples.filter(~is_holdout)), 8).alias("probability")
    predictions = samples.filter(is_holdout).select(
        "benchmark_key", "week_end", "rose", probability
    )
    metrics = _compute_auc(predictions)
    log.info("price direction on held-out weeks: %s", metrics)
    warehouse.replace(
        CLASSIFIER_SCORE, literal_rows(spark, CLASSIFIER_SCORE, [metrics])
    )
    return predictions


def _build_samples(star: Star) -> DataFrame:
    """Build one row per benchmark and week that has degree days and a price change. Null features become zero."""
    region_window = date_window("week_end", "region_key")
    region_features = star.region_weeks().withColumns(
        {
            "demand_change": col("degree_days").cast("double")
            - value_at_day_offset("degree_days", region_window, -7),
            "draw_change": col("draw") - value_at_day_offset("draw", region_window, -7),
        }
    )
    with_benchmarks = region_features.join(star.benchmarks(), "region_key")
    by_market = star.deal(with_benchmarks, [DEGREE_DAYS], *MARKET_WEEK_KEY).groupBy(
        MARKET_WEEK_KEY
    )
    market_features = by_market.agg(
        avg("degree_days").alias("demand"),
        avg("demand_change").alias("demand_change"),
        avg(_clipped_relative_change("draw_change", "previous_total")).alias(
            "draw_change"
        ),
    )
    benchmark_window = date_window("week_end", "benchmark_key")
    price_history = star.price_weeks().withColumns(
        {
            "previous": value_at_day_offset("price", benchmark_window, -7),
            "previous_change": value_at_day_offset(
                "price_change", benchmark_window, -7
            ),
            "trend": avg("price").over(
                benchmark_window.rangeBetween(-7 * TREND_WEEKS, -7)
            ),
        }
    )
    price_features = price_history.withColumn(
        "above_trend", col("previous") - col("trend")
    ).select(
        "benchmark_key",
        "week_end",
        (col("price_change") > 0).alias("rose"),
        _clipped_relative_change("previous_change", "previous").alias("last_return"),
        _clipped_relative_change("above_trend", "trend").alias("trend_gap"),
    )
    samples = market_features.join(price_features, MARKET_WEEK_KEY).dropna(
        subset=["demand", "rose"]
    )
    return samples.fillna(0.0, list(FEATURES))


def _clipped_relative_change(change_col: str, base_col: str) -> Column:
    ratio = try_divide(
        col(change_col).cast("double"), F.abs(col(base_col).cast("double"))
    )
    return clamp(ratio, -MAX_RELATIVE_CHANGE, MAX_RELATIVE_CHANGE)


def _train(train_samples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if either class is missing."""
    sample_count, positives = train_samples.agg(count("*"), count_if("rose")).first()
    if positives in (0, sample_count):
        return lit((positives + 1) / (sample_count + 2))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_samples)
    model = LogisticRegression(regParam=0.01).fit(
        assembled.withColumn("label", col("rose").cast("double"))
    )
    margin = model.intercept + sum(
        col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-margin))


def _compute_auc(predictions: DataFrame) -> dict:
    """Compute the ROC AUC from a fine-grained histogram of the probabilities, avoiding a global sort."""
    by_bin = predictions.groupBy(floor(col("probability") * SCORE_BINS))
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(
        by_bin.agg(count_if("rose"), count_if(~col("rose"))).collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"weeks": positives + negatives, "area_under_roc": auc}
