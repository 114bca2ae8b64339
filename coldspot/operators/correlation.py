"""Trailing-window correlation with a per-row cost that is nearly independent of the window length."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    first,
    floor,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    var_pop,
    when,
)

from coldspot.functions.stats import correlation_from_covariance
from coldspot.operators.timeseries import date_window


def with_trailing_correlation(
    df: DataFrame, key: str, date_col: str, x: str, y: str, days: int
) -> DataFrame:
    """Add the count (``pairs``) and ``correlation`` of non-null ``x`` and ``y`` over the ``days`` ending at each row.

    Spark recomputes a sliding frame for every row. To avoid that, dates are bucketed into blocks of the window
    length, and each window merges two running aggregates: a suffix of one block and a prefix of the next.
    Values are never subtracted from an aggregate, so an outlier causes no rounding error after it leaves the window.
    """
    block_window = Window.partitionBy(key, "_block")
    with_block = df.withColumn("_block", floor(unix_date(date_col) / days))
    with_suffix = with_block.withColumn(
        "_tail", _cumulative_moments(x, y, block_window.orderBy(desc(date_col)))
    )
    with_prefix = with_suffix.withColumn(
        "_head", _cumulative_moments(x, y, block_window.orderBy(date_col))
    )
    earliest_suffix = first("_tail").over(
        date_window(date_col, key).rangeBetween(1 - days, 0)
    )
    with_moments = with_prefix.withColumn("_tail", earliest_suffix)

    prefix = col("_head")
    suffix = when(col("_tail.block") < col("_block"), col("_tail"))
    n_pairs = prefix["n"] + coalesce(suffix["n"], lit(0))

    def comoment(a: str, b: str) -> Column:
        correction = (
            (prefix[a] - suffix[a])
            * (prefix[b] - suffix[b])
            * prefix["n"]
            * suffix["n"]
            / n_pairs
        )
        return prefix[a + b] + coalesce(suffix[a + b] + correction, lit(0.0))

    def has_variance(variable: str) -> Column:
        min_field = f"low_{variable}"
        max_field = f"high_{variable}"
        return least(prefix[min_field], suffix[min_field]) < greatest(
            prefix[max_field], suffix[max_field]
        )

    correlation = correlation_from_covariance(
        comoment("x", "y"), comoment("x", "x"), comoment("y", "y")
    )
    return with_moments.select(
        *df.columns,
        n_pairs.cast("int").alias("pairs"),
        when(has_variance("x") & has_variance("y"), correlation).alias("correlation"),
    )


def _cumulative_moments(x: str, y: str, window_spec: WindowSpec) -> Column:
    """Return a struct of the running count, means, minima, maxima and centred sums of products."""
    basic_stats = dict(
        x=avg(x),
        y=avg(y),
        low_x=F.min(x),
        high_x=F.max(x),
        low_y=F.min(y),
        high_y=F.max(y),
    )
    central_moments = dict(xx=var_pop(x), yy=var_pop(y), xy=covar_pop(x, y))
    n = count("*").over(window_spec)
    return struct(
        col("_block").alias("block"),
        n.alias("n"),
        *(agg.over(window_spec).alias(name) for name, agg in basic_stats.items()),
        *(
            (agg.over(window_spec) * n).alias(name)
            for name, agg in central_moments.items()
        ),
    )
