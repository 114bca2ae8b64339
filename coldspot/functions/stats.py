"""Correlation and rank expressions that return null when undefined, instead of numerical noise or an error."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    least,
    lit,
    rank,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

# A variance below this fraction of the mean square is treated as floating-point error in the raw sums.
_ROUNDING_NOISE = 1e-10


def varies(value: Column | str) -> Column:
    """Aggregate: check whether a column is non-constant. A floating-point variance is too imprecise for this."""
    return F.min(value) < F.max(value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def correlation_from_covariance(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    return clamp(try_divide(covariance, sqrt(x_variance * y_variance)), -1.0, 1.0)


def pearson(x: Column | str, y: Column | str, min_pairs: int = 3) -> Column:
    """Aggregate: compute the Pearson correlation of two columns that are null in the same rows.

    Returns null for too few pairs or a constant column, where ``corr`` raises in ANSI mode.
    """
    is_defined = (count(x) >= min_pairs) & varies(x) & varies(y)
    return when(
        is_defined, correlation_from_covariance(covar_pop(x, y), var_pop(x), var_pop(y))
    )


def pair_sums(x: Column, y: Column) -> Column:
    """Aggregate: compute the count ``n`` and partial sums of the non-null pairs, for ``pooled_pearson``.

    Raw sums are cheap and can be re-aggregated, but are numerically stable only for values centred near zero.
    """
    is_complete = x.isNotNull() & y.isNotNull()
    terms = dict(n=lit(1), x=x, y=y, xx=x * x, yy=y * y, xy=x * y)
    return struct(
        *(F.sum(when(is_complete, term)).alias(name) for name, term in terms.items())
    )


def pooled_pearson(sums: Column) -> Column:
    """Aggregate: compute the overall Pearson correlation from multiple rows of ``pair_sums``."""
    n, x, y, xx, yy, xy = (
        F.sum(sums[name]) for name in ("n", "x", "y", "xx", "yy", "xy")
    )

    def sum_squared_deviations(total: Column, sum_squares: Column) -> Column:
        centred = sum_squares - total * total / n
        return when(centred > sum_squares * _ROUNDING_NOISE, centred)

    return correlation_from_covariance(
        xy - x * y / n, sum_squared_deviations(x, xx), sum_squared_deviations(y, yy)
    )


def mean_rank(value_col: str, partition_col: str) -> Column:
    """Rank ``value_col`` in ascending order within ``partition_col``, giving ties their average rank."""
    window = Window.partitionBy(partition_col).orderBy(value_col)
    return (rank().over(window) + count("*").over(window)) / 2
