"""Deduplication with an explicit ordering that decides which row to keep."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, with nulls sorted first.

    Uses an aggregate instead of a window function, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("winner")).select(*keys, "winner.*")
