"""Distributed row numbering for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from coldspot.operators.joins import broadcast_if_small
from coldspot.runtime import checkpoint


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. ``keys`` must be non-null and ``order_by`` free of ties.

    Range partitioning splits the rows into balanced, sorted partitions that are counted separately. Only those
    counts, one per partition and key, go through a window. The checkpoint keeps partitions stable across task retries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = checkpoint(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (running_count - col("_last")).alias("_shift")
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
