"""Helpers used between the shuffles of a corpus job: checkpointing and joining per-key aggregates back to rows."""

from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, struct

from coldspot.operators.joins import (
    decoded_bytes,
    find_hot_keys_from_counts,
    salted_join,
)
from coldspot.runtime import (
    broadcast_threshold,
    checkpoint_with_metrics,
    estimated_bytes,
    session_settings,
)

# Spark's minimum scan split size. Inputs with less than this per core leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each action in this context finishes, since they can be as large as the corpus."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_with_summary(df: DataFrame, summary: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` to the shared directory, compute a small ``summary`` aggregate, and clean up shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return checkpoint_with_metrics(df, summary)


def store(df: DataFrame) -> DataFrame:
    return checkpoint_with_summary(df, count("*"))[0]


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it is too small for its scan to use all cores; otherwise return it as is."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key)
        if estimated_bytes(df) < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def join_key_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner", *, salt_by: str
) -> DataFrame:
    """Join ``df`` to ``totals``, which has one row per ``key`` with that key's row ``count``.

    Use this instead of a window partitioned by the key. The totals are broadcast if their measured size is within
    the session's broadcast threshold. Otherwise, the counts determine which hot keys to salt and their salt factors.
    """
    totals, (row_count, size_bytes) = checkpoint_with_summary(
        totals, struct(F.sum("count"), decoded_bytes(totals))
    )
    if (size_bytes or 0) <= broadcast_threshold(df.sparkSession):
        return df.join(broadcast(totals.drop("count")), key, how)
    hot_keys = find_hot_keys_from_counts(totals, key, row_count or 0)
    return salted_join(
        df, totals.drop("count"), [key], how, hot=hot_keys, salt_by=salt_by
    )
