"""SCD Type 2 history: collapse ordered records into versions with validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    lag,
    lead,
    row_number,
    struct,
)

from coldspot.operators.crowding import CROWDED_ABOVE, route_skewed_keys
from coldspot.operators.numbering import with_row_number


def build_version_history(
    records: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    skew_threshold: int = CROWDED_ABOVE,
) -> DataFrame:
    """Return one row per consecutive run of equal ``value`` within a key, ordered by ``time_col`` and ``id_col``.

    The result has the keys, ``version_no``, ``value``, ``valid_from``, ``valid_to`` and ``records``. Duplicate
    records are counted once. Skewed keys are processed with joins instead of a window.
    """
    version_starts = route_skewed_keys(
        records,
        keys,
        ordinary=lambda df: _version_starts_by_window(df, keys, time_col, id_col),
        crowded=lambda df: _version_starts_by_join(df, keys, time_col, id_col),
        crowded_above=skew_threshold,
    )
    end_position = coalesce(col("next.place"), col("places") + 1)
    return version_starts.select(
        *keys,
        col("version_no").cast("int"),
        "value",
        col(time_col).alias("valid_from"),
        col("next")[time_col].alias("valid_to"),
        (end_position - col("place")).cast("bigint").alias("records"),
    )


def _version_starts_by_window(
    records: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Return each version's first record with its position, the next version's start and the key's record count."""
    key_window = Window.partitionBy(*keys)
    window = key_window.orderBy(time_col, id_col)
    is_new_version = (row_number().over(window) == 1) | ~col("value").eqNullSafe(
        lag("value").over(window)
    )
    numbered = records.withColumns(
        {"place": dense_rank().over(window), "changes": is_new_version}
    )
    version_starts = (
        numbered.withColumn("places", F.max("place").over(key_window))
        .filter("changes")
        .drop("changes")
    )
    return version_starts.withColumns(
        {
            "version_no": row_number().over(window),
            "next": lead(struct("place", time_col)).over(window),
        }
    )


def _version_starts_by_join(
    records: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Like ``_version_starts_by_window``, but find adjacent rows by self-joining on row numbers, unique per key."""
    numbered = with_row_number(records.distinct(), keys, [time_col, id_col], "place")
    previous = numbered.select(
        *keys, (col("place") + 1).alias("place"), col("value").alias("before")
    )
    is_new_version = (col("place") == 1) | ~col("value").eqNullSafe(col("before"))
    version_starts = (
        numbered.join(previous, [*keys, "place"], "left")
        .filter(is_new_version)
        .drop("before")
    )
    version_starts = with_row_number(version_starts, keys, ["place"], "version_no")
    next_starts = version_starts.select(
        *keys,
        (col("version_no") - 1).alias("version_no"),
        struct("place", time_col).alias("next"),
    )
    latest_versions = version_starts.groupBy(*keys).agg(
        F.max("version_no").alias("version_no")
    )
    record_counts = latest_versions.join(
        numbered.groupBy(*keys).agg(F.max("place").alias("places")), list(keys)
    )
    join_keys = [*keys, "version_no"]
    return version_starts.join(next_starts, join_keys, "left").join(
        record_counts, join_keys, "left"
    )
