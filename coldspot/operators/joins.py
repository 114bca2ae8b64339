"""Joins that broadcast after a size check and salt hot keys when a table is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from coldspot.runtime import (
    broadcast_threshold,
    checkpoint_with_metrics,
    estimated_bytes,
    shuffle_partitions,
)

# Hot keys are split into slices of 1/N of the average rows per task, so that hash partitioning can balance them.
SLICES_PER_TASK = 8
# Upper bound on Parquet compression for a keyed table. Files this far below the threshold need no decoded size check.
MAX_COMPRESSION_RATIO = 32
# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 1%.
BLOOM_KEYS_PER_WORD = 5
BLOOM_BITS_PER_KEY = 5
# Caps the filter's broadcast size. Beyond this, more keys share a word and the false positive rate increases.
MOST_FILTER_WORDS = 1 << 20

SALT_COLUMN = "_salt"


def is_small_on_disk(table: DataFrame) -> bool:
    """Return whether a table's on-disk size is within the broadcast threshold. Useful for choosing join order."""
    return estimated_bytes(table) <= broadcast_threshold(table.sparkSession)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's decoded size is within the session's broadcast threshold."""
    if _fits_broadcast_worst_case(table) or not is_small_on_disk(table):
        return _fits_broadcast_worst_case(table)
    return (table.agg(decoded_bytes(table)).first()[0] or 0) <= broadcast_threshold(
        table.sparkSession
    )


def decoded_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates decoded size from the byte length of each row cast to a string."""
    return F.sum(octet_length(struct(*rows.columns).cast("string")))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a size-based join hint to a DataFrame that is usually much smaller than its source tables.

    Adaptive query execution only learns the size after shuffling the large side; measuring first avoids that
    shuffle. A side that turns out large gets a sort-merge hint, so that the other side is never broadcast
    just because it compresses well.
    """
    if _fits_broadcast_worst_case(rows):
        return broadcast(rows)
    rows, size_bytes = checkpoint_with_metrics(rows, decoded_bytes(rows))
    return rows.hint(
        "broadcast"
        if (size_bytes or 0) <= broadcast_threshold(rows.sparkSession)
        else "merge"
    )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Keep rows whose ``key`` is among the ``num_keys`` rows of ``keys_df``, plus a few false positives.

    The Bloom filter does not shuffle ``rows``. Apply it before an exact join to avoid shuffling wide, unmatched
    rows. ``key`` must have the same type on both sides.
    """
    num_words = min(num_keys // BLOOM_KEYS_PER_WORD + 1, MOST_FILTER_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words))
    bit_exprs = (
        f"shiftleft(1L, int(pmod(xxhash64(`{key}`, {n}), 64)))"
        for n in range(BLOOM_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.filter(col(key).isNotNull()).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )


def join_with_partitions(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, tasks: int | None
) -> DataFrame:
    """Join using ``tasks`` partitions if a shuffle is needed. None uses the session default."""
    if tasks and not is_small_on_disk(table):
        rows = rows.repartition(tasks, *on)
        table = table.repartition(tasks, *on)
    return rows.join(table, list(on), how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    counted_in: DataFrame | None = None,
    tasks: int | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Inner or left join to a smaller lookup table, where ``rows`` may be skewed on the first join key.

    A lookup table within the broadcast threshold is broadcast. Otherwise, rows with a hot key are salted by
    hashing ``salt_by``, and only the lookup rows for those keys are replicated. Pass ``counted_in`` to detect hot
    keys from another DataFrame if ``rows`` is streaming or expensive to recompute. With ``keep_salt``, the result
    includes ``SALT_COLUMN``, so an aggregation whose keys include it and ``on`` reuses the join's shuffle.
    """
    if fits_broadcast(lookup):
        joined = rows.join(broadcast(lookup), list(on), how)
        return joined.withColumn(SALT_COLUMN, lit(0)) if keep_salt else joined
    hot_keys = find_hot_keys(rows if counted_in is None else counted_in, on[0])
    return salted_join(
        rows,
        lookup,
        on,
        how,
        hot=hot_keys,
        salt_by=salt_by,
        tasks=tasks,
        keep_salt=keep_salt,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot: DataFrame,
    salt_by: str,
    tasks: int | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Inner or left join, salting each key in the small ``hot`` DataFrame across its ``salts`` buckets."""
    key, hot = on[0], broadcast(hot)
    num_salts = coalesce("salts", lit(1))
    # Null keys never match, so their rows can go to any partition.
    salt = when(col(key).isNull(), col(SALT_COLUMN)).otherwise(
        pmod(SALT_COLUMN, num_salts)
    )
    salted = (
        rows.withColumn(SALT_COLUMN, F.hash(salt_by))
        .join(hot, key, "left")
        .withColumn(SALT_COLUMN, salt)
    )
    replicated = lookup.join(hot, key, "left").withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    joined = join_with_partitions(
        salted.drop("salts"), replicated.drop("salts"), [*on, SALT_COLUMN], how, tasks
    )
    return joined if keep_salt else joined.drop(SALT_COLUMN)


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys whose row count exceeds one slice, with the number of slices each needs as ``salts``.

    There cannot be more hot keys than slices, so the result is always safe to broadcast.
    """
    key_counts, total_rows = checkpoint_with_metrics(
        rows.groupBy(key).count(), F.sum("count")
    )
    return find_hot_keys_from_counts(key_counts, key, total_rows or 0)


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: str, total_rows: int
) -> DataFrame:
    """Like ``find_hot_keys``, but using a precomputed ``count`` per key that sums to ``total_rows``."""
    num_slices = SLICES_PER_TASK * shuffle_partitions(key_counts.sparkSession)
    slice_size = max(total_rows / num_slices, 1)
    return key_counts.select(
        key, ceil(col("count") / slice_size).cast("int").alias("salts")
    ).filter("salts > 1")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    other_keys = other.select(struct(*key).alias("_taken"))
    return rows.join(other_keys, struct(*key) == col("_taken"), "left_anti")


def _fits_broadcast_worst_case(table: DataFrame) -> bool:
    return estimated_bytes(table) * MAX_COMPRESSION_RATIO <= broadcast_threshold(
        table.sparkSession
    )
