"""Sort-based exact deduplication that compares full contents, so hash collisions cannot cause false matches."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    first,
    lag,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from coldspot.llm.corpus import text_or_empty
from coldspot.llm.stages import store
from coldspot.operators.joins import find_hot_keys

# Texts sort by prefix, then hash, then full content. Partition boundaries are sampled from the first two, so they
# stay small regardless of text length, and a header shared by many texts does not skew one partition.
PREFIX_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group equal texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    The normalised texts are range-partitioned and sorted within each partition, and every text is compared in full
    with the previous one. Heavily duplicated texts are salted across several partitions; the first rows of those
    partial groups are then sorted and compared in a second pass.

    Null texts are treated as empty. Exactly one row per group is ``kept``, even with duplicate rows, and a null id
    is kept only if the group has no other id. Other columns are ignored. Empty input returns an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keep_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    content = (normalise(text_or_empty()) if normalise else text_or_empty()).cast(
        "binary"
    )
    texts = docs.select("doc_id", content.alias("content")).withColumns(
        {
            "leading": substring("content", 1, PREFIX_BYTES),
            "hash": xxhash64("content"),
            "size": lit(1),
        }
    )

    salted = texts.join(broadcast(find_hot_keys(texts, "hash")), "hash", "left")
    salted = salted.withColumn("salt", pmod(xxhash64("doc_id"), "salts"))
    partition_cols = ["leading", "hash", "salt"]
    partial_groups = _group_duplicate_runs(
        salted.repartitionByRange(*partition_cols), partition_cols, keep_order
    )
    needs_merge = col("salt").isNotNull() & col("kept")
    partial_groups = store(
        partial_groups.withColumns(
            {
                "text_sha256": sha2("content", 256),
                "content": when(needs_merge, col("content")),
            }
        )
    )

    # There are at most two of these rows per task slice, so they are safe to broadcast.
    first_rows = partial_groups.filter(needs_merge).withColumnRenamed("run", "stretch")
    merged_groups = _group_duplicate_runs(
        first_rows, ["leading", "hash"], keep_order
    ).select(
        *partition_cols,
        col("stretch").alias("run"),
        struct("keep_id", "size", "kept").alias("whole"),
    )
    return partial_groups.join(
        broadcast(merged_groups), [*partition_cols, "run"], "left"
    ).select(
        "doc_id",
        coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        coalesce("whole.size", "size").alias("group_size"),
        (col("kept") & coalesce("whole.kept", lit(True))).alias("kept"),
        "text_sha256",
    )


def _group_duplicate_runs(
    df: DataFrame, partition_cols: list[str], keep_order: Column
) -> DataFrame:
    """Sort by content, number each ``run`` of duplicates, sum its ``size`` and flag its first row as ``kept``."""
    sort_window = Window.partitionBy(*partition_cols).orderBy("content", keep_order)
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = df.withColumn(
        "kept", ~col("content").eqNullSafe(lag("content").over(sort_window))
    )
    numbered = flagged.withColumn("run", count_if("kept").over(cumulative_window))
    run_window = Window.partitionBy(*partition_cols, "content").orderBy(keep_order)
    run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return numbered.withColumns(
        {
            "keep_id": first("doc_id").over(run_window),
            "size": F.sum("size").over(run_window),
        }
    )
