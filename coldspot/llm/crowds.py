"""Lossless prefix filtering that splits large candidate groups to avoid a quadratic number of comparisons.

A group's shingles are ordered by frequency, rarest first. Two sets have no overlap before their rarest shared
shingle, so it must appear early enough in both for the remaining shingles to reach the threshold. A text that shares
only boilerplate with the group, or a heavily edited copy, has only rare shingles in that prefix.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    row_number,
    xxhash64,
)

from coldspot.llm.stages import join_key_totals, store, checkpoint_with_summary

# With fewer active members, comparing them against the whole group is cheaper than counting shingle frequencies.
CROWDED_ABOVE = 512
_ROUNDING_TOLERANCE = 1e-6


def split_large_groups(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Split each large ``group`` so that every similar pair with an ``active`` member still shares a subgroup."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("count"),
        count_if("active").alias("actives"),
        F.min("size").alias("smallest"),
    )
    large_groups, n_large = checkpoint_with_summary(
        group_stats.filter(col("actives") > CROWDED_ABOVE).drop("actives"), count("*")
    )
    if not n_large:
        return members
    with_stats = join_key_totals(members, large_groups, "group", "left", salt_by="id")
    prefixes = store(
        _select_prefix_shingles(
            with_stats.filter("smallest is not null").join(
                shingle_sets.hint("merge"), "id"
            ),
            threshold,
        )
    )

    # Shingles with the same minimum active id form one subgroup, since a single edit introduces several shingles.
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("count"),
        expr("min(id) filter (where active)").alias("anchor"),
        expr("max(reach) filter (where active)").alias("widest"),
    )
    candidates = join_key_totals(
        prefixes,
        shingle_stats.filter("count > 1 and anchor is not null"),
        "shingle",
        salt_by="id",
    )
    regrouped = candidates.filter("active or size <= widest").withColumn(
        "group", xxhash64("group", "anchor")
    )
    small_group_members = with_stats.filter("smallest is null").select(members.columns)
    return store(
        small_group_members.union(regrouped.select(members.columns).distinct())
    )


def _select_prefix_shingles(members: DataFrame, threshold: float) -> DataFrame:
    """Select each member's shingles that could be the rarest one it shares with a similar set.

    ``reach`` is the largest set size for which this shingle and all more frequent ones could meet the threshold.
    """
    exploded = members.select("*", explode("shingles").alias("shingle")).drop(
        "shingles"
    )
    exploded = exploded.withColumn("shingle", xxhash64("group", "shingle"))
    counts = (
        exploded.groupBy("shingle")
        .count()
        .filter("count > 1")
        .withColumn("holders", col("count"))
    )
    max_overlap = row_number().over(
        Window.partitionBy("group", "id").orderBy(desc("holders"), "shingle")
    )
    max_match_size = (
        max_overlap * ((1 + threshold) / threshold) - col("size") + _ROUNDING_TOLERANCE
    )
    shared = join_key_totals(exploded, counts, "shingle", salt_by="id").withColumn(
        "reach", max_match_size
    )
    return shared.filter(col("reach") >= greatest("smallest", col("size") * threshold))
