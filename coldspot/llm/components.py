"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least, lit, struct

from coldspot.llm.batches import rebatch_by_group
from coldspot.llm.stages import join_key_totals, store, checkpoint_with_summary
from coldspot.runtime import broadcast_threshold, register_pickle_by_value

register_pickle_by_value(__name__)

_EDGES_PER_BATCH = 500_000
_EDGE_BYTES = 16


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Given (``id``, ``component``) edges, map each id to the smallest id in its component, omitting self-mappings.

    Two steps alternate until convergence. Each task merges its local edges into stars, then pointer jumping links
    every id to its grandparent, halving all path lengths. Edges are partitioned by their larger endpoint, so a huge
    star is never shuffled to one task, and AQE splits the skewed join in which the star's centre is a hot key.
    """
    endpoints = greatest("id", "component").alias("id"), least("id", "component").alias(
        "component"
    )
    edges_df = graph_df.filter("id != component").select(
        *endpoints, lit(True).alias("moved")
    )
    while True:
        merged_df = (
            edges_df.repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(_merge_into_stars, edges_df.schema)
        )
        stars_df, (changed, edge_count) = checkpoint_with_summary(
            merged_df, struct(bool_or("moved"), count("*"))
        )
        if not changed:
            return stars_df.drop("moved")
        # Deriving the join key from an aggregate forces a separate shuffle, which AQE needs to split a skewed join.
        parents_df = (
            stars_df.groupBy("id")
            .agg(F.max("id").alias("component"), F.min("component").alias("parent"))
            .drop("id")
        )
        can_broadcast = edge_count * _EDGE_BYTES <= broadcast_threshold(
            graph_df.sparkSession
        )
        joined_df = stars_df.join(
            parents_df.hint("broadcast" if can_broadcast else "merge"),
            "component",
            "left",
        )
        edges_df = joined_df.selectExpr(
            "id",
            "coalesce(parent, component) as component",
            "parent is not null as moved",
        )


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to its own ``id`` if it is not connected to a smaller one."""
    return nodes_df.join(components_df, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def with_component_minimum(
    nodes_df: DataFrame, components_df: DataFrame, col_name: str
) -> DataFrame:
    """Add ``minimum``, the smallest value of ``col_name`` in the node's component, or null for isolated nodes."""
    labelled_df = store(with_component(nodes_df, components_df))
    minima_df = labelled_df.groupBy("component").agg(
        count("*").alias("count"), F.min(col_name).alias("minimum")
    )
    return join_key_totals(
        labelled_df, minima_df.filter("count > 1"), "component", "left", salt_by="id"
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an in-memory edge list and the smallest id in each node's component."""
    ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = indices.reshape(2, -1)
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return ids, ids[root]


def _merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["id"], _EDGES_PER_BATCH):
        children = edges["id"].to_numpy()
        parents = edges["component"].to_numpy()
        has_multiple_parents = (
            (np.diff(children) == 0) & (np.diff(parents) != 0)
        ).any()
        ids, roots = local_connected_components(children, parents)
        changed = np.full(
            len(ids), has_multiple_parents or edges["moved"].true_count > 0
        )
        yield pa.record_batch({"id": ids, "component": roots, "moved": changed}).filter(
            ids != roots
        )
