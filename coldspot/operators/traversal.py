"""Shortest path lengths in a directed acyclic graph, such as a directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from coldspot.runtime import checkpoint_with_metrics


def find_reachable_nodes(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from a ``root`` via ``parent``-``child`` edges, with its minimum ``depth``.

    Each iteration doubles the hop length (pointer jumping), so the iteration count is logarithmic in the maximum
    depth. In a tree, a node has at most one ancestor at each distance, so the hops never outnumber the edges.
    """
    reachable = roots.select("root", col("root").alias("node"), lit(0).alias("depth"))
    hops = edges.select("parent", "child")
    hop_length = 1
    while True:
        hops, num_hops = checkpoint_with_metrics(hops.distinct(), count("*"))
        if not num_hops:
            return reachable
        reachable = extend_reachable(reachable, hops, hop_length)
        first_hop = hops.withColumnRenamed("child", "middle")
        second_hop = hops.withColumnRenamed("parent", "middle")
        hops = first_hop.join(second_hop, "middle").drop("middle")
        hop_length = hop_length * 2


def extend_reachable(
    reachable: DataFrame, hops: DataFrame, hop_length: int
) -> DataFrame:
    """Extend ``reachable`` by one hop of ``hop_length`` edges, keeping the minimum depth per root and node."""
    joined = reachable.join(hops, col("node") == col("parent"), "left")
    current_node = struct("node", "depth")
    next_node = struct(
        col("child").alias("node"), (col("depth") + hop_length).alias("depth")
    )
    candidates = joined.select("root", inline(array(current_node, next_node))).filter(
        col("node").isNotNull()
    )
    return candidates.groupBy("root", "node").agg(F.min("depth").alias("depth"))
