"""Clustering of regions by their monthly heating demand profile."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    forall,
    lit,
    sqrt,
    when,
    zip_with,
)

from coldspot.runtime import checkpoint_with_metrics, run_concurrently
from coldspot.sources.star import Star
from coldspot.tables import DEGREE_DAYS

MONTHS = range(12)
REGIONS_PER_TASK = 100_000
MAX_ITERATIONS = 1000
# K-means converges to a local optimum, so keep the best of several runs. Later seed groups are fallbacks.
SEEDS = ((0, 1, 2), (3, 4, 5), (6, 7, 8))


def climate_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster regions by their twelve monthly degree-day means, to compare winters across similar climates.

    Clusters are numbered from mildest to coldest. ``distance`` is a region's Euclidean distance to its centroid.
    Regions with a missing month are excluded.
    """
    monthly_means = (
        avg(when(col("month") == month + 1, col("degree_days"))) for month in MONTHS
    )
    readings = (
        Star.load(spark, data_dir)
        .readings(DEGREE_DAYS)
        .withColumn("month", F.month("date"))
    )
    regions = readings.groupBy("region_key").agg(array(*monthly_means).alias("profile"))
    profiles, region_count = checkpoint_with_metrics(
        regions.filter(forall("profile", lambda mean: mean.isNotNull())), count("*")
    )

    distances = array(
        *(
            _euclidean_distance(lit(centroid))
            for centroid in _fit_centroids(profiles, region_count, clusters)
        )
    )
    with_distances = profiles.withColumn("distances", distances.cast("array<double>"))
    nearest_cluster = array_position(col("distances"), array_min("distances")).cast(
        "int"
    )
    assignments = with_distances.withColumn("cluster", nearest_cluster)
    centroids = assignments.groupBy("cluster").agg(
        array(*(avg(col("profile")[month]) for month in MONTHS)).alias("centre")
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster").select(
        "region_key",
        _array_sum(col("profile")).alias("profile_total"),
        "cluster",
        _euclidean_distance(col("centre")).alias("distance"),
    )


def _fit_centroids(
    profiles: DataFrame, region_count: int, clusters: int
) -> list[list[float]]:
    """Fit k-means with no empty cluster and return the centroids, mildest first.

    If there are at most ``clusters`` distinct profiles, return those instead.
    """
    distinct_profiles = profiles.select("profile").distinct().take(clusters + 1)
    if len(distinct_profiles) <= clusters:
        return sorted((row.profile for row in distinct_profiles), key=_profile_sort_key)
    # K-means sampling depends on partitioning and row order, so make both deterministic.
    num_partitions = math.ceil(region_count / REGIONS_PER_TASK)
    partitioned = profiles.repartition(
        num_partitions, "region_key"
    ).sortWithinPartitions("region_key")
    features = partitioned.select(array_to_vector("profile").alias("features"))
    for seeds in SEEDS:
        fit_fns = (
            partial(KMeans(k=clusters, seed=seed, maxIter=MAX_ITERATIONS).fit, features)
            for seed in seeds
        )
        best_model = min(
            run_concurrently(features.sparkSession, *fit_fns),
            key=lambda model: model.summary.trainingCost,
        )
        if (
            best_model.summary.numIter < MAX_ITERATIONS
            and min(best_model.summary.clusterSizes) > 0
        ):
            return sorted(
                (centroid.tolist() for centroid in best_model.clusterCenters()),
                key=_profile_sort_key,
            )
    raise ArithmeticError(
        "from every start, k-means left a cluster empty or did not converge"
    )


def _profile_sort_key(profile: list[float]) -> tuple:
    return sum(profile), profile


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _euclidean_distance(centroid: Column) -> Column:
    return sqrt(_array_sum(zip_with("profile", centroid, lambda x, y: (x - y) ** 2)))
