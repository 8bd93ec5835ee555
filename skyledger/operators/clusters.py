"""Cluster cities into weather types with k-means on mean temperature, daily range and rain frequency."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from skyledger.functions.measures import WET_DAY_MM
from skyledger.schemas import MEASURES
from skyledger.sources.scratch import materialize

FEATURES = ("avg_temp", "avg_range", "wet_share")

_SEED = 1
_MAX_ITERATIONS = 100
# K-means initialization samples by partition and row order, so both are fixed regardless of data or cluster size.
_SEEDING_TASKS = 32
# Convergence threshold: the maximum centroid movement, in standard deviations.
_TOLERANCE = 0.005


def climate_features(daily_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute ``FEATURES`` for each city that has at least ``min_days`` days with all measures present."""
    features_df = (
        daily_df.dropna(subset=list(MEASURES))
        .groupBy("city")
        .agg(
            count("*").alias("n_days"),
            avg("temp_mean").alias("avg_temp"),
            expr("avg(temp_max - temp_mean) AS avg_range"),
            avg((col("precipitation") >= WET_DAY_MM).cast("int")).alias("wet_share"),
        )
    )
    return features_df.where(col("n_days") >= min_days).drop("n_days")


def _assign_clusters(
    points_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centroid, and ``distance``, the squared distance to it."""
    distances_sql = "transform(centres, c -> aggregate(zip_with(point, c, (p, q) -> pow(p - q, 2)), 0D, (s, d) -> s + d))"
    return (
        points_df.withColumn(
            "centres", lit([list(map(float, centroid)) for centroid in centroids])
        )
        .withColumn("distances", expr(distances_sql))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster_id", expr("int(array_position(distances, distance)) - 1"))
        .drop("centres", "distances")
    )


def _refine_centroids(
    points_df: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Continue Lloyd's algorithm until the centroids converge and no cluster is empty.

    MLlib can return fewer than ``k`` useful centroids when there are few distinct points. The point farthest
    from its centroid then becomes a new centroid. Usually the first iteration makes no changes.
    """
    mean_agg = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES)))).alias(
        "mean"
    )
    farthest_agg = F.max(struct("distance", "point")).alias("farthest")
    for _ in range(_MAX_ITERATIONS):
        clusters = sorted(
            _assign_clusters(points_df, centroids)
            .groupBy("cluster_id")
            .agg(mean_agg, farthest_agg)
            .collect()
        )
        farthest = max(cluster.farthest for cluster in clusters)
        extra_centroids = (
            [farthest.point] if len(clusters) < k and farthest.distance > 1e-18 else []
        )
        if not extra_centroids and all(
            math.dist(c.mean, centroids[c.cluster_id]) <= _TOLERANCE for c in clusters
        ):
            return [centroids[cluster.cluster_id] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters] + extra_centroids
    raise RuntimeError(
        f"the cluster centres were still moving after {_MAX_ITERATIONS} further iterations"
    )


def weather_types(features_df: DataFrame, k: int = 6) -> DataFrame:
    """Add ``cluster_id``, numbered from coolest to warmest. Features are standardized; constant ones are ignored."""
    features_df = materialize(features_df)
    stats = features_df.agg(
        count("*").alias("n_cities"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES),
    ).first()
    if not stats.n_cities:
        return features_df.withColumn("cluster_id", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return F.round((col(name) - mean) / stddev, 9) if stddev > 1e-12 else lit(0.0)

    points_df = features_df.withColumn("point", array(*map(standardize, FEATURES)))
    sorted_df = points_df.repartition(_SEEDING_TASKS, "city").sortWithinPartitions(
        "city"
    )
    kmeans = KMeans(k=k, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE / 2)
    model = kmeans.fit(sorted_df.select(array_to_vector("point").alias("features")))
    centroids = _refine_centroids(
        points_df, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return _assign_clusters(points_df, sorted(centroids)).select(
        *features_df.columns, "cluster_id"
    )


def cluster_means(clustered_df: DataFrame) -> DataFrame:
    """Return the city count and mean features of each cluster."""
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("n_cities"), *(avg(name).alias(name) for name in FEATURES)
    )
