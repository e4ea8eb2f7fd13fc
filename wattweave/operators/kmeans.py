"""Deterministic k-means clustering that never produces empty clusters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    count,
    from_json,
    get,
    inline,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from wattweave.sources.workspace import materialise

# Differences beyond this many decimals are floating-point noise caused by summation order.
_DECIMALS = 10
# Initialise a new centroid close to the old one, so that it takes half the cluster rather than a single outlier.
_SPLIT_STEP = 1e-3


def kmeans(vectors: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence on rows of ``id`` and ``vector``, adding ``cluster`` and ``distance`` to the centroid.

    While there are fewer than ``k`` clusters, the one with the largest sum of squared distances is split
    towards its farthest point. This replaces random initialisation, and yields fewer than ``k`` clusters
    only if there are fewer distinct vectors. Only per-cluster aggregates are collected to the driver.
    """
    n_partitions = vectors.sparkSession.sparkContext.defaultParallelism
    vectors = materialise(vectors.repartition(n_partitions, "id"))
    n_rows, n_dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    cluster_aggs = (
        array(*[avg(get("vector", axis)) for axis in range(n_dimensions or 0)]).alias(
            "centre"
        ),
        F.round(sqrt(F.sum(F.pow("distance", 2.0))), _DECIMALS).alias("scatter"),
        max_by("vector", struct(F.round("distance", _DECIMALS), "id")).alias(
            "farthest"
        ),
    )

    centroids = [[0.0] * (n_dimensions or 1)]
    while n_rows:
        clusters = sorted(
            _assign_clusters(vectors, centroids)
            .groupBy("cluster")
            .agg(*cluster_aggs)
            .collect()
        )
        new_centroids = [cluster.centre for cluster in clusters]
        splittable = [
            cluster
            for cluster in clusters
            if not _centroids_equal(cluster.centre, cluster.farthest)
        ]
        if len(new_centroids) < k and splittable:
            cluster_to_split = max(splittable, key=lambda cluster: cluster.scatter)
            coordinate_pairs = zip(
                cluster_to_split.centre, cluster_to_split.farthest, strict=True
            )
            new_centroids.append(
                [
                    centre + (farthest - centre) * _SPLIT_STEP
                    for centre, farthest in coordinate_pairs
                ]
            )
        if len(new_centroids) == len(centroids) and all(
            map(_centroids_equal, new_centroids, centroids)
        ):
            break
        centroids = new_centroids
    return _assign_clusters(vectors, centroids)


def _centroids_equal(left: list[float], right: list[float]) -> bool:
    return math.dist(left, right) < 10.0 ** (1 - _DECIMALS)


def _assign_clusters(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def build_candidate(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda x, y: F.pow(x - y, 2.0))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), index.alias("cluster"))

    # Pass the centroids as one JSON string, which takes a single JVM call instead of one per number.
    centroids_col = from_json(lit(str(centroids)), "array<array<double>>")
    return vectors.select(
        "*", inline(array(array_min(transform(centroids_col, build_candidate))))
    )
