"""Cluster countries into peer groups with k-means."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.models.profiles import FEATURE_COLUMNS
from panelbook.scratch import stage

Centres = Sequence[Sequence[float]]

# Clustering has converged once no centre moves by more than this many standard deviations.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100


def _squared_distances(centres: Centres) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [
            F.col(feature) - float(value)
            for feature, value in zip(FEATURE_COLUMNS, centre, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centres)).cast("array<double>")


def _assign_clusters(points_df: DataFrame, centres: Centres) -> DataFrame:
    distances = _squared_distances(centres)
    nearest_cluster = F.array_position(distances, F.array_min(distances))
    return points_df.withColumn("cluster_id", nearest_cluster.cast("int"))


def _compute_centroids(assigned_df: DataFrame) -> Centres:
    centroid_rows = assigned_df.groupBy("cluster_id").avg(*FEATURE_COLUMNS).collect()
    return [row[1:] for row in sorted(centroid_rows)]


def _fitted_centres(points_df: DataFrame, k: int, seed: int) -> Centres:
    vectors_df = points_df.select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit(
        vectors_df
    )
    return model.clusterCenters()


def cluster_countries(points_df: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Assign each country to one of ``k`` non-empty clusters, with its distance to the centroid.

    Returns fewer clusters only if there are fewer than ``k`` distinct points. If MLlib leaves a
    cluster empty, it is reseeded with the point farthest from all centroids and iteration resumes.
    """
    points_df = stage(points_df, "points")
    distinct_points = points_df.select(*FEATURE_COLUMNS).distinct().head(k + 1)
    num_clusters = min(k, len(distinct_points))
    centres = (
        _fitted_centres(points_df, k, seed)
        if len(distinct_points) > k
        else sorted(distinct_points)
    )
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_clusters(points_df, centres)
        centroids = _compute_centroids(assigned_df)
        if len(centroids) < num_clusters:
            min_squared_distance = F.array_min(_squared_distances(centroids))
            centres = [
                *centroids,
                points_df.orderBy(min_squared_distance.desc(), *FEATURE_COLUMNS)
                .select(*FEATURE_COLUMNS)
                .first(),
            ]
        elif np.allclose(centroids, centres, rtol=0, atol=_TOLERANCE):
            break
        else:
            centres = centroids
    distance = F.sqrt(F.element_at(_squared_distances(centroids), F.col("cluster_id")))
    return assigned_df.select("country_code", "cluster_id", distance.alias("distance"))
