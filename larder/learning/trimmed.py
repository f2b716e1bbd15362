"""Trimmed k-means, which excludes outliers so that data entry errors cannot skew the centres."""

import numpy as np
from pyspark.sql import DataFrame

from larder.learning.blocks import (
    cluster_means,
    membership_matrix,
    nearest_distances,
    assigned_distances,
)
from larder.learning.centres import Centres
from larder.learning.kmeans import centre_table
from larder.learning.points import PointCloud, point_cloud
from larder.learning.quantiles import rank_at_percent, values_at_ranks


def trimmed_kmeans(
    df: DataFrame,
    initial_centres: Centres,
    keep_percent: int = 99,
    n_iter: int = 10,
    key: str = "id",
) -> DataFrame:
    """Run ``n_iter`` iterations and return the centres with their final inlier and trimmed counts.

    Each iteration assigns all rows and moves the centres to the means of those whose distance is
    at most the exact ``keep_percent`` percentile of all distances.
    """
    if n_iter < 1:
        raise ValueError("need at least one iteration")
    centres, threshold = initial_centres.points, None
    with point_cloud(df, initial_centres.features, key) as cloud:
        for _ in range(n_iter):
            threshold = _distance_percentile(cloud, centres, keep_percent, threshold)
            n_inliers, n_trimmed, sums = _trimmed_totals(cloud, centres, threshold)
            centres = cluster_means(n_inliers, sums, centres)

    counts = zip(
        initial_centres.numbers, map(int, n_inliers), map(int, n_trimmed), strict=True
    )
    counts_schema = "prediction int, n_rows bigint, n_trimmed bigint"
    return centre_table(
        df.sparkSession, counts, counts_schema, initial_centres.features, centres
    )


def _distance_percentile(
    cloud: PointCloud, centres: np.ndarray, percent: int, previous: float | None
) -> float:
    """Compute the exact percentile of the rows' distances, searching near ``previous`` first."""
    percentiles = values_at_ranks(
        cloud,
        lambda _, points: {"distances": nearest_distances(points, centres)},
        lambda n: (rank_at_percent(n, percent),),
        likely=(0, np.inf) if previous is None else (previous / 1.25, previous * 1.25),
    )
    return percentiles["distances"][0] if percentiles else 0.0


def _trimmed_totals(cloud: PointCloud, centres: np.ndarray, threshold: float):
    """Return each centre's inlier count, trimmed count and inlier sum for a distance threshold."""

    def summarise_block(_, points):
        membership = membership_matrix(points, centres)
        inliers = membership * (
            assigned_distances(points, centres, membership) <= threshold
        )
        return [
            inliers.sum(axis=1),
            (membership - inliers).sum(axis=1),
            inliers @ points.T,
        ]

    return cloud.fold(summarise_block)
