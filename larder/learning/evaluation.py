"""Metrics for comparing clusterings. All centre sets share the same passes over the data."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from larder.learning.blocks import (
    cluster_totals,
    membership_matrix,
    assigned_distances,
    squared_distances,
)
from larder.learning.centres import Centres
from larder.learning.features import Scaler
from larder.learning.kmeans import (
    DEFAULT_FIT_SETTINGS,
    SWEEP_SETTINGS,
    FitSettings,
    assign_rows,
    converge,
    fit_centres,
)
from larder.learning.points import (
    BlockFunction,
    PointCloud,
    aggregate_rows,
    point_cloud,
)
from larder.learning.seeding import sample_candidates
from larder.runtime import create_local_dataframe


def cluster_cost(
    df: DataFrame,
    features: Sequence[str],
    centre_sets: Mapping[int, Centres],
    key: str = "id",
) -> DataFrame:
    """Return the sum of squared distances, empty cluster count and largest cluster size per ``k``."""
    centre_arrays = _centre_arrays(centre_sets, features)

    def compute_totals(_, points):
        return [
            cluster_totals(points, centres, with_costs=True)
            for centres in centre_arrays
        ]

    rows = [
        (
            k,
            int(sizes.sum()),
            float(costs.sum()),
            int((sizes == 0).sum()),
            int(sizes.max()),
        )
        for k, (sizes, _, costs) in zip(
            centre_sets, aggregate_rows(df, features, compute_totals, key=key)
        )
    ]
    schema = "k int, n_rows bigint, sse double, n_empty int, largest_rows bigint"
    return create_local_dataframe(df.sparkSession, rows, schema)


def silhouette_by_cluster(
    df: DataFrame,
    features: Sequence[str],
    centre_sets: Mapping[int, Centres],
    key: str = "id",
) -> DataFrame:
    """Return the mean silhouette score of each non-empty cluster in each centre set.

    The score is null if the set has only one non-empty cluster.
    """
    with point_cloud(df, features, key) as cloud:
        totals = _silhouette_totals(cloud, _centre_arrays(centre_sets, features))
    rows = [
        (k, cluster_id, int(size), float(total / size) if size < cloud.n_rows else None)
        for (k, centres), (sizes, sums) in zip(centre_sets.items(), totals, strict=True)
        for cluster_id, size, total in zip(centres.numbers, sizes, sums, strict=True)
        if size
    ]
    schema = "k int, prediction int, n_rows bigint, silhouette double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def cluster_transitions(
    df: DataFrame,
    features: Sequence[str],
    centre_sets: Mapping[int, Centres],
    key: str = "id",
) -> DataFrame:
    """Return how the rows of each cluster at ``k`` are distributed over the clusters at ``k + 1``."""
    k_values = list(centre_sets)
    pairs = [
        (k_values.index(k), k_values.index(k + 1))
        for k in k_values
        if k + 1 in centre_sets
    ]
    build_tables = _contingency_tables(_centre_arrays(centre_sets, features), pairs)
    tables = aggregate_rows(df, features, build_tables, key=key)

    rows = []
    for (from_idx, to_idx), table in zip(pairs, tables, strict=True):
        from_clusters = centre_sets[k_values[from_idx]].numbers
        to_clusters = centre_sets[k_values[to_idx]].numbers
        for i, j in np.argwhere(table):
            share = float(table[i, j] / table[i].sum())
            rows.append(
                (
                    k_values[from_idx],
                    from_clusters[i],
                    to_clusters[j],
                    int(table[i, j]),
                    share,
                )
            )
    schema = "k int, from_cluster int, to_cluster int, n_rows bigint, row_share double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def choose_k(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int] = range(2, 11),
    settings: FitSettings = SWEEP_SETTINGS,
    key: str = "id",
) -> DataFrame:
    """Fit each ``k`` on standardised features and mark the highest silhouette as ``chosen``."""
    scaler = Scaler.fit(df, features, with_std=True)
    with point_cloud(scaler.transform(df), features, key) as cloud:
        centre_sets = fit_centres(cloud, k_values, settings)
        totals = _silhouette_totals(cloud, centre_sets)
    scores = {
        k: float(sums.sum()) / max(cloud.n_rows, 1)
        for k, (_, sums) in zip(k_values, totals)
    }
    best_k = max(sorted(scores), key=scores.get)
    rows = [
        (k, scores[k], k == best_k, centres.tolist())
        for k, centres in zip(k_values, centre_sets)
    ]
    schema = "k int, silhouette double, chosen boolean, centres array<array<double>>"
    return create_local_dataframe(df.sparkSession, rows, schema)


def cluster_stability(
    df: DataFrame,
    features: Sequence[str],
    k: int = 4,
    n_runs: int = 5,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    key: str = "id",
) -> DataFrame:
    """Return the pairwise adjusted Rand index between fits with different random initialisations.

    Each run uses one initialisation; taking the best of several would mask any instability.
    """
    pairs = list(combinations(range(n_runs), 2))
    with point_cloud(df, features, key) as cloud:
        candidates = sample_candidates(cloud, k, settings.seed)
        initial_centres = [
            candidates.random_start(k, settings.seed + run) for run in range(n_runs)
        ]
        centre_sets = converge(cloud, initial_centres, settings)
        tables = cloud.fold(_contingency_tables(centre_sets, pairs))
    rows = [
        (
            a + 1,
            b + 1,
            adjusted_rand_index(table),
            centre_sets[a].tolist(),
            centre_sets[b].tolist(),
        )
        for (a, b), table in zip(pairs, tables, strict=True)
    ]
    schema = (
        "run_a int, run_b int, agreement double,"
        " centres_a array<array<double>>, centres_b array<array<double>>"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def adjusted_rand_index(table: np.ndarray) -> float:
    """Compute the adjusted Rand index from a contingency table (Hubert and Arabie, 1985).

    Pair counts use Python's arbitrary-precision integers, as they overflow 64 bits on large tables.
    """

    def count_pairs(counts) -> int:
        return sum(comb(int(count), 2) for count in np.ravel(counts))

    shared_pairs = count_pairs(table)
    total_pairs = count_pairs(table.sum())
    pairs_a = count_pairs(table.sum(axis=1))
    pairs_b = count_pairs(table.sum(axis=0))
    if shared_pairs == pairs_a == pairs_b:
        return 1.0
    return (
        2
        * (total_pairs * shared_pairs - pairs_a * pairs_b)
        / (total_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b)
    )


def _centre_arrays(
    centre_sets: Mapping[int, Centres], features: Sequence[str]
) -> list[np.ndarray]:
    return [centres.only(features).points for centres in centre_sets.values()]


def _contingency_tables(
    centre_sets: Sequence[np.ndarray], pairs: Sequence[tuple[int, int]]
) -> BlockFunction:
    """Return a block function that builds a contingency table for each pair of centre sets."""

    def build_tables(_, points):
        memberships = [membership_matrix(points, centres) for centres in centre_sets]
        return [memberships[a] @ memberships[b].T for a, b in pairs]

    return build_tables


def _silhouette_totals(
    cloud: PointCloud, centre_sets: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the cluster sizes and per-cluster silhouette sums for each centre set.

    A point's mean squared distance to the rows of a cluster is its squared distance to their mean
    plus their variance. This gives the exact silhouette in linear time, without pairwise distances.
    """
    assignments = assign_rows(cloud, centre_sets)
    sizes = [a.sizes for a in assignments]
    means = [a.means for a in assignments]

    def compute_within_ss(_, points):
        memberships = (membership_matrix(points, centres) for centres in centre_sets)
        return [
            m @ assigned_distances(points, mean, m)
            for m, mean in zip(memberships, means)
        ]

    cluster_stats = list(
        zip(centre_sets, sizes, means, cloud.fold(compute_within_ss), strict=True)
    )
    sums = cloud.fold(
        lambda _, points: [
            _block_silhouettes(points, *stats) for stats in cluster_stats
        ]
    )
    return list(zip(sizes, sums, strict=True))


def _block_silhouettes(points, centres, sizes, means, within_ss) -> np.ndarray:
    membership = membership_matrix(points, centres)
    is_member = membership > 0
    variances = np.where(sizes > 0, within_ss / np.maximum(sizes, 1), np.inf)
    mean_distances = squared_distances(points, means) + variances[:, None]

    cluster_size = sizes @ membership
    # Rescale to exclude each point's zero distance to itself from the intra-cluster mean.
    intra_dist = (
        np.where(is_member, mean_distances, 0).sum(axis=0)
        * cluster_size
        / np.maximum(cluster_size - 1, 1)
    )
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (cluster_size > 1) & (max_dist > 0) & np.isfinite(max_dist)
    return membership @ np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros_like(max_dist), where=is_defined
    )
