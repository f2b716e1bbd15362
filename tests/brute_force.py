"""Brute-force NumPy reference implementations for clustering. Each row is one point."""

import numpy as np
import pandas as pd

from larder.schemas import FEATURES, RAW_NUMERIC_COLUMNS


def read_feature_rows(data_dir: str, columns=FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and feature vectors of rows where all ``columns`` are finite, sorted by id."""
    table = pd.read_parquet(f"{data_dir}/product_features.parquet").sort_values("id")
    points = table[list(columns)].to_numpy(float)
    is_finite = np.isfinite(points).all(axis=1)
    return table["id"].to_numpy()[is_finite], points[is_finite]


def read_initial_centres(data_dir: str, columns=FEATURES) -> np.ndarray:
    table = pd.read_parquet(f"{data_dir}/start_centroids.parquet")
    return table[table["k"] == 4].sort_values("cluster_no")[list(columns)].to_numpy()


def compute_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centres[None, :, :]).sum(axis=2)


def means(points: np.ndarray, labels: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's mean, or its previous centre if the cluster is empty."""
    clusters = (points[labels == cluster_no] for cluster_no in range(len(centres)))
    return np.array(
        [c.mean(axis=0) if len(c) else prev for c, prev in zip(clusters, centres)]
    )


def compute_running_centres(writes: pd.DataFrame, centres: np.ndarray) -> list[list]:
    """Return each cluster's number, running count and mean after each batch of distinct writes."""
    points, labels, history = np.empty((0, 4)), np.empty(0, int), []
    for batch_no, batch in writes.groupby("batch_no"):
        batch_points = batch.dropna(subset="id")[list(RAW_NUMERIC_COLUMNS)].to_numpy(
            float
        )
        batch_points = batch_points[np.isfinite(batch_points).all(axis=1)]
        points = np.vstack([points, batch_points])
        labels = np.r_[
            labels, compute_squared_distances(batch_points, centres).argmin(axis=1)
        ]
        centres = means(points, labels, centres)
        history += [
            [batch_no, n, np.sum(labels == n), *centre]
            for n, centre in enumerate(centres)
        ]
    return history


def compute_best_cost(points: np.ndarray, k: int, restarts: int = 10) -> float:
    """Return the lowest cost across several converged k-means++ runs."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(restarts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = compute_squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(100):
            centres = means(
                points,
                compute_squared_distances(points, centres).argmin(axis=1),
                centres,
            )
        costs.append(compute_squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points: np.ndarray, labels: np.ndarray, k: int = 4) -> None:
    """Assert no cluster is empty, equal points share a label, and cost is near the best known."""
    assert set(labels) == set(range(k))
    assert len(np.unique(np.c_[points, labels], axis=0)) == len(
        np.unique(points, axis=0)
    )
    distances = compute_squared_distances(
        points, means(points, labels, np.zeros((k, points.shape[1])))
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 1.2 * compute_best_cost(
        points, k
    )


def compute_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from pairwise squared distances."""
    scores = np.zeros(len(points))
    for index, (distances, label) in enumerate(
        zip(compute_squared_distances(points, points), labels)
    ):
        if (size := np.sum(labels == label)) > 1:
            within = distances[labels == label].sum() / (size - 1)
            between = min(
                distances[labels == other].mean() for other in set(labels) - {label}
            )
            scores[index] = (between - within) / max(within, between)
    return scores


def adjusted_rand_index(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    """Compute the adjusted Rand index of two labellings by comparing all pairs of rows."""
    pairs = np.triu_indices(len(labels_a), 1)
    a, b = ((labels[:, None] == labels)[pairs] for labels in (labels_a, labels_b))
    expected = a.mean() * b.mean()
    return ((a & b).mean() - expected) / ((a.mean() + b.mean()) / 2 - expected)


def run_em_step(
    points: np.ndarray, responsibilities: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run a Gaussian mixture EM step; return the mean log-likelihood and new responsibilities."""
    log_probs = []
    for weights in responsibilities.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-3 * np.eye(
            points.shape[1]
        )
        mahalanobis_sq = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        log_probs.append(
            np.log(weights.mean())
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return log_likelihoods.mean(), np.exp(log_probs - log_likelihoods).T
