"""Centre initialisation for k-means.

Random values are derived from row keys rather than row positions, so the centres depend on the
data and the seed but not on how the rows are partitioned.
"""

from functools import partial
from typing import NamedTuple

import numpy as np

from larder.learning.blocks import (
    cluster_means,
    cluster_totals,
    membership_matrix,
    nearest_distances,
    uniform_from_keys,
)
from larder.learning.points import PointCloud

# The ``(priorities, points)`` of the sampled rows.
Draws = tuple[np.ndarray, np.ndarray]


class SelectedPoint(NamedTuple):
    """A row selected by its squared ``distance`` to the nearest of a set of centres."""

    distance: float
    key: int
    point: np.ndarray


class Candidates(NamedTuple):
    """Weighted points that approximate the full dataset during centre initialisation."""

    points: np.ndarray
    weights: np.ndarray

    def best_start(self, k: int, seed: int, restarts: int) -> np.ndarray:
        """Run k-means on the candidates ``restarts`` times and return the lowest-cost centres."""
        solutions = [
            self._settle(self.random_start(k, seed + n)) for n in range(restarts)
        ]
        return min(
            solutions, key=lambda c: nearest_distances(self.points.T, c) @ self.weights
        )

    def random_start(self, k: int, seed: int) -> np.ndarray:
        """Sample ``k`` candidates using k-means++ (Arthur and Vassilvitskii, 2007)."""
        rng = np.random.default_rng([seed, k])
        centres, sample_weights = [], self.weights
        for _ in range(k):
            sample_weights = sample_weights if sample_weights.any() else self.weights
            centres.append(
                rng.choice(self.points, p=sample_weights / sample_weights.sum())
            )
            sample_weights = self.weights * nearest_distances(
                self.points.T, np.array(centres)
            )
        return np.array(centres)

    def _settle(self, centres: np.ndarray, max_iter: int = 30) -> np.ndarray:
        for _ in range(max_iter):
            membership = membership_matrix(self.points.T, centres) * self.weights
            means = cluster_means(
                membership.sum(axis=1), membership @ self.points, centres
            )
            if np.array_equal(means, centres):
                break
            centres = means
        return centres


def sample_candidates(
    cloud: PointCloud, k: int, seed: int, steps: int = 3
) -> Candidates:
    """Oversample centres for up to ``k`` clusters, based on k-means|| (Bahmani et al., 2012).

    The first step samples rows uniformly; later steps favour rows far from those already sampled.
    A final pass moves each candidate to the mean of its assigned rows and weights it by their count.
    """
    samples = np.empty((0, cloud.n_features))
    step, n_draws = 0, 8 + 3 * k
    while step < steps or len(samples) < k:
        sample_block = partial(
            draw_far_rows, drawn=samples, n_draws=n_draws, seed=seed * 1000 + step
        )
        _, new_samples = cloud.fold(sample_block, partial(merge_draws, n_draws=n_draws))
        if not len(new_samples):
            break
        samples = np.unique(np.vstack([samples, new_samples]), axis=0)
        step += 1
    if not len(samples):
        return Candidates(np.zeros((1, cloud.n_features)), np.ones(1))

    sizes, sums = cloud.fold(lambda _, points: cluster_totals(points, samples))
    return Candidates(cluster_means(sizes, sums, samples), sizes)


def farthest_first(cloud: PointCloud, n_picks: int) -> list[SelectedPoint]:
    """Select rows by farthest-first traversal, starting from the row nearest to the mean.

    Ties are broken by lowest key. Returns fewer than ``n_picks`` rows if there are not enough
    distinct points.
    """
    if not cloud.n_rows:
        return []
    mean = cloud.fold(lambda _, points: points.sum(axis=1)) / cloud.n_rows
    selected = [find_extreme_row(cloud, mean[None], farthest=False)]
    while len(selected) < n_picks:
        candidate = find_extreme_row(cloud, np.array([row.point for row in selected]))
        if candidate.distance == 0:
            break
        selected.append(candidate)
    return selected


def find_extreme_row(
    cloud: PointCloud, centres: np.ndarray, farthest: bool = True
) -> SelectedPoint:
    """Return the row farthest from its nearest centre, or the closest if ``farthest`` is false.

    ``cloud`` must not be empty.
    """
    sign = -1 if farthest else 1

    def find_best_in_block(keys, points):
        distances = nearest_distances(points, centres)
        tied_indices = np.flatnonzero(sign * distances == (sign * distances).min())
        best_index = tied_indices[keys[tied_indices].argmin()]
        return (
            float(distances[best_index]),
            int(keys[best_index]),
            points[:, best_index].copy(),
        )

    def select_best(left, right):
        return min(
            left, right, key=lambda candidate: (sign * candidate[0], candidate[1])
        )

    return SelectedPoint(*cloud.fold(find_best_in_block, select_best))


def draw_far_rows(
    keys: np.ndarray, points: np.ndarray, drawn: np.ndarray, n_draws: int, seed: int
) -> Draws:
    """Sample up to ``n_draws`` rows of a block, weighted by squared distance from ``drawn``.

    Uses weighted reservoir sampling: each row's priority is its weight divided by an exponential
    variate, and the highest priorities are kept. This does not need the total weight and strictly
    bounds the sample size.
    """
    weights = nearest_distances(points, drawn) if len(drawn) else 1.0
    return _top_by_priority(
        weights / -np.log(uniform_from_keys(keys, seed)), points.T, n_draws
    )


def merge_draws(left: Draws, right: Draws, n_draws: int) -> Draws:
    return _top_by_priority(
        *(np.concatenate(pair) for pair in zip(left, right, strict=True)), n_draws
    )


def _top_by_priority(priorities: np.ndarray, rows: np.ndarray, n_draws: int) -> Draws:
    top_indices = np.argsort(-priorities)[:n_draws]
    top_indices = top_indices[priorities[top_indices] > 0]
    return priorities[top_indices], rows[top_indices]
