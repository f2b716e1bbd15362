"""The arithmetic that tasks do on one block of a point cloud.

``points`` has one column per row of the table; ``centres`` has one row per centre.
"""

import numpy as np


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The distance from every centre to every point, summed feature by feature as SQL does."""
    return sum(np.square(values - at[:, None]) for values, at in zip(points, centres.T))


def membership_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A (centres, points) matrix with a 1 at each point's nearest centre; the first wins a tie.

    One matrix product settles most points. Those that it leaves within rounding error of a tie
    are measured again directly, so that the outcome is the same as that of ``Centres.label``.
    """
    norms = np.square(centres).sum(axis=1)
    scores = (-2 * centres) @ points
    scores += norms[:, None]
    error = 1e-13 * (norms.max() + np.einsum("ij,ij->j", points, points))
    nearest = ~(scores > scores.min(axis=0) + error)
    if np.count_nonzero(nearest) > points.shape[1]:
        unsure = np.flatnonzero(nearest.sum(axis=0) > 1)
        winners = squared_distances(points[:, unsure], centres).argmin(axis=0)
        nearest[:, unsure] = np.arange(len(centres))[:, None] == winners
    return nearest.astype(float)


def assigned_distances(
    points: np.ndarray, centres: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Each point's squared distance to the centre that ``members`` gives it."""
    gaps = centres.T @ members
    gaps -= points
    return np.square(gaps, out=gaps).sum(axis=0)


def nearest_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each point's squared distance to its nearest centre."""
    return assigned_distances(points, centres, membership_matrix(points, centres))


def cluster_totals(
    points: np.ndarray, centres: np.ndarray, with_costs: bool = False
) -> list[np.ndarray]:
    """Per centre: the number of its points, their sum and, if asked for, their cost."""
    members = membership_matrix(points, centres)
    totals = [members.sum(axis=1), members @ points.T]
    return (
        [*totals, members @ assigned_distances(points, centres, members)]
        if with_costs
        else totals
    )


def cluster_means(
    sizes: np.ndarray, sums: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """The mean of each cluster, or its row of ``fallback`` if it is empty."""
    return np.divide(
        sums, sizes[:, None], out=fallback.astype(float), where=sizes[:, None] > 0
    )


def uniform_from_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """A random number in (0, 1) for each key, the same whichever task or attempt draws it."""
    # The SplitMix64 generator (Steele, Lea and Flood, 2014), with its published constants.
    offset = np.random.SeedSequence(seed).generate_state(1, np.uint64)
    state = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + offset
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return ((state >> np.uint64(12)) + 0.5) / 2.0**52
