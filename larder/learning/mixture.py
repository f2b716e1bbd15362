"""Soft clustering with full-covariance Gaussian mixtures.

Many products share an exact value, such as zero fat, and a component that collapses onto them has
zero variance. MLlib's ``GaussianMixture`` has no variance floor and tries only one initialisation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest

from larder.functions.evaluation import build_feature_columns
from larder.functions.sql_text import double_literal
from larder.learning.blocks import membership_matrix
from larder.learning.features import Scaler
from larder.learning.points import PointCloud, point_cloud
from larder.learning.seeding import sample_candidates

VARIANCE_FLOOR = 1e-3

# A component is ``(log_coef, mean, whitening)``. Up to a constant, its log weight plus its log
# density at x is ``log_coef - |whitening @ (x - mean)|^2 / 2``.
Component = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MixtureModel:
    scaler: Scaler
    components: Sequence[Component]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the component probabilities (``p0``, ``p1``, ...) and their argmax, ``prediction``."""
        indices = range(len(self.components))
        input_cols = build_feature_columns(self.scaler.expressions())
        log_probs = {
            f"_log_{j}": F.expr(_log_density_sql([*input_cols], *self.components[j]))
            for j in indices
        }
        # ``greatest`` needs at least two arguments, so repeat the first to support one component.
        max_log_prob = greatest("_log_0", *log_probs)
        odds = {f"_odds_{j}": exp(col(f"_log_{j}") - max_log_prob) for j in indices}
        probs = {f"p{j}": F.expr(f"_odds_{j} / ({' + '.join(odds)})") for j in indices}
        cases = " ".join(f"WHEN p{j} THEN {j}" for j in indices)
        return (
            df.withColumns(input_cols)
            .withColumns(log_probs)
            .withColumns(odds)
            .withColumns(probs)
            .withColumn(
                "prediction",
                F.expr(f"CASE greatest(p0, {', '.join(probs)}) {cases} END"),
            )
            .drop(*input_cols, *log_probs, *odds)
        )


def fit_mixture(
    df: DataFrame,
    features: Sequence[str],
    k: int = 4,
    n_starts: int = 4,
    max_iter: int = 1000,
    tolerance: float = 1e-3,
    seed: int = 42,
    key: str = "id",
) -> MixtureModel:
    """Fit ``n_starts`` mixtures and return the one with the highest likelihood.

    All runs use expectation maximisation (EM) and share their passes. A run converges when its mean
    log-likelihood improves by less than ``tolerance``. Raises ``RuntimeError`` if any run has not
    converged after ``max_iter`` iterations.
    """
    scaler = Scaler.fit(df, features)
    with point_cloud(scaler.transform(df), features, key) as cloud:
        candidates = sample_candidates(cloud, k, seed)
        initial_centres = [
            candidates.random_start(k, seed + run) for run in range(n_starts)
        ]
        mixtures = _init_from_centres(cloud, initial_centres)

        log_likelihoods = [-np.inf] * n_starts
        active_runs = list(range(n_starts))
        for _ in range(max_iter):
            if not active_runs:
                break
            updates = _em_step(cloud, [mixtures[run] for run in active_runs])
            for run, (log_likelihood, mixture) in zip(
                list(active_runs), updates, strict=True
            ):
                if log_likelihood - log_likelihoods[run] < tolerance:
                    active_runs.remove(run)
                log_likelihoods[run], mixtures[run] = log_likelihood, mixture
    if active_runs:
        raise RuntimeError(
            f"the mixture has not settled after {max_iter} rounds; raise max_iter"
        )
    return MixtureModel(scaler, mixtures[int(np.argmax(log_likelihoods))])


def _init_from_centres(
    cloud: PointCloud, centre_sets: Sequence[np.ndarray]
) -> list[list[Component]]:
    moments = cloud.fold(
        lambda _, x: [
            _weighted_moments(x, membership_matrix(x, c), c) for c in centre_sets
        ]
    )
    return [
        _components_from_moments(centres, *totals)
        for centres, totals in zip(centre_sets, moments, strict=True)
    ]


def _em_step(
    cloud: PointCloud, mixtures: Sequence[Sequence[Component]]
) -> list[tuple[float, list[Component]]]:
    """Return each mixture's current mean log-likelihood and its components after one EM step."""
    means = [np.array([mean for _, mean, _ in mixture]) for mixture in mixtures]

    def run_e_step(_, points):
        summaries = []
        for mixture, origins in zip(mixtures, means, strict=True):
            whitened = (
                (log_coef, w @ (points - mean[:, None]))
                for log_coef, mean, w in mixture
            )
            log_probs = np.array(
                [log_coef - np.square(z).sum(axis=0) / 2 for log_coef, z in whitened]
            )
            odds = np.exp(log_probs - log_probs.max(axis=0))
            log_likelihood = (log_probs.max(axis=0) + np.log(odds.sum(axis=0))).sum()
            summaries.append(
                [
                    log_likelihood,
                    *_weighted_moments(points, odds / odds.sum(axis=0), origins),
                ]
            )
        return summaries

    return [
        (
            log_likelihood / max(cloud.n_rows, 1),
            _components_from_moments(origins, *totals),
        )
        for origins, (log_likelihood, *totals) in zip(
            means, cloud.fold(run_e_step), strict=True
        )
    ]


def _weighted_moments(
    points: np.ndarray, weights: np.ndarray, origins: np.ndarray
) -> list[np.ndarray]:
    """Compute each component's total weight and first two moments.

    The moments are taken about an origin near the component for numerical stability.
    """
    diffs = points - origins[:, :, None]
    weighted = diffs * weights[:, None, :]
    return [
        weights.sum(axis=1),
        weighted.sum(axis=2),
        weighted @ diffs.transpose(0, 2, 1),
    ]


def _components_from_moments(
    origins, sizes, first_moments, second_moments
) -> list[Component]:
    sizes = np.maximum(sizes, 1e-100)
    components = []
    for origin, size, m1, m2 in zip(
        origins, sizes, first_moments, second_moments, strict=True
    ):
        shift = m1 / size
        variances, eigenvectors = np.linalg.eigh(m2 / size - np.outer(shift, shift))
        stds = np.sqrt(np.maximum(variances, 0) + VARIANCE_FLOOR)
        log_coef = np.log(size / sizes.sum()) - np.log(stds).sum()
        components.append((float(log_coef), origin + shift, (eigenvectors / stds).T))
    return components


def _log_density_sql(
    feature_exprs: list[str], log_coef: float, mean: np.ndarray, whitening: np.ndarray
) -> str:
    """Build SQL for a component's log weight plus log density at the given double expressions."""
    diffs = [
        f"({expr} - {double_literal(mu)})"
        for expr, mu in zip(feature_exprs, mean, strict=True)
    ]
    whitened = (
        " + ".join(
            f"{double_literal(weight)} * {diff}" for weight, diff in zip(row, diffs)
        )
        for row in whitening
    )
    return f"{double_literal(log_coef)} - ({' + '.join(f'({z}) * ({z})' for z in whitened)}) / 2"
