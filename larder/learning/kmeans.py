"""Full-batch Euclidean k-means that fits one or more models in shared passes.

MLlib's ``KMeans`` fits one model per scan, does not accept initial centres in Python, and gives
results that depend on partitioning. That rules it out for sweeps, warm starts and reproducible
labels.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from larder.learning.blocks import cluster_means, cluster_totals
from larder.learning.centres import Centres
from larder.learning.features import Scaler
from larder.learning.points import PointCloud, point_cloud
from larder.learning.seeding import sample_candidates, find_extreme_row
from larder.runtime import create_local_dataframe
from larder.sources.storage import Location

# Fraction of the last update carried over while the centres keep moving in the same direction.
# This roughly halves the passes of a long fit without changing the algorithm's fixed points.
_MOMENTUM = 0.7


@dataclass(frozen=True)
class FitSettings:
    """Convergence and initialisation settings for k-means.

    Fitting stops once no centre moves more than ``tolerance``, or after ``max_iter`` passes. The
    initial centres are the best of ``restarts`` runs on the seeding candidates, which need no extra
    pass over the data.
    """

    max_iter: int = 20
    tolerance: float = 1e-4
    seed: int = 42
    restarts: int = 8


DEFAULT_FIT_SETTINGS = FitSettings()
SWEEP_SETTINGS = FitSettings(max_iter=300)


class IterationStats(NamedTuple):
    """The size, mean and optional cost of each cluster after one assignment step."""

    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray | None = None


@dataclass(frozen=True)
class KMeansModel:
    """A feature scaler and the centres fitted in its scaled feature space."""

    scaler: Scaler
    centres: Centres

    @property
    def original_points(self) -> np.ndarray:
        """The centres in the features' original units."""
        return self.scaler.restore(self.centres.points)

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``squared_distance``, leaving the feature columns unscaled."""
        return self.centres.label(df, self.scaler.expressions())

    def save(self, target: Location) -> None:
        target.write_json(
            {"scaler": asdict(self.scaler), "centres": self.centres.to_json()}
        )

    @classmethod
    def load(cls, source: Location) -> "KMeansModel":
        payload = source.read_json()
        scaler = Scaler(
            **{name: tuple(values) for name, values in payload["scaler"].items()}
        )
        return cls(scaler, Centres.from_json(payload["centres"]))


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int = 4,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    with_std: bool = False,
    key: str = "id",
) -> KMeansModel:
    """Fit ``k`` centres to mean-centred features, which are also standardised if ``with_std``."""
    scaler = Scaler.fit(df, features, with_std)
    with point_cloud(scaler.transform(df), features, key) as cloud:
        [centres] = fit_centres(cloud, [k], settings)
    return KMeansModel(scaler, Centres.of(features, centres))


def refit_kmeans(
    df: DataFrame,
    model: KMeansModel,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    key: str = "id",
) -> KMeansModel:
    """Warm-start k-means from an existing model's centres, preserving its cluster IDs."""
    features = model.centres.features
    with point_cloud(model.scaler.transform(df), features, key) as cloud:
        [centres] = converge(cloud, [model.centres.points], settings)
    return KMeansModel(model.scaler, Centres(features, model.centres.numbers, centres))


def elbow_sweep(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int] = range(2, 11),
    settings: FitSettings = SWEEP_SETTINGS,
    key: str = "id",
) -> DataFrame:
    """Return the elbow curve: the fitted ``centres`` and sum of squared errors for each ``k``.

    The fits share their passes, so the sweep scans the data only as often as its slowest fit.
    """
    scaler = Scaler.fit(df, features)
    with point_cloud(scaler.transform(df), features, key) as cloud:
        fitted = fit_centres(cloud, ks, settings)
        model_stats = assign_rows(cloud, fitted, with_costs=True)
    curve = [
        (k, float(stats.costs.sum()), scaler.restore(centres).tolist())
        for k, centres, stats in zip(ks, fitted, model_stats, strict=True)
    ]
    return create_local_dataframe(
        df.sparkSession, curve, "k int, sse double, centres array<array<double>>"
    )


def trace_kmeans(
    df: DataFrame,
    initial_centres: Centres,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    key: str = "id",
) -> DataFrame:
    """Run Lloyd's algorithm from the given centres and return one row per iteration and centre.

    ``n_rows`` and ``sse`` are measured before the centre is updated, and its coordinates after.
    """
    with point_cloud(df, initial_centres.features, key) as cloud:
        history = list(_lloyd_iterations(cloud, initial_centres.points, settings))
    metrics = [
        (iteration, cluster_id, int(size), float(cost))
        for iteration, stats in enumerate(history, start=1)
        for cluster_id, size, cost in zip(
            initial_centres.numbers, stats.sizes, stats.costs, strict=True
        )
    ]
    return centre_table(
        df.sparkSession,
        metrics,
        "round_no int, prediction int, n_rows bigint, sse double",
        initial_centres.features,
        np.vstack([stats.means for stats in history]),
    )


def fit_centres(
    cloud: PointCloud, ks: Sequence[int], settings: FitSettings
) -> list[np.ndarray]:
    """Initialise and fit one set of centres for each of ``ks``.

    Each set is sorted by its coordinates, so that identical clusterings get the same cluster IDs.
    """
    if not ks or min(ks) < 1:
        raise ValueError(f"need at least one cluster, got k = {list(ks)}")
    candidates = sample_candidates(cloud, max(ks), settings.seed)
    initial_centres = [
        candidates.best_start(k, settings.seed, settings.restarts) for k in ks
    ]
    return [
        centres[np.lexsort(centres.T[::-1])]
        for centres in converge(cloud, initial_centres, settings)
    ]


def converge(
    cloud: PointCloud, initial_centres: Sequence[np.ndarray], settings: FitSettings
) -> list[np.ndarray]:
    """Run k-means from each set of initial centres, sharing the passes over all rows."""

    def assign(active: Mapping[int, np.ndarray]) -> list[IterationStats]:
        stats = assign_rows(cloud, list(active.values()))
        return [
            IterationStats(
                s.sizes, _reseed_empty_clusters(cloud, s, settings.tolerance)
            )
            for s in stats
        ]

    return list(iterate(dict(enumerate(initial_centres)), assign, settings).values())


def iterate(
    initial_centres: Mapping[int, np.ndarray],
    assign: Callable[[Mapping[int, np.ndarray]], list[IterationStats]],
    settings: FitSettings,
) -> dict[int, np.ndarray]:
    """Iteratively update sets of centres using ``assign``, skipping those that have converged."""
    fitted = dict(initial_centres)
    active = dict(initial_centres)
    for iteration in range(settings.max_iter):
        if not active:
            break
        for (index, centres), stats in zip(
            list(active.items()), assign(active), strict=True
        ):
            means = stats.means
            delta, fitted[index] = means - fitted[index], means
            if _max_centre_shift(centres, means) <= settings.tolerance:
                del active[index]
            elif (
                iteration and stats.sizes.all() and np.vdot(means - centres, delta) > 0
            ):
                active[index] = means + _MOMENTUM * delta
            else:
                active[index] = means
    return fitted


def assign_rows(
    cloud: PointCloud, centre_sets: Sequence[np.ndarray], with_costs: bool = False
) -> list[IterationStats]:
    """Assign every row to its nearest centre in each set, all in one pass."""
    totals = cloud.fold(
        lambda _, x: [cluster_totals(x, c, with_costs) for c in centre_sets]
    )
    return [
        IterationStats(sizes, cluster_means(sizes, sums, centres), *costs)
        for centres, (sizes, sums, *costs) in zip(centre_sets, totals, strict=True)
    ]


def centre_table(
    spark: SparkSession,
    metrics: Iterable[Sequence],
    metrics_schema: str,
    features: Sequence[str],
    points: np.ndarray,
) -> DataFrame:
    """Build a DataFrame with one row per centre: its ``metrics``, then a column per coordinate."""
    rows = [
        (*values, *point)
        for values, point in zip(metrics, points.tolist(), strict=True)
    ]
    schema = ", ".join([metrics_schema, *(f"`{name}` double" for name in features)])
    return create_local_dataframe(spark, rows, schema)


def _lloyd_iterations(
    cloud: PointCloud, centres: np.ndarray, settings: FitSettings
) -> Iterator[IterationStats]:
    for _ in range(settings.max_iter):
        [stats] = assign_rows(cloud, [centres], with_costs=True)
        yield stats
        if _max_centre_shift(centres, stats.means) <= settings.tolerance:
            return
        centres = stats.means


def _reseed_empty_clusters(
    cloud: PointCloud, stats: IterationStats, tolerance: float
) -> np.ndarray:
    """Return the means, reseeding each empty cluster at the row farthest from any centre."""
    means = stats.means.copy()
    if cloud.n_rows:
        for empty_index in np.flatnonzero(stats.sizes == 0):
            farthest = find_extreme_row(cloud, means)
            if farthest.distance <= tolerance**2:
                break
            means[empty_index] = farthest.point
    return means


def _max_centre_shift(before: np.ndarray, after: np.ndarray) -> float:
    return float(np.linalg.norm(after - before, axis=1).max())
