"""Hierarchical clustering with bisecting k-means.

All groups of a level are fitted in the same passes over one cached copy of the rows. A task finds
a point's group by applying the splits of the ancestor levels.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.evaluation import prevent_inlining, build_feature_columns
from larder.functions.sql_text import quoted, squared_distance
from larder.learning.blocks import cluster_means, cluster_totals, membership_matrix
from larder.learning.kmeans import (
    DEFAULT_FIT_SETTINGS,
    FitSettings,
    IterationStats,
    iterate,
)
from larder.learning.points import PointCloud, add_up, point_cloud
from larder.learning.seeding import Candidates, draw_far_rows, merge_draws

# Rows sampled per group in each of the two rounds that initialise its split.
_N_DRAWS = 16


@dataclass(frozen=True, eq=False)
class _Split:
    """Two centres, and the side (0 or 1) that contains the group's minimum key."""

    centres: np.ndarray
    first_side: int


# Maps each non-empty group of one level to its split.
_Level = Mapping[int, _Split]


def bisect_rows(
    df: DataFrame,
    features: Sequence[str],
    depth: int = 3,
    settings: FitSettings = DEFAULT_FIT_SETTINGS,
    key: str = "id",
) -> DataFrame:
    """Add ``group_2``, ``group_4`` and so on: a row's group after each of ``depth`` splits.

    The children of group ``g`` are ``2g``, which contains its minimum key, and ``2g + 1``. A group
    of identical points is assigned entirely to ``2g``.
    """
    levels = []
    with point_cloud(df, features, key) as cloud:
        for _ in range(depth):
            levels.append(_fit_level(cloud, tuple(levels), settings))

    input_cols = build_feature_columns(f"double({quoted(name)})" for name in features)
    df, parent_sql = df.withColumns(input_cols), "0"
    for level_number, level in enumerate(levels, start=1):
        cases = (
            f"WHEN {g} THEN {_child_group_sql(g, split, [*input_cols])}"
            for g, split in level.items()
        )
        child_expr = expr(f"CASE {parent_sql} {' '.join(cases)} END" if level else "0")
        parent_sql = f"group_{2**level_number}"
        df = df.withColumn(parent_sql, prevent_inlining(child_expr))
    return df.drop(*input_cols)


def _fit_level(
    cloud: PointCloud, above: Sequence[_Level], settings: FitSettings
) -> _Level:
    aggregate = partial(_aggregate_groups, cloud, above)
    samples = dict.fromkeys(range(2 ** len(above)), np.empty((0, cloud.n_features)))
    for seed in (2 * settings.seed, 2 * settings.seed + 1):
        draws = aggregate(
            samples,
            lambda group, keys, points: draw_far_rows(
                keys, points, samples[group], _N_DRAWS, seed
            ),
            partial(merge_draws, n_draws=_N_DRAWS),
        )
        samples = {
            g: np.unique(np.vstack([samples[g], new]), axis=0)
            for g, (_, new) in draws.items()
        }

    def assign(centres: Mapping[int, np.ndarray]) -> list[IterationStats]:
        totals = aggregate(
            centres, lambda group, _, points: cluster_totals(points, centres[group])
        )
        return [
            IterationStats(totals[g][0], cluster_means(*totals[g], centres[g]))
            for g in centres
        ]

    initial_centres = {
        group: Candidates(stats.means, stats.sizes).best_start(
            2, settings.seed, settings.restarts
        )
        for group, stats in zip(samples, assign(samples), strict=True)
    }
    fitted = iterate(initial_centres, assign, settings)

    def find_min_key_side(group, keys, points):
        min_index = keys.argmin()
        return int(keys[min_index]), int(
            membership_matrix(points[:, [min_index]], fitted[group])[1, 0]
        )

    min_key_sides = aggregate(fitted, find_min_key_side, min)
    return {
        group: _Split(fitted[group], side) for group, (_, side) in min_key_sides.items()
    }


def _aggregate_groups(
    cloud: PointCloud,
    above: Sequence[_Level],
    wanted: Collection[int],
    summarise: Callable[[int, np.ndarray, np.ndarray], Any],
    merge: Callable[[Any, Any], Any] = add_up,
) -> dict[int, Any]:
    """Aggregate each non-empty group in ``wanted`` in a single ``PointCloud.fold`` pass."""

    def summarise_block(keys, points):
        groups = np.zeros(len(keys), int)
        for level in above:
            parents = groups.copy()
            for group, split in level.items():
                mask = parents == group
                sides = membership_matrix(points[:, mask], split.centres)[1].astype(int)
                groups[mask] = 2 * group + (sides ^ split.first_side)
        masks = ((group, groups == group) for group in wanted)
        return {
            g: summarise(g, keys[mask], points[:, mask])
            for g, mask in masks
            if mask.any()
        }

    def merge_summaries(left, right):
        return (
            left
            | right
            | {g: merge(left[g], right[g]) for g in left.keys() & right.keys()}
        )

    return dict(sorted(cloud.fold(summarise_block, merge_summaries).items()))


def _child_group_sql(group: int, split: _Split, feature_exprs: Sequence[str]) -> str:
    distances = [squared_distance(feature_exprs, centre) for centre in split.centres]
    children = [2 * group + (side ^ split.first_side) for side in (0, 1)]
    return f"if({distances[0]} <= {distances[1]}, {children[0]}, {children[1]})"
