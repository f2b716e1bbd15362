"""Feature drift detection between new data and a model's training data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode_outer, when

from larder.functions.numbers import is_finite
from larder.functions.sql_text import double_literal, quoted
from larder.learning.features import filter_valid_rows
from larder.learning.points import point_cloud
from larder.learning.quantiles import rank_at_percent, values_at_ranks
from larder.runtime import create_local_dataframe


def population_stability(
    baseline_df: DataFrame,
    batches_df: DataFrame,
    features: Sequence[str],
    batch_col: str,
    key: str = "id",
) -> DataFrame:
    """Compute the population stability index, ``psi``, per batch and feature of ``batches_df``.

    Bin edges are the baseline's exact deciles, and bin counts use add-one smoothing. Only rows
    whose features are all finite are counted; the PSI is null if either side has no such rows. A
    value above 0.25 is commonly treated as a signal to refit the model.
    """
    with point_cloud(filter_valid_rows(baseline_df, features), features, key) as cloud:
        deciles = values_at_ranks(
            cloud,
            lambda _, points: dict(zip(features, points)),
            lambda n: tuple(
                rank_at_percent(n, percent) for percent in range(10, 100, 10)
            ),
        )
        cuts = {name: np.unique(deciles.get(name, [])) for name in features}
        baseline_histograms = cloud.fold(
            lambda _, points: list(map(_histogram, points, cuts.values()))
        )

    rows = [
        (batch_id, name, int(observed.sum()), _compute_psi(observed, expected))
        for batch_id, histograms in _load_histograms(
            batches_df, cuts, batch_col
        ).items()
        for name, observed, expected in zip(
            features, histograms, baseline_histograms, strict=True
        )
    ]
    schema = f"{quoted(batch_col)} int, feature_name string, n_rows bigint, psi double"
    return create_local_dataframe(baseline_df.sparkSession, rows, schema)


def _histogram(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.bincount(cuts.searchsorted(values), minlength=len(cuts) + 1)


def _load_histograms(
    batches_df: DataFrame, cuts: Mapping[str, np.ndarray], batch_col: str
) -> dict[int, list[np.ndarray]]:
    """Compute histograms in a single pass, collecting at most 11 counts per batch and feature."""

    def bucketize(name: str) -> Column:
        indicators = (
            f"int(double({quoted(name)}) > {double_literal(cut)})" for cut in cuts[name]
        )
        return expr(" + ".join(["0", *indicators]))

    bins = when(is_finite(*cuts), array(*map(bucketize, cuts)))
    binned_df = batches_df.select(batch_col, posexplode_outer(bins))
    histograms = defaultdict(
        lambda: [np.zeros(len(edges) + 1) for edges in cuts.values()]
    )
    for batch_id, feature_idx, bin_idx, n_rows in (
        binned_df.groupBy(*binned_df.columns).count().collect()
    ):
        batch_histograms = histograms[batch_id]
        if feature_idx is not None:
            batch_histograms[feature_idx][bin_idx] = n_rows
    return histograms


def _compute_psi(observed: np.ndarray, expected: np.ndarray) -> float | None:
    if not (observed.any() and expected.any()):
        return None
    p_observed, p_expected = (
        (counts + 1) / (counts + 1).sum() for counts in (observed, expected)
    )
    return float((p_observed - p_expected) @ np.log(p_observed / p_expected))
