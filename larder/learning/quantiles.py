"""Exact order statistics for a few very large numeric series, without sorting or shuffling rows.

Spark's ``percentile`` and ``median`` keep a group's distinct values in one task, and a window
sorts the group in one task. Here each pass builds a histogram of the remaining candidates and
narrows the search to the bin containing the target rank. Bins divide the range of 64-bit patterns,
so any series needs at most six passes. Three are typical, because each bin's bounds are tightened
to its minimum and maximum value.
"""

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np

from larder.learning.points import PointCloud

_BIN_BITS = 11
_SIGN_BIT = np.uint64(1 << 63)

# Returns a block's values for each series, by name. Series with no values in it may be omitted.
SeriesFunction = Callable[[np.ndarray, np.ndarray], Mapping[Hashable, np.ndarray]]


class _SearchRange(NamedTuple):
    """The target value's ``rank`` among the values with a bit pattern in ``[low, high]``."""

    rank: int
    low: int
    high: int


def rank_at_percent(n: int, percent: int) -> int:
    """Return the 1-based rank of a percentile: ``percent * n / 100``, rounded up."""
    return max(-(-percent * n // 100), 1)


def middle_ranks(n: int) -> tuple[int, int]:
    """Return the two ranks whose values average to the median of ``n`` values."""
    return (n + 1) // 2, n // 2 + 1


def values_at_ranks(
    cloud: PointCloud,
    series_fn: SeriesFunction,
    ranks_fn: Callable[[int], tuple[int, ...]],
    likely: tuple[float, float] = (-np.inf, np.inf),
) -> dict[Hashable, list[float]]:
    """Return the values at the requested ranks of each non-empty series.

    ``ranks_fn`` maps the length of a series to 1-based ranks in its ascending order. ``likely`` is
    a hint for the range of the results: an accurate one saves passes, and an inaccurate one does
    not affect correctness.
    """
    initial_range = _patterns(np.array(likely, dtype=float)).tolist()

    def build_initial_histograms(keys, points):
        series = series_fn(keys, points).items()
        return {
            name: _build_histogram(_patterns(values), *initial_range)
            for name, values in series
            if len(values)
        }

    searches = {
        name: [
            _narrow_range(histogram, rank) for rank in ranks_fn(int(histogram[0].sum()))
        ]
        for name, histogram in cloud.fold(
            build_initial_histograms, _merge_histograms
        ).items()
    }
    while ranges := {
        (n, s.low, s.high) for n in searches for s in searches[n] if s.low < s.high
    }:
        histograms = _compute_histograms(cloud, series_fn, ranges)
        for name, targets in searches.items():
            for index, (rank, low, high) in enumerate(targets):
                if low < high:
                    targets[index] = _narrow_range(histograms[name, low, high], rank)
    return {
        name: [_bits_to_float(s.low) for s in targets]
        for name, targets in searches.items()
    }


def _compute_histograms(
    cloud: PointCloud, series_fn: SeriesFunction, ranges: set[tuple]
) -> dict:
    def build_block_histograms(keys, points):
        series = series_fn(keys, points)
        histograms = {}
        for name, low, high in ranges:
            patterns = _patterns(series.get(name, np.empty(0)))
            in_range = patterns[(patterns >= low) & (patterns <= high)]
            if len(in_range):
                histograms[name, low, high] = _build_histogram(in_range, low, high)
        return histograms

    return cloud.fold(build_block_histograms, _merge_histograms)


def _build_histogram(patterns: np.ndarray, low: int, high: int) -> list[np.ndarray]:
    """Return each bin's count, min and max bit pattern. Out-of-range values go to the edge bins."""
    shift = np.uint64(max((high - low).bit_length() - _BIN_BITS, 0))
    low, high = np.uint64(low), np.uint64(high)
    bin_indices = ((np.clip(patterns, low, high) - low) >> shift).astype(np.intp)
    bin_max = np.zeros(1 << _BIN_BITS, np.uint64)
    bin_min = ~bin_max
    np.minimum.at(bin_min, bin_indices, patterns)
    np.maximum.at(bin_max, bin_indices, patterns)
    return [np.bincount(bin_indices, minlength=1 << _BIN_BITS), bin_min, bin_max]


def _merge_histograms(left: dict, right: dict) -> dict:
    merged = {**left, **right}
    for name in left.keys() & right.keys():
        operations = zip(
            (np.add, np.minimum, np.maximum), left[name], right[name], strict=True
        )
        merged[name] = [combine(a, b) for combine, a, b in operations]
    return merged


def _narrow_range(histogram: list[np.ndarray], rank: int) -> _SearchRange:
    counts, bin_min, bin_max = histogram
    index = int(np.searchsorted(np.cumsum(counts), rank))
    return _SearchRange(
        rank - int(counts[:index].sum()), int(bin_min[index]), int(bin_max[index])
    )


def _patterns(values: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving unsigned integers, normalising -0.0 to 0.0."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def _bits_to_float(pattern: int) -> float:
    bits = np.uint64(pattern)
    return float((bits ^ _SIGN_BIT if bits & _SIGN_BIT else ~bits).view(np.float64))
