"""Feature rows cached as NumPy blocks for iterative algorithms.

A pass is one Spark job: every task summarises its blocks, and the summaries, whose size depends
only on the model, are merged. Several models can share a pass, and no pass triggers code
generation, as a SQL plan with new centre literals would. The cache keeps its lineage, so blocks on
a lost executor are recomputed from the source. Summaries are merged in partition order, so that
sums are reproducible. For a single pass, use ``aggregate_rows``, which skips the cache.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from larder.functions.sql_text import quoted
from larder.runtime import cached, session_settings, enable_pickle_by_value

enable_pickle_by_value()

# Tree aggregation: executors merge about this many summaries at a time until at most this many
# remain for the driver to collect.
MERGE_FAN_IN = 64

# Small Arrow batches let a task process one block while the next is being transferred.
_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_BLOCK_SCHEMA = "n_rows long, keys binary, points binary"
_SUMMARY_SCHEMA = "task long, summary binary"

# Takes a block's keys, of shape (rows,), and its points, of shape (features, rows).
BlockFunction = Callable[[np.ndarray, np.ndarray], Any]
MergeFunction = Callable[[Any, Any], Any]


def add_up(left, right):
    """Add two numbers, arrays or identically nested lists of them element-wise."""
    if isinstance(left, list | tuple):
        return [add_up(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


class PointCloud:
    """Cached blocks of keyed points. Create one with the ``point_cloud`` context manager."""

    def __init__(self, blocks_df: DataFrame, n_features: int):
        self._blocks = blocks_df
        self.n_features = n_features
        counts_df = blocks_df.select(
            "n_rows", (spark_partition_id() + 1).alias("n_tasks")
        )
        n_rows, n_tasks = counts_df.agg(F.sum("n_rows"), F.max("n_tasks")).first()
        self.n_rows = n_rows or 0
        self.n_tasks = n_tasks or 0

    def fold(self, summarise: BlockFunction, merge: MergeFunction = add_up) -> Any:
        """Summarise every block and merge the summaries, which must be small, plain data."""
        summaries_df = _summarise_partitions(
            self._blocks, _deserialise_blocks, summarise, merge
        )
        return _merge_in_order(
            summaries_df, self.n_tasks, summarise, merge, self.n_features
        )


def aggregate_rows(
    df: DataFrame,
    features: Sequence[str],
    summarise: BlockFunction,
    merge: MergeFunction = add_up,
    key: str = "id",
) -> Any:
    """Aggregate ``df`` like ``PointCloud.fold``, in a single pass and without caching."""
    features_df = _keyed_features(df, features, key)
    summaries_df = _summarise_partitions(features_df, _as_blocks, summarise, merge)
    with session_settings(df.sparkSession, _ARROW_CONF):
        n_tasks = features_df.rdd.getNumPartitions()
        return _merge_in_order(summaries_df, n_tasks, summarise, merge, len(features))


@contextmanager
def point_cloud(
    df: DataFrame, features: Sequence[str], key: str = "id"
) -> Iterator[PointCloud]:
    """Cache the finite ``features`` and the integer ``key`` of ``df`` within the context."""

    def serialise_batches(batches):
        return (_serialise_block(*block) for block in _as_blocks(batches))

    blocks_df = _keyed_features(df, features, key).mapInArrow(
        serialise_batches, _BLOCK_SCHEMA
    )
    with session_settings(df.sparkSession, _ARROW_CONF), cached(blocks_df):
        yield PointCloud(blocks_df, len(features))


def _summarise_partitions(
    df: DataFrame, read_blocks: Callable, summarise: BlockFunction, merge: MergeFunction
) -> DataFrame:
    """Return one row per non-empty partition, with its partition ID and summary."""

    def summarise_partition(batches):
        summaries = (summarise(keys, points) for keys, points in read_blocks(batches))
        for first in summaries:
            yield _summary_row(
                TaskContext.get().partitionId(), reduce(merge, summaries, first)
            )

    return df.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)


def _merge_in_order(
    summaries_df: DataFrame,
    n_tasks: int,
    summarise: BlockFunction,
    merge: MergeFunction,
    n_features: int,
) -> Any:
    fan_in = MERGE_FAN_IN

    def merge_adjacent(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        keyed_summaries = (
            (row["task"] // fan_in, pickle.loads(row["summary"])) for row in rows
        )
        for group, members in groupby(keyed_summaries, itemgetter(0)):
            yield _summary_row(group, reduce(merge, map(itemgetter(1), members)))

    while n_tasks > fan_in:
        n_tasks = -(-n_tasks // fan_in)
        shuffled_df = summaries_df.repartition(n_tasks, expr(f"task div {fan_in}"))
        summaries_df = shuffled_df.sortWithinPartitions("task").mapInArrow(
            merge_adjacent, _SUMMARY_SCHEMA
        )
    if rows := sorted(summaries_df.collect()):
        return reduce(merge, (pickle.loads(row.summary) for row in rows))
    return summarise(np.empty(0, np.int64), np.empty((n_features, 0)))


def _summary_row(task: int, summary: Any) -> pa.RecordBatch:
    return pa.record_batch({"task": [task], "summary": [pickle.dumps(summary)]})


def _keyed_features(df: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    features_df = df.selectExpr(
        f"bigint({quoted(key)})", *(f"double({quoted(f)})" for f in features)
    )
    return features_df.toDF(*(f"column_{i}" for i in range(len(features) + 1)))


def _as_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        keys, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        points = np.stack(columns)
        if batch[0].null_count or not np.isfinite(points).all():
            raise ValueError("keys must be present and features finite")
        yield keys, points


def _serialise_block(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
    block = {
        "n_rows": [len(keys)],
        "keys": [keys.tobytes()],
        "points": [points.tobytes()],
    }
    return pa.record_batch(block)


def _deserialise_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for key_bytes, point_bytes in zip(batch["keys"], batch["points"], strict=True):
            keys = np.frombuffer(key_bytes.as_buffer(), np.int64)
            yield keys, np.frombuffer(point_bytes.as_buffer()).reshape(-1, len(keys))
