"""Update nutrient cluster centres incrementally from a stream of product updates."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from larder.functions.numbers import is_finite
from larder.learning.blocks import cluster_means, cluster_totals
from larder.learning.centres import Centres
from larder.learning.points import PointCloud, point_cloud
from larder.operators.ranking import latest_per_key
from larder.runtime import create_local_dataframe
from larder.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    NUMBERS,
    RAW_NUMERIC_COLUMNS,
    build_schema,
)
from larder.sources.workspace import Workspace
from larder.streaming.job import DeduplicatingStreamJob
from larder.streaming.state import MicroBatchLog

_STEPS_SCHEMA = build_schema(
    (("batch_no", "prediction"), INT), ("n_points", BIGINT), (NUMBERS, DOUBLE)
)


class _KMeansState(NamedTuple):
    """Cluster centres and cumulative cluster sizes after a source batch."""

    batch_no: int | None
    sizes: np.ndarray
    centres: np.ndarray


class IncrementalKMeans(DeduplicatingStreamJob):
    """Runs one k-means step per ``batch_no``. Each centre is the running mean of its points.

    A micro-batch (``batch_id``) may contain several source batches (``batch_no``), and a source
    batch may span several micro-batches. Source batches must arrive in order, because points are
    never reassigned. A new update for a source batch older than the latest stored one fails the
    job; restart with ``set_aside_late`` to quarantine such updates and continue.
    """

    def __init__(
        self,
        workspace: Workspace,
        output: str,
        start: Centres,
        set_aside_late: bool = False,
    ):
        super().__init__(workspace, output)
        self._set_aside_late = set_aside_late
        self._start = start.only(NUMBERS)
        self._steps = MicroBatchLog(workspace, output, _STEPS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Flag invalid rows instead of dropping them: a source batch with no valid points is
        # still a step.
        is_valid = col("id").isNotNull() & is_finite(*RAW_NUMERIC_COLUMNS)
        features = (
            when(is_valid, col(name)).otherwise(0).alias(name)
            for name in RAW_NUMERIC_COLUMNS
        )
        return stream.select(
            "update_id", "batch_no", is_valid.alias("is_point"), *features
        )

    def load_unseen(self, updates_df: DataFrame, batch_id: int) -> None:
        previous, latest = self._stored_states(batch_id)
        rows = []
        with point_cloud(
            updates_df, ["is_point", *RAW_NUMERIC_COLUMNS], key="batch_no"
        ) as points:
            batch_nos = points.fold(
                lambda point_batch_nos, _: np.unique(point_batch_nos), np.union1d
            )
            if latest.batch_no is not None and (batch_nos < latest.batch_no).any():
                self._turn_away(updates_df, batch_nos[0], latest.batch_no, batch_id)
                batch_nos = batch_nos[batch_nos >= latest.batch_no]
            for batch_no in batch_nos.tolist():
                if batch_no != latest.batch_no:
                    previous = latest
                latest = _update_state(points, batch_no, previous.centres, latest)
                for cluster_id, size, centre in zip(
                    self._start.numbers, latest.sizes, latest.centres
                ):
                    rows.append((batch_no, cluster_id, int(size), *centre.tolist()))
        # Write a single file: there is only one row per cluster and source batch.
        self._steps.write(
            create_local_dataframe(self.workspace.spark, rows, _STEPS_SCHEMA).coalesce(
                1
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return each cluster's centre and size after each source batch."""
        return _get_latest_steps(self._steps.read())

    def _turn_away(
        self,
        updates_df: DataFrame,
        earliest_batch_no: int,
        latest_batch_no: int,
        batch_id: int,
    ) -> None:
        if not self._set_aside_late:
            raise ValueError(
                f"batch {earliest_batch_no} arrived after batch {latest_batch_no}; replay the batches in order into"
                " a new output, or restart with set_aside_late"
            )
        late_df = updates_df.filter(col("batch_no") < latest_batch_no)
        self.workspace.set_aside(late_df, f"{self.name}/delivery-{batch_id}")

    def _stored_states(self, batch_id: int) -> tuple[_KMeansState, _KMeansState]:
        """Load the states of the last two source batches stored before micro-batch ``batch_id``."""
        k = len(self._start.numbers)
        states = [_KMeansState(None, np.zeros(k), self._start.points)] * 2
        steps_df = _get_latest_steps(self._steps.read(before=batch_id))
        rows = sorted(steps_df.orderBy(desc("batch_no")).take(2 * k))
        for offset in range(0, len(rows), k):
            values = np.array([row[2:] for row in rows[offset : offset + k]])
            states.append(
                _KMeansState(rows[offset].batch_no, values[:, 0], values[:, 1:])
            )
        return states[-2], states[-1]


def _update_state(
    points: PointCloud, batch_no: int, centres: np.ndarray, state: _KMeansState
) -> _KMeansState:
    """Assign a source batch's points to their nearest ``centres`` and return the updated state."""

    def compute_totals(point_batch_nos, values):
        return cluster_totals(
            values[1:, (point_batch_nos == batch_no) & (values[0] > 0)], centres
        )

    new_sizes, new_sums = points.fold(compute_totals)
    sizes = state.sizes + new_sizes
    sums = state.centres * state.sizes[:, None] + new_sums
    return _KMeansState(batch_no, sizes, cluster_means(sizes, sums, state.centres))


def _get_latest_steps(steps_df: DataFrame) -> DataFrame:
    return latest_per_key(steps_df, ["batch_no", "prediction"], ["delivery_no"]).drop(
        "delivery_no"
    )
