"""Distributed row numbering that avoids a single-partition shuffle."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from larder.operators.columns import select_columns
from larder.operators.lookup import broadcast_budget
from larder.runtime import cut_lineage, create_local_dataframe

# Conservative size estimate for one row of the broadcast offset table.
_RUN_BYTES = 256


def add_surrogate_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add a unique, non-negative, non-consecutive 64-bit id, stable only once materialized."""
    return df.withColumn(id_col, monotonically_increasing_id())


def add_row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    index_col: str = "row_index",
    restart_at: str | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``, which must be unique.

    ``restart_at`` names a low-cardinality, non-null column; the index restarts for each value.
    """
    sort_cols = [restart_at, *order_by] if restart_at else list(order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned_df = sorted_df.withColumn("_partition", spark_partition_id())
    return _number_runs(partitioned_df, restart_at, index_col).drop("_partition")


def _number_runs(df: DataFrame, restart_at: str | None, index_col: str) -> DataFrame:
    """Index rows that are already arranged in sorted runs, each within a single partition.

    A row's index is its position in its run plus the sizes of the preceding runs. Only those sizes
    are collected: one small row per shuffle partition, which Spark tracks anyway.
    The rows are materialized first because range boundaries are resampled on every evaluation.
    """
    materialized_df = cut_lineage(
        df.withColumn(index_col, monotonically_increasing_id())
    )
    keys = ["_partition", restart_at] if restart_at else ["_partition"]
    run_stats = (
        materialized_df.groupBy(*keys).agg(F.min(index_col), count("*")).collect()
    )

    running_counts = Counter()
    offsets = []
    for *key, min_id, n_rows in sorted(run_stats, key=lambda row: row[0]):
        group = key[1] if restart_at else None
        offsets.append((*key, running_counts[group] - min_id))
        running_counts[group] += n_rows
    if not any(offset for *_, offset in offsets):
        return materialized_df

    schema = StructType([materialized_df.schema[key] for key in keys]).add(
        "_shift", "long"
    )
    offsets_df = create_local_dataframe(df.sparkSession, offsets, schema)
    can_broadcast = len(offsets) * _RUN_BYTES <= broadcast_budget(df.sparkSession)
    joined_df = materialized_df.join(
        broadcast(offsets_df) if can_broadcast else offsets_df, keys
    )
    return select_columns(
        joined_df.withColumn(index_col, col(index_col) + col("_shift")),
        materialized_df.columns,
    )
