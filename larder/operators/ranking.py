"""Top-N selection over a table or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only if ``order_by`` is unique."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a group of any size shuffles at
    most ``n`` rows per task. This optimization only applies to small limits. A larger one raises
    ``ValueError``, because it would shuffle entire groups into single tasks.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        raise ValueError(
            f"raise spark.sql.optimizer.windowGroupLimitThreshold to {n} or more"
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` (nulls lowest).

    Ties are broken by the greatest values in the other columns, so the result never depends on
    row order. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)
