"""Approximate column statistics with shuffle sizes independent of table size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from larder.functions.numbers import is_finite
from larder.runtime import create_local_dataframe


def distinct_growth(
    df: DataFrame, batch_col: str, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate each column's per-batch and cumulative distinct counts.

    HyperLogLog sketches of ``2**precision`` registers have a standard error of 0.8% by default.
    """
    # Hash the values first because the sketch would ignore empty strings.
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in columns}
    sketches = df.groupBy(batch_col).agg(
        *(
            hll_sketch_agg(hashed, precision).alias(name)
            for name, hashed in hashes.items()
        )
    )
    window = Window.partitionBy("column_name").orderBy(batch_col)
    return sketches.unpivot(batch_col, list(columns), "column_name", "sketch").select(
        batch_col,
        "column_name",
        hll_sketch_estimate("sketch").alias("batch_distinct"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "running_distinct"
        ),
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return the values found in more than ``share`` of a column's non-null rows, with counts.

    A frequent-items sketch yields at most ``2 / share`` candidates per column, with no false
    negatives. A second pass counts those candidates and combines all other values into one group.
    """
    candidate_dfs = []
    for name in columns:
        non_null_df = df.select(col(name).alias("value")).filter(
            col("value").isNotNull()
        )
        candidates = non_null_df.stat.freqItems(["value"], share / 2).first()[0]
        candidate = when(col("value").isin(candidates), col("value").cast("string"))
        candidate_dfs.append(
            non_null_df.select(lit(name), candidate).toDF("column_name", "value_text")
        )

    counts = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("n_estimate"))
        .withColumn(
            "n_rows", F.sum("n_estimate").over(Window.partitionBy("column_name"))
        )
    )
    is_frequent = col("value_text").isNotNull() & (
        col("n_estimate") > share * col("n_rows")
    )
    return counts.filter(is_frequent).drop("n_rows")


def split_hot_keys(
    df: DataFrame, key: str, share: float = 1e-4
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and all other rows, without shuffling either.

    A frequent-items sketch finds every key in more than ``share`` of the rows, plus some false
    positives. It returns at most ``1 / share`` keys, so the broadcast does not grow with the table.
    """
    keys_df = df.select(key)
    # Collect so that both outputs use the same keys; recomputing the sketch could change them.
    hot_keys = keys_df.stat.freqItems([key], share).first()[0]
    hot_keys_df = broadcast(
        create_local_dataframe(df.sparkSession, zip(hot_keys), keys_df.schema)
    )
    return df.join(hot_keys_df, key, "left_semi"), df.join(
        hot_keys_df, key, "left_anti"
    )


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of each column's finite values, within ``rank_error`` of true rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    finite_cols = {
        name: when(is_finite(name), col(name).cast("double")) for name in columns
    }
    estimates_df = df.agg(
        *(
            percentile_approx(value, fractions, accuracy).alias(name)
            for name, value in finite_cols.items()
        )
    )
    return (
        estimates_df.unpivot([], list(columns), "column_name", "estimates")
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile_no"))
        .select(
            "column_name", "percentile_no", get("estimates", "place").alias("estimate")
        )
    )
