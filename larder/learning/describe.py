"""Descriptive statistics and profiling reports for a single clustering.

Inputs are labelled rows with the ``prediction`` and ``squared_distance`` columns added by
``Centres.label``. Cluster sizes can be heavily skewed, so no report moves all of a cluster's rows
into a single task.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    desc,
    element_at,
    expr,
    inline,
    least,
    lit,
    min_by,
    rint,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.functions.sql_text import quoted, string_literal
from larder.learning.centres import Centres
from larder.learning.points import aggregate_rows, point_cloud
from larder.learning.quantiles import middle_ranks, rank_at_percent, values_at_ranks
from larder.operators.ranking import top_per_group
from larder.runtime import create_local_dataframe


def cluster_sizes(labelled_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the sum of squared distances, ``sse``, for each non-empty cluster."""
    return labelled_df.groupBy("prediction").agg(
        count("*").alias("n_rows"), F.sum("squared_distance").alias("sse")
    )


def flag_shares(labelled_df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Return each cluster's size and the fraction of rows with each flag set (``<flag>_share``)."""
    shares = (
        avg(col(flag).cast("double")).alias(f"{flag}_share") for flag in flag_cols
    )
    return labelled_df.groupBy("prediction").agg(count("*").alias("n_rows"), *shares)


def feature_profiles(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return summary statistics per cluster and feature, including the exact median."""
    middle_values = _cluster_order_statistics(labelled_df, features, middle_ranks)
    medians = [
        (*group_key, low / 2 + high / 2)
        for group_key, (low, high) in middle_values.items()
    ]
    median_schema = "prediction int, feature_name string, median_value double"

    aggregates = {
        "mean_value": "avg",
        "std_value": "stddev",
        "min_value": "min",
        "max_value": "max",
    }
    profiles_df = _aggregate_features(labelled_df, features, aggregates).join(
        broadcast(
            create_local_dataframe(labelled_df.sparkSession, medians, median_schema)
        ),
        ["prediction", "feature_name"],
    )
    stat_cols = [
        "n_rows",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
    ]
    return profiles_df.select("prediction", "feature_name", *stat_cols)


def feature_variance_shares(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's share of total variance and its within-cluster (unexplained) share."""
    aggregates = {
        "mean": "avg",
        "variance": "var_pop",
        "least": "min",
        "greatest": "max",
    }
    n_rows, mean = col("n_rows"), col("mean")
    feature_window = Window.partitionBy("feature_name")
    overall_mean = F.sum(n_rows * mean).over(feature_window) / F.sum(n_rows).over(
        feature_window
    )
    within_ss = F.sum(when(col("least") < col("greatest"), n_rows * col("variance")))
    between_ss = when(
        F.min("least") < F.max("greatest"), F.sum(n_rows * col("gap") ** 2)
    )
    sums_of_squares = (
        _aggregate_features(labelled_df, features, aggregates)
        .withColumn("gap", mean - overall_mean)
        .groupBy("feature_name")
        .agg(
            (zeroifnull(within_ss) + zeroifnull(between_ss)).alias("total_ss"),
            zeroifnull(within_ss).alias("within_ss"),
        )
        .collect()
    )
    overall_ss = sum(row.total_ss for row in sums_of_squares)
    shares = [
        (
            name,
            total,
            within,
            total / overall_ss if overall_ss else None,
            within / total if total else None,
        )
        for name, total, within in sums_of_squares
    ]
    schema = (
        "feature_name string, total_ss double, within_ss double,"
        " spread_share double, unexplained_share double"
    )
    return create_local_dataframe(labelled_df.sparkSession, shares, schema)


def find_exemplars(
    labelled_df: DataFrame, features: Sequence[str], n: int = 10, key: str = "id"
) -> DataFrame:
    """Return the ``n`` distinct points nearest each centre, with their lowest key and row count.

    A first pass computes a distance threshold per cluster, so only rows within it are grouped.
    """

    def get_smallest_distances(labels, distances):
        return {
            c: np.unique(distances[0, labels == c])[:n]
            for c in np.unique(labels).tolist()
        }

    def merge(left, right):
        return {
            c: np.union1d(left.get(c, []), right.get(c, []))[:n]
            for c in {*left, *right}
        }

    smallest_distances = aggregate_rows(
        labelled_df,
        ["squared_distance"],
        get_smallest_distances,
        merge,
        key="prediction",
    )
    thresholds = {
        cluster_id: float(distances[-1])
        for cluster_id, distances in smallest_distances.items()
    }
    candidates_df = _with_threshold(labelled_df, thresholds).filter(
        "squared_distance <= threshold"
    )
    distinct_df = candidates_df.groupBy(
        "prediction", "squared_distance", *features
    ).agg(F.min(key).alias(key), count("*").alias("n_alike"))
    nearest_df = top_per_group(
        distinct_df, ["prediction"], ["squared_distance", key], n
    )
    return nearest_df.select(
        "prediction", "rank_no", key, "n_alike", "squared_distance"
    )


def find_outliers(
    labelled_df: DataFrame, centres: Centres, percent: int = 99, key: str = "id"
) -> DataFrame:
    """Return rows above their cluster's exact distance percentile.

    ``worst_feature`` names the feature with the largest absolute deviation from the centre.
    """
    percentiles = _cluster_order_statistics(
        labelled_df, ["squared_distance"], lambda n: (rank_at_percent(n, percent),)
    )
    thresholds = {
        cluster_id: value for (cluster_id, _), (value,) in percentiles.items()
    }
    deviations = array(
        *(F.abs(col(name) - centres.coordinate(name)) for name in centres.features)
    )
    max_deviation_pos = array_position("gaps", array_max("gaps")).cast("int")
    return (
        _with_threshold(labelled_df, thresholds)
        .filter("squared_distance > threshold")
        .withColumn("gaps", deviations)
        .withColumn(
            "worst_feature", element_at(lit(list(centres.features)), max_deviation_pos)
        )
        .select(key, "prediction", "squared_distance", "threshold", "worst_feature")
    )


def sample_per_cluster(
    labelled_df: DataFrame, n: int = 100, seed: int = 42, key: str = "id"
) -> DataFrame:
    """Sample ``n`` rows uniformly from each cluster, with weights that sum to the cluster size.

    Rows with the lowest key hashes are selected, so the sample is deterministic across runs.
    """
    keys_df = labelled_df.select("prediction", key)
    sample_df = top_per_group(
        keys_df, ["prediction"], [xxhash64(lit(seed), key), key], n, "draw_no"
    )
    sizes_df = keys_df.groupBy("prediction").agg(count("*").alias("cluster_rows"))
    weight = col("cluster_rows") / least("cluster_rows", lit(n))
    return _join_per_cluster(sample_df, sizes_df).select(
        "prediction", "draw_no", key, "cluster_rows", weight.alias("sample_weight")
    )


def summarise_sites(labelled_df: DataFrame, lat_col: str, lon_col: str) -> DataFrame:
    """Return the row count and most frequent cluster per valid location, rounded to 0.01 degree."""
    has_valid_coords = col(lat_col).between(-90, 90) & col(lon_col).between(-180, 180)
    counts_df = (
        labelled_df.filter(has_valid_coords)
        .groupBy(
            rint(col(lat_col) * 100).cast("int").alias("lat_hundredths"),
            rint(col(lon_col) * 100).cast("int").alias("lon_hundredths"),
            "prediction",
        )
        .agg(count("*").alias("n"))
    )
    return counts_df.groupBy("lat_hundredths", "lon_hundredths").agg(
        F.sum("n").alias("n_rows"),
        count("*").cast("int").alias("n_clusters"),
        min_by("prediction", struct(-col("n"), "prediction")).alias("top_prediction"),
        F.max("n").alias("top_rows"),
    )


def top_categories(
    labelled_df: DataFrame, category_cols: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each cluster's ``n`` most frequent ``category_cols`` values, with their row shares."""
    counts_df = labelled_df.groupBy("prediction", *category_cols).agg(
        count("*").alias("n_rows")
    )
    top_df = top_per_group(
        counts_df, ["prediction"], [desc("n_rows"), *category_cols], n
    )
    share = col("n_rows") / col("cluster_rows")
    return _join_per_cluster(top_df, _total_per_cluster(counts_df)).select(
        "prediction", "rank_no", *category_cols, "n_rows", share.alias("row_share")
    )


def category_distribution(labelled_df: DataFrame, category_col: str) -> DataFrame:
    """Count rows per category and cluster, with their shares of the category and cluster totals."""
    counts_df = labelled_df.groupBy(category_col, "prediction").agg(
        count("*").alias("n_rows")
    )
    category_total = F.sum("n_rows").over(Window.partitionBy(category_col))
    return _join_per_cluster(counts_df, _total_per_cluster(counts_df)).select(
        category_col,
        "prediction",
        "n_rows",
        (col("n_rows") / category_total).alias("category_share"),
        (col("n_rows") / col("cluster_rows")).alias("cluster_share"),
    )


def _cluster_order_statistics(
    labelled_df: DataFrame,
    columns: Sequence[str],
    rank_fn: Callable[[int], tuple[int, ...]],
) -> dict[tuple[int, str], list[float]]:
    """Return the exact values at the ascending ranks given by ``rank_fn``, per cluster and column."""

    def split_by_cluster(labels, points):
        return {
            (cluster_id, name): values
            for cluster_id in np.unique(labels).tolist()
            for name, values in zip(
                columns, points[:, labels == cluster_id], strict=True
            )
        }

    with point_cloud(labelled_df, columns, key="prediction") as cloud:
        return values_at_ranks(cloud, split_by_cluster, rank_fn)


def _aggregate_features(
    labelled_df: DataFrame, features: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    """Return one row per cluster and feature, with ``n_rows`` and the given SQL aggregates."""
    feature_structs = []
    for name in features:
        agg_exprs = (
            f"{agg}(double({quoted(name)})) AS {alias}"
            for alias, agg in aggregates.items()
        )
        feature_structs.append(
            f"struct({string_literal(name)} AS feature_name, {', '.join(agg_exprs)})"
        )
    aggregated_df = labelled_df.groupBy("prediction").agg(
        count("*").alias("n_rows"),
        expr(f"array({', '.join(feature_structs)})").alias("features"),
    )
    return aggregated_df.select("prediction", "n_rows", inline("features"))


def _with_threshold(labelled_df: DataFrame, thresholds: dict[int, float]) -> DataFrame:
    spark = labelled_df.sparkSession
    schema = "prediction int, threshold double"
    return _join_per_cluster(
        labelled_df, create_local_dataframe(spark, thresholds.items(), schema)
    )


def _total_per_cluster(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("prediction").agg(F.sum("n_rows").alias("cluster_rows"))


def _join_per_cluster(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table that has one row per cluster and is therefore safe to broadcast."""
    return df.join(broadcast(lookup_df), "prediction", "left")
