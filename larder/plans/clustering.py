"""Clustering jobs for marts, catalogs and CSV files. Keys are kept but never used as features."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64
from pyspark.sql.types import IntegralType, NumericType, StructType

from larder.functions.sql_text import quoted
from larder.learning.centres import Centres
from larder.learning.describe import cluster_sizes
from larder.learning.features import filter_invalid_rows, filter_valid_rows
from larder.learning.kmeans import (
    KMeansModel,
    centre_table,
    elbow_sweep,
    fit_kmeans,
    refit_kmeans,
)
from larder.operators.columns import select_columns
from larder.operators.numbering import add_surrogate_id
from larder.runtime import cached, disk_caches, create_local_dataframe
from larder.schemas import FEATURES, MART_SCHEMA
from larder.sources.delimited import write_csv
from larder.sources.workspace import Workspace

log = logging.getLogger(__name__)


def cluster_table(
    df: DataFrame,
    features: Sequence[str],
    k: int = 4,
    with_std: bool = False,
    key: str = "id",
) -> DataFrame:
    """Fit ``k`` clusters to the valid rows and return those rows with a ``prediction`` column.

    A surrogate key is generated if the ``key`` column is missing.
    """
    valid_df = filter_valid_rows(df, features)
    if key not in df.columns:
        valid_df = add_surrogate_id(valid_df, key)
    is_integer_key = isinstance(valid_df.schema[key].dataType, IntegralType)
    training_df = (
        valid_df if is_integer_key else valid_df.withColumn(key, xxhash64(quoted(key)))
    )
    model = fit_kmeans(training_df, features, k, with_std=with_std, key=key)
    return model.label(valid_df).drop("squared_distance")


def cluster_file(
    workspace: Workspace, source: str, output: str, k: int = 4
) -> DataFrame:
    """Cluster a numeric CSV file, write the labelled rows to ``output`` and return them.

    Every column except ``id`` or an unnamed index is a feature. If neither exists, ids are
    generated. Rows with a missing, infinite or non-numeric feature are quarantined.
    """
    workspace.require_apart(source, output)
    df = workspace.scan_stage(source, index="id")
    features = [name for name in df.columns if name != "id"]
    if "prediction" in features:
        raise ValueError(f"{source} is labelled already")
    non_numeric_cols = [
        name
        for name in features
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    casts = {
        name: col(quoted(name)).cast("string").try_cast("double")
        for name in non_numeric_cols
    }
    parsed_df = df.withColumn("_as_read", struct("*")).withColumns(casts)
    workspace.set_aside(
        filter_invalid_rows(parsed_df, features).select("_as_read.*"), output
    )

    labelled_df = select_columns(
        cluster_table(parsed_df, features, k), ["id", "prediction", *features]
    )
    n_rows = write_csv(labelled_df, workspace.path(output))
    log.info("labelled %d rows of %s in %s", n_rows, source, output)
    return workspace.scan_stage(output, labelled_df.schema)


def cluster_mart(
    workspace: Workspace,
    mart: str,
    output: str,
    clusters: int | Centres = 4,
    schema: StructType = MART_SCHEMA,
) -> DataFrame:
    """Cluster a mart file or directory, write the labelled rows to ``output`` and return them.

    ``clusters`` is either the number of clusters to fit or precomputed centroids. Rows with a NaN
    or infinite feature are quarantined.
    """
    workspace.require_apart(mart, output)
    with disk_caches() as persist:
        df = persist(workspace.scan_stage(mart, schema))
        workspace.set_aside(filter_invalid_rows(df, FEATURES), output)
        if isinstance(clusters, Centres):
            labelled_df = clusters.label(filter_valid_rows(df, FEATURES))
        else:
            labelled_df = cluster_table(df, FEATURES, clusters)
        # Cast to double: the score is truncated later, and large floats lose precision as text.
        labelled_df = labelled_df.select("id", "prediction", *FEATURES).withColumn(
            "nutrition_score", col("nutrition_score").cast("double")
        )
        n_rows = write_csv(labelled_df, workspace.path(output))
    log.info("labelled %d products in %s", n_rows, output)
    return workspace.scan_stage(output, labelled_df.schema)


def sweep_folder(
    workspace: Workspace,
    source: str,
    k_values: Sequence[int] = range(2, 11),
    schema: StructType = MART_SCHEMA,
) -> DataFrame:
    """Compute the k-means elbow curve for a CSV mart or catalog keyed by its first column."""
    key, *features = schema.names
    df = workspace.scan_stage(source, schema, index=key)
    return elbow_sweep(filter_valid_rows(df, features), features, k_values, key=key)


def train_model(
    workspace: Workspace, df: DataFrame, name: str, k: int = 4
) -> KMeansModel:
    """Fit ``k`` clusters to mart rows and save the model as ``name``."""
    model = fit_kmeans(filter_valid_rows(df, FEATURES), FEATURES, k)
    model.save(workspace.location(f"models/{name}.json"))
    return model


def load_model(workspace: Workspace, name: str) -> KMeansModel:
    return KMeansModel.load(workspace.location(f"models/{name}.json"))


def fit_on_sample(
    df: DataFrame, k: int = 4, share: float = 0.1, min_rows: int = 1000, seed: int = 42
) -> KMeansModel:
    """Fit on a random ``share`` of the valid mart rows or about ``min_rows``, whichever is larger.

    Rows are sampled by a hash of their id, so the sample is stable across task retries and reruns.
    """
    valid_df = filter_valid_rows(df, FEATURES)
    probability = max(share, min_rows / max(valid_df.count(), 1))
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2.0**53
    with cached(valid_df.filter(uniform_hash < probability)) as sample_df:
        return fit_kmeans(sample_df, FEATURES, k)


def report_model(model: KMeansModel, df: DataFrame) -> DataFrame:
    """Return each centroid in original units, with its cluster size and sum of squared errors."""
    features = model.centres.features
    cluster_stats = cluster_sizes(
        model.label(filter_valid_rows(df, features))
    ).collect()
    stats_by_id = {row.prediction: row for row in cluster_stats}
    return centre_table(
        df.sparkSession,
        [
            stats_by_id.get(cluster_id, (cluster_id, 0, 0.0))
            for cluster_id in model.centres.numbers
        ],
        "prediction int, n_rows bigint, sse double",
        features,
        model.original_points,
    )


def report_refit(old_model: KMeansModel, df: DataFrame) -> DataFrame:
    """Refit on new rows and return ``report_model`` plus each centroid's drift (``moved``)."""
    new_model = refit_kmeans(
        filter_valid_rows(df, old_model.centres.features), old_model
    )
    deltas = zip(
        old_model.centres.numbers, new_model.original_points - old_model.original_points
    )
    distances = [
        (cluster_id, float(np.linalg.norm(delta))) for cluster_id, delta in deltas
    ]
    drift_df = create_local_dataframe(
        df.sparkSession, distances, "prediction int, moved double"
    )
    return drift_df.join(report_model(new_model, df), "prediction")
