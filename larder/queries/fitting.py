"""Feature scaling and model fitting queries. All fits are seeded for reproducibility."""

from pyspark.sql import DataFrame, SparkSession

from larder.learning import evaluation, features, projection, trimmed
from larder.learning.hierarchy import bisect_rows
from larder.learning.kmeans import trace_kmeans
from larder.learning.mixture import fit_mixture
from larder.learning.points import point_cloud
from larder.learning.seeding import farthest_first
from larder.operators.changes import apply_upserts
from larder.plans import catalog, clustering, publishing
from larder.plans.mart import compute_mart
from larder.queries.dataset import read_centres, read_table, read_valid_features
from larder.runtime import cached, create_local_dataframe
from larder.schemas import CATALOG_SCHEMA, FEATURES, NUMBERS, VERSION_COLUMNS
from larder.sources.workspace import Workspace


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters to the cleaned raw products and report their centroids, sizes and costs."""
    with cached(compute_mart(read_table(spark, data_dir, "raw_products"))) as mart_df:
        model = clustering.train_model(Workspace.scratch(spark), mart_df, "groups")
        return clustering.report_model(model, mart_df)


def refit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the four clusters after upserts, preserving cluster IDs, and report centroid shifts."""
    raw_df = read_table(spark, data_dir, "raw_products")
    with cached(compute_mart(raw_df)) as mart_df:
        previous_model = clustering.train_model(
            Workspace.scratch(spark), mart_df, "groups"
        )
    updated_df = apply_upserts(
        raw_df, read_table(spark, data_dir, "product_updates"), "id", VERSION_COLUMNS
    )
    with cached(updated_df), cached(compute_mart(updated_df)) as mart_df:
        return clustering.report_refit(previous_model, mart_df)


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-centred features used to fit k-means."""
    features_df = read_table(spark, data_dir, "product_features")
    return features.center_features(features_df, FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features to zero mean and unit variance so that no high-variance column dominates."""
    features_df = read_table(spark, data_dir, "product_features")
    return features.center_features(features_df, FEATURES, with_std=True)


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a four-cluster model, then report its centroids, sizes and costs."""
    workspace = Workspace.scratch(spark)
    features_df = read_table(spark, data_dir, "product_features")
    clustering.train_model(workspace, features_df, "four_groups", k=4)
    return clustering.report_model(
        clustering.load_model(workspace, "four_groups"), features_df
    )


def sampled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters on a 10% sample to save compute, then evaluate on all products."""
    features_df = read_table(spark, data_dir, "product_features")
    return clustering.report_model(
        clustering.fit_on_sample(features_df, k=4, share=0.1), features_df
    )


def cluster_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products on standardised features so that all features have equal weight."""
    features_df = read_table(spark, data_dir, "product_features")
    return clustering.cluster_table(features_df, FEATURES, k=4, with_std=True).select(
        "id", "prediction"
    )


def cluster_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, cluster and publish the dump's catalogue, and return the resulting keyed table."""
    workspace = Workspace.scratch(spark)
    catalog.prepare_catalog(
        workspace, read_table(spark, data_dir, "product_dump"), "catalog"
    )
    return publishing.cluster_and_publish(workspace, "catalog", "catalog_clusters", k=4)


def trace_catalog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump row's barcode and name with its published label or exclusion reason."""
    workspace = Workspace.scratch(spark)
    dump_df = read_table(spark, data_dir, "product_dump")
    catalog.prepare_catalog(workspace, dump_df, "catalog")
    publishing.cluster_and_publish(workspace, "catalog", "catalog_clusters", k=4)
    return publishing.trace_labels(workspace, dump_df, "catalog_clusters")


def catalog_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means elbow curve for the dump's catalogue, to choose k before publishing."""
    workspace = Workspace.scratch(spark)
    catalog.prepare_catalog(
        workspace, read_table(spark, data_dir, "product_dump"), "catalog"
    )
    return clustering.sweep_folder(workspace, "catalog", schema=CATALOG_SCHEMA)


def kmeans_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report k-means convergence per iteration, starting from the four predefined centroids."""
    return trace_kmeans(
        read_valid_features(spark, data_dir), read_centres(spark, data_dir)
    )


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run trimmed k-means from the four predefined centroids, ignoring the farthest 1% of rows."""
    return trimmed.trimmed_kmeans(
        read_valid_features(spark, data_dir), read_centres(spark, data_dir)
    )


def farthest_first_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten products by farthest-first traversal; the first ``k`` can seed ``k`` clusters."""
    with point_cloud(read_valid_features(spark, data_dir), FEATURES) as points:
        seeds = farthest_first(points, n_picks=10)
    rows = [(rank, seed.key, seed.distance) for rank, seed in enumerate(seeds, start=1)]
    return create_local_dataframe(
        spark, rows, "pick_no int, id bigint, squared_distance double"
    )


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for k=2 to 10 on standardised features and flag the best k."""
    return evaluation.choose_k(read_valid_features(spark, data_dir), FEATURES)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between five k=4 fits with different random initialisations."""
    return evaluation.cluster_stability(read_valid_features(spark, data_dir), FEATURES)


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's assignments in a hierarchy of two, four and eight clusters."""
    return bisect_rows(read_valid_features(spark, data_dir), FEATURES, depth=3).drop(
        *FEATURES
    )


def soft_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's membership probabilities for four nutrient clusters."""
    valid_df = features.filter_valid_rows(
        read_table(spark, data_dir, "product_features"), NUMBERS
    )
    labelled_df = fit_mixture(valid_df, NUMBERS, k=4).label(valid_df)
    return labelled_df.select("id", "prediction", "p0", "p1", "p2", "p3")


def project_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product onto the first two principal components for plotting."""
    projected_df = projection.project_components(
        read_valid_features(spark, data_dir), FEATURES
    )
    return projected_df.drop(*FEATURES)
