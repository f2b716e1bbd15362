"""Queries that assign products to predefined centres and summarise the resulting clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.text import lowercase
from larder.learning import describe, evaluation
from larder.learning.features import filter_valid_rows
from larder.operators.changes import get_latest_writes
from larder.plans import scoring
from larder.plans.mart import encode_products
from larder.queries.dataset import (
    centre_sets,
    read_centres,
    read_labelled_features,
    read_table,
    read_valid_features,
)
from larder.schemas import (
    COORDINATES,
    FEATURES,
    NUMBERS,
    PACKAGING,
    RAW_NUMERIC_COLUMNS,
    SITE,
    VERSION_COLUMNS,
)
from larder.sources.workspace import Workspace


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to the nearest of four predefined centres, with its squared distance."""
    return read_labelled_features(spark, data_dir).select(
        "id", "prediction", "squared_distance"
    )


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost, empty clusters and largest cluster for each set of centres."""
    features_df = read_valid_features(spark, data_dir)
    candidate_centres = centre_sets(spark, data_dir)
    return evaluation.cluster_cost(features_df, FEATURES, candidate_centres)


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score (-1 to 1) of each cluster for each set of centres."""
    features_df = read_valid_features(spark, data_dir)
    candidate_centres = centre_sets(spark, data_dir)
    return evaluation.silhouette_by_cluster(features_df, FEATURES, candidate_centres)


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cluster assignments change between the sets of k and k + 1 centres."""
    features_df = read_valid_features(spark, data_dir)
    candidate_centres = centre_sets(spark, data_dir)
    return evaluation.cluster_transitions(features_df, FEATURES, candidate_centres)


def feature_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's variance share and unexplained variance in the unscaled clustering."""
    return describe.feature_variance_shares(
        read_labelled_features(spark, data_dir), FEATURES
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature distributions of each cluster."""
    return describe.feature_profiles(read_labelled_features(spark, data_dir), FEATURES)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most representative products of each cluster, to help name it."""
    return describe.find_exemplars(
        read_labelled_features(spark, data_dir), FEATURES, n=10
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of each cluster farthest from its centre, with the top contributing feature."""
    centres = read_centres(spark, data_dir)
    return describe.find_outliers(
        centres.label(read_valid_features(spark, data_dir)), centres, percent=99
    )


def sample_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 random products per cluster, with weights that sum to the cluster size."""
    return describe.sample_per_cluster(read_labelled_features(spark, data_dir), n=100)


def site_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the products and dominant cluster of each packing site, for plotting on a map."""
    return describe.summarise_sites(
        read_labelled_features(spark, data_dir), *COORDINATES
    )


def cluster_top_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common packaging labels in each mart cluster, with their text."""
    products_df = filter_valid_rows(
        encode_products(read_table(spark, data_dir, "raw_products")), FEATURES
    )
    labelled_df = read_centres(spark, data_dir).label(products_df)
    return describe.top_categories(labelled_df, [PACKAGING, "packaging_label"], n=5)


def cluster_fill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of imputed values per mart cluster. A high share indicates an artefact."""
    raw_df = read_table(spark, data_dir, "raw_products")
    null_flags = {
        "filled_packaging": col(PACKAGING).isNull(),
        "filled_site": col(SITE).isNull(),
    }
    products_df = filter_valid_rows(
        encode_products(raw_df.withColumns(null_flags)), FEATURES
    )
    return describe.flag_shares(
        read_centres(spark, data_dir).label(products_df), list(null_flags)
    )


def cluster_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each dump category across the nutrient clusters."""
    products_df = filter_valid_rows(
        read_table(spark, data_dir, "product_dump"), RAW_NUMERIC_COLUMNS
    )
    category = col("main_category")
    categorised_df = products_df.filter(category != "").withColumn(
        "category", lowercase(category)
    )
    centres = read_centres(spark, data_dir).only(NUMBERS).renamed(RAW_NUMERIC_COLUMNS)
    return describe.category_distribution(centres.label(categorised_df), "category")


def score_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's latest update with a saved model built from the raw table."""
    workspace = Workspace.scratch(spark)
    raw_df = read_table(spark, data_dir, "raw_products")
    scoring.save_scoring_model(
        workspace, raw_df, read_centres(spark, data_dir), "current"
    )
    latest_df = get_latest_writes(
        read_table(spark, data_dir, "product_updates"), "id", VERSION_COLUMNS
    )
    scored_df = scoring.load_scoring_model(workspace, "current").score(latest_df)
    return filter_valid_rows(scored_df, FEATURES).select(
        "id", "packaging_label", "unseen", "prediction"
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that enter, leave or switch nutrient clusters after the updates."""
    raw_df = read_table(spark, data_dir, "raw_products")
    updates_df = read_table(spark, data_dir, "product_updates")
    return scoring.compute_cluster_migration(
        raw_df, updates_df, read_centres(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each update batch's feature drift from the mart, to decide when to refit."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return scoring.compute_feature_drift(
        raw_df, read_table(spark, data_dir, "product_updates")
    )
