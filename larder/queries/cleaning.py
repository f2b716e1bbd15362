"""Queries that clean products for the mart and catalogue, and refresh the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from larder.functions.numbers import is_finite, round_half_even
from larder.learning.regression import add_linear_estimate
from larder.operators import coordinates
from larder.operators.changes import apply_upserts
from larder.operators.missing import blanks_to_null, impute_frequent
from larder.plans import catalog, mart, scoring
from larder.queries.dataset import read_table, create_workspace_with_table
from larder.runtime import cached
from larder.schemas import (
    COORDINATES,
    MART_SCHEMA,
    PACKAGING,
    RAW_NUTRIENTS,
    SCORE,
    SITE,
    VERSION_COLUMNS,
)
from larder.sources.workspace import Workspace


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric mart from the raw table, export it to CSV and read it back."""
    workspace = create_workspace_with_table(spark, data_dir, "raw_products")
    mart.build_mart(workspace, "raw_products", "mart")
    return workspace.scan_stage("mart", MART_SCHEMA)


def packaging_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart's packaging labels, with counts and alphabetical codes."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return mart.publish_dictionary(
        Workspace.scratch(spark), raw_df, "packaging_dictionary"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw products and imputed values by cleaning outcome (kept, or the drop reason)."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return mart.audit_cleaning_outcomes(
        Workspace.scratch(spark), raw_df, "dropped_products"
    )


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows that change after the updates are upserted into the raw table."""
    workspace = Workspace.scratch(spark)
    raw_df = read_table(spark, data_dir, "raw_products")
    updates_df = read_table(spark, data_dir, "product_updates")
    mart.overwrite_mart(workspace, raw_df, "mart")
    with cached(apply_upserts(raw_df, updates_df, "id", VERSION_COLUMNS)) as merged_df:
        return mart.refresh_mart(workspace, merged_df, "mart")


def extend_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stable packaging labels from the raw table, then extend them with later batches."""
    workspace = Workspace.scratch(spark)
    scoring.initialize_dictionary(
        workspace, read_table(spark, data_dir, "raw_products"), "labels"
    )
    updates_df = read_table(spark, data_dir, "product_updates")
    return scoring.extend_dictionary(workspace, updates_df, "labels")


def export_complete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump's products that are complete after imputation to CSV and read them back."""
    dump_df = read_table(spark, data_dir, "product_dump")
    return catalog.export_complete_products(
        Workspace.scratch(spark), dump_df, "complete_products"
    )


def impute_runner_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the dump's packaging, site and category using their second most frequent values."""
    columns = [PACKAGING, SITE, "main_category"]
    text_df = blanks_to_null(
        read_table(spark, data_dir, "product_dump").select("row_no", *columns)
    )
    return impute_frequent(
        text_df, columns, "runner_up", [PACKAGING], count_as="n_filled"
    )


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's coordinates, exact and rounded for plotting, or null if unparseable."""
    sites_df = read_table(spark, data_dir, "raw_products").select("id", SITE)
    return coordinates.parse_coordinates(sites_df, SITE, COORDINATES).withColumns(
        {
            "lat_rounded": round_half_even(col("fp_lat")),
            "lon_rounded": round_half_even(col("fp_lon")),
        }
    )


def estimate_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing scores by linear regression on the three nutrients, where all are valid."""
    products_df = read_table(spark, data_dir, "raw_products")
    for nutrient in RAW_NUTRIENTS:
        products_df = products_df.filter(col(nutrient).between(0, 100))
    scores_df = products_df.withColumn(
        "known_score", when(is_finite(SCORE), col(SCORE))
    )
    return add_linear_estimate(scores_df, RAW_NUTRIENTS, "known_score").select(
        "id", col("known_score").isNull().alias("imputed"), "known_score", "estimate"
    )
