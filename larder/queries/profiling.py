"""Queries that profile the product tables before cleaning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.text import lowercase
from larder.operators import frequency, missing, sketches
from larder.operators.profiling import find_out_of_range, profile_columns
from larder.plans.catalog import FILLABLE, REQUIRED
from larder.queries.dataset import read_table
from larder.schemas import FEATURES, NUTRIENTS, PACKAGING, RAW_NUMERIC_COLUMNS, SITE

# Nutrients are in grams per 100 g, the score is unbounded, and coordinates are in degrees.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(NUTRIENTS, (0, 100)),
    "nutrition_score": (-math.inf, math.inf),
    "fp_lat": (-90, 90),
    "fp_lon": (-180, 180),
}


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packaging and site values, including nulls, and rank them by ascending frequency."""
    counts_df = frequency.value_counts(
        read_table(spark, data_dir, "raw_products"), [PACKAGING, SITE]
    )
    return frequency.sort_by_frequency(counts_df)


def most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode and runner-up imputation candidates for each text column in the dump."""
    columns = ["product_name", PACKAGING, "main_category", SITE]
    text_df = missing.blanks_to_null(
        read_table(spark, data_dir, "product_dump").select(*columns)
    )
    return frequency.imputation_candidates(text_df, columns)


def packaging_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products listing each packaging token (material or shape) and those listing it first."""
    counts_df = frequency.token_counts(
        read_table(spark, data_dir, "raw_products"), PACKAGING
    )
    return counts_df.withColumnRenamed("n_rows", "n_products")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, invalid and distinct counts and summary statistics per raw value column."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return profile_columns(raw_df, [PACKAGING, *RAW_NUMERIC_COLUMNS, SITE])


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of missing required fields in the dump and flag the imputable ones."""
    return missing.missing_patterns(
        read_table(spark, data_dir, "product_dump"), REQUIRED, FILLABLE
    )


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible feature values, which cleaning does not filter out."""
    return find_out_of_range(
        read_table(spark, data_dir, "product_features"), "id", PLAUSIBLE_RANGES
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate growth in distinct products, packaging values and sites across batches."""
    updates_df = read_table(spark, data_dir, "product_updates")
    normalized_df = updates_df.withColumn(PACKAGING, lowercase(col(PACKAGING)))
    return sketches.distinct_growth(normalized_df, "batch_no", ["id", PACKAGING, SITE])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys, packaging values and sites that occur in more than 1% of updates.

    These heavy hitters indicate imputation candidates and data skew.
    """
    updates_df = read_table(spark, data_dir, "product_updates")
    return sketches.heavy_hitters(updates_df, ["id", PACKAGING, SITE], share=0.01)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles to check its spread and outliers before clustering."""
    features_df = read_table(spark, data_dir, "product_features")
    percentiles_df = sketches.approx_percentiles(
        features_df, FEATURES, [1, 5, 25, 50, 75, 95, 99]
    )
    return percentiles_df.withColumnRenamed("column_name", "feature_name")
