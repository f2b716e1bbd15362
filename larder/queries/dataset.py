"""Readers for the product tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from larder.learning.centres import Centres, read_centre_sets
from larder.learning.features import filter_valid_rows
from larder.schemas import (
    CENTRE_SETS_SCHEMA,
    DUMP_SCHEMA,
    FEATURES,
    LINES_SCHEMA,
    RAW_SCHEMA,
    DOUBLE_MART_SCHEMA,
    UPDATES_SCHEMA,
)
from larder.sources.workspace import Workspace

TABLE_SCHEMAS = {
    "raw_products": RAW_SCHEMA,
    "product_updates": UPDATES_SCHEMA,
    "ingest_lines": LINES_SCHEMA,
    "product_dump": DUMP_SCHEMA,
    "product_features": DOUBLE_MART_SCHEMA,
    "start_centroids": CENTRE_SETS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_workspace_with_table(
    spark: SparkSession, data_dir: str, name: str
) -> Workspace:
    """Create a scratch workspace and register the named table from ``data_dir`` in it."""
    workspace = Workspace.scratch(spark)
    workspace.attach_table(
        name, path=f"{data_dir}/{name}.parquet", schema=TABLE_SCHEMAS[name]
    )
    return workspace


def read_valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``product_features`` that are valid for clustering."""
    return filter_valid_rows(read_table(spark, data_dir, "product_features"), FEATURES)


def centre_sets(spark: SparkSession, data_dir: str) -> dict[int, Centres]:
    """Read the predefined centroid sets, keyed by number of clusters."""
    return read_centre_sets(read_table(spark, data_dir, "start_centroids"), FEATURES)


def read_centres(spark: SparkSession, data_dir: str, k: int = 4) -> Centres:
    centres_by_k = centre_sets(spark, data_dir)
    if k not in centres_by_k:
        raise ValueError(
            f"start_centroids has no set for k = {k}, only for {sorted(centres_by_k)}"
        )
    return centres_by_k[k]


def read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid feature rows and assign each to the nearest of the four predefined centroids."""
    return read_centres(spark, data_dir).label(read_valid_features(spark, data_dir))
