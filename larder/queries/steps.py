"""Queries that run individual pipeline steps on a full table, to inspect each in isolation."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions import numbers, text
from larder.learning import features
from larder.operators import (
    columns,
    encoding,
    frequency,
    missing,
    numbering,
    profiling,
    ranking,
)
from larder.plans import catalog, clustering, loading
from larder.queries.dataset import (
    TABLE_SCHEMAS,
    read_table,
    read_valid_features,
    create_workspace_with_table,
)
from larder.schemas import (
    COLUMN_RENAMES,
    FEATURES,
    MART_SCHEMA,
    NUMBERS,
    PACKAGING,
    RAW_TABLE,
    SCORE,
    SITE,
)
from larder.sources import delimited
from larder.sources.keyed_table import TableLayout
from larder.sources.workspace import Workspace


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw products from the catalog by table name, as the jobs do."""
    return create_workspace_with_table(spark, data_dir, "raw_products").scan_table(
        "raw_products"
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a custom table keyed by barcode, keeping the latest edit per key."""
    dump_df = read_table(spark, data_dir, "product_dump")
    edits_df = dump_df.select(
        "code", "last_modified", "row_no", "product_name", "brands"
    )
    layout = TableLayout(
        edits_df.schema, key="code", version=("last_modified", "row_no")
    )
    workspace = Workspace.scratch(spark)
    table = workspace.ensure_table("barcodes", layout)
    loading.upsert_updates(workspace, edits_df, table)
    return table.read()


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the raw table, keeping each key's highest ``update_id`` regardless of time."""
    workspace = Workspace.scratch(spark)
    table = workspace.ensure_table("products", RAW_TABLE)
    table.replace(read_table(spark, data_dir, "raw_products"))
    updates_df = read_table(spark, data_dir, "product_updates")
    loading.upsert_updates(workspace, updates_df, table, order_by=["update_id"])
    return table.read()


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract CSV files from the dump and ingest them into the raw table."""
    workspace = Workspace.scratch(spark)
    catalog.extract_ingest_csv(
        workspace, read_table(spark, data_dir, "product_dump"), "delivery"
    )
    return loading.ingest(workspace, "delivery", "raw_products")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the update log to CSV and read it back."""
    workspace = create_workspace_with_table(spark, data_dir, "product_updates")
    return loading.export_table(workspace, "product_updates", "writes")


def write_indexed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features to a pandas-style CSV indexed by id and read them back."""
    workspace = Workspace.scratch(spark)
    features_df = read_table(spark, data_dir, "product_features")
    delimited.write_indexed_csv(features_df, workspace.path("features"), index="id")
    return workspace.scan_stage("features", features_df.schema, index="id")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of the dump."""
    return ranking.preview(select_columns(spark, data_dir), 5, order_by=["row_no"])


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every table in the data directory."""
    counts = (
        profiling.row_count(read_table(spark, data_dir, name), name)
        for name in TABLE_SCHEMAS
    )
    return reduce(DataFrame.union, counts)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dump columns required by the product catalog."""
    dump_df = read_table(spark, data_dir, "product_dump")
    return columns.select_columns(dump_df, ["row_no", *catalog.REQUIRED])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text columns from the raw products."""
    return columns.drop_columns(
        read_table(spark, data_dir, "raw_products"), [PACKAGING, SITE]
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw product columns to their mart names."""
    return columns.rename_columns(
        read_table(spark, data_dir, "raw_products"), COLUMN_RENAMES
    )


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the feature rows to the mart schema."""
    return columns.conform_to_schema(
        read_table(spark, data_dir, "product_features"), MART_SCHEMA
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump row's brand and category, filling nulls with "unknown"."""
    names_df = read_table(spark, data_dir, "product_dump").select(
        "row_no", "brands", "main_category"
    )
    return missing.fill_nulls(
        names_df, {"brands": "unknown", "main_category": "unknown"}
    )


def impute_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute packaging and site in the raw products as the mart does, before dropping any rows."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return missing.impute_frequent(raw_df, [PACKAGING, SITE], first_item_of=[PACKAGING])


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw products with missing values, without imputing first."""
    return missing.drop_incomplete(read_table(spark, data_dir, "raw_products"))


def add_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a zero-based row index, ordered by id."""
    return numbering.add_row_index(
        read_table(spark, data_dir, "raw_products").select("id"), ["id"]
    )


def nth_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's second most frequent packaging and site, counting null as a value."""
    return frequency.nth_frequent(
        read_table(spark, data_dir, "raw_products"), [PACKAGING, SITE], 2
    )


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump's brands and categories by descending frequency."""
    dump_df = read_table(spark, data_dir, "product_dump")
    counts_df = frequency.value_counts(
        dump_df, ["brands", "main_category"], keep_null=False
    )
    return frequency.sort_by_frequency(counts_df, ascending=False)


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first item of each product's packaging list."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return raw_df.select("id", text.first_token(col(PACKAGING)).alias("first_item"))


def split_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the second item of each product's packaging list, or null if it has only one."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return raw_df.select("id", text.split_item(col(PACKAGING), 1).alias("second_item"))


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each product's packaging to match the keys of the dictionary tables."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return raw_df.select("id", text.lowercase(col(PACKAGING)).alias(PACKAGING))


def to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw and parsed latitude, to show which formats fail to parse."""
    lat_text = text.first_token(col(SITE))
    parsed_lat = numbers.to_double(lat_text, padded=True)
    raw_df = read_table(spark, data_dir, "raw_products")
    return raw_df.select("id", lat_text.alias("lat_text"), parsed_lat.alias("fp_lat"))


def to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's score to the integer stored in result tables."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return raw_df.select("id", numbers.to_int(col(SCORE)).alias("nutrition_score"))


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each feature row's coordinates to two decimals, as in the product catalog."""
    rounded_cols = (
        numbers.round_half_even(col(name)).alias(name) for name in ("fp_lat", "fp_lon")
    )
    return read_table(spark, data_dir, "product_features").select("id", *rounded_cols)


def encode_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each dump row's category by frequency, with 0 for the most frequent."""
    categories_df = read_table(spark, data_dir, "product_dump").select(
        "main_category", "row_no"
    )
    return encoding.encode_by_frequency(categories_df, "main_category", "category_code")


def encode_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each dump row's product name in code point order."""
    names_df = read_table(spark, data_dir, "product_dump").select(
        "product_name", "row_no"
    )
    return encoding.encode_alphabetical(names_df, "product_name", "name_code")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid product's seven features into an input vector for MLlib models."""
    vectors_df = features.assemble_features(
        read_valid_features(spark, data_dir), FEATURES
    )
    return vectors_df.select("id", vector_to_array("features").alias("features"))


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four clusters by nutrients and score, ignoring site and packaging."""
    features_df = read_table(spark, data_dir, "product_features").select("id", *NUMBERS)
    return clustering.cluster_table(features_df, NUMBERS, k=4)
