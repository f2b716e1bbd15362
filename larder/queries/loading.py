"""Queries that ingest source files and upsert updates into keyed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.operators.changes import apply_upserts, audit_batches
from larder.operators.csv_lines import infer_file_schemas
from larder.operators.ranking import preview
from larder.plans import loading
from larder.plans.flow import Pipeline
from larder.plans.publishing import publish_products
from larder.queries.dataset import read_centres, read_table
from larder.runtime import cached
from larder.schemas import RAW_SCHEMA, RAW_TABLE, VERSIONED_TABLE, VERSION_COLUMNS
from larder.sources.workspace import Workspace


def ingest_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files into an empty raw product table and return its contents."""
    lines_df = read_table(spark, data_dir, "ingest_lines")
    return loading.ingest(Workspace.scratch(spark), lines_df, "raw_products", RAW_TABLE)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source lines and return them with their rejection reasons."""
    validated_df = loading.check_lines(
        read_table(spark, data_dir, "ingest_lines"), RAW_TABLE
    )
    return loading.quarantine_lines(
        Workspace.scratch(spark), validated_df, "deliveries"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column names and types to catch schema mismatches before loading."""
    return infer_file_schemas(read_table(spark, data_dir, "ingest_lines"))


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean, cluster and publish the source data, and return the result table."""
    return Pipeline(Workspace.scratch(spark)).run(
        read_table(spark, data_dir, "ingest_lines")
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the stored raw table and return each product's latest version."""
    workspace = Workspace.scratch(spark)
    table = workspace.ensure_table("products", VERSIONED_TABLE)
    loading.seed_table(table, read_table(spark, data_dir, "raw_products"))
    loading.upsert_updates(
        workspace, read_table(spark, data_dir, "product_updates"), table
    )
    return workspace.scan_table("products").select(*RAW_SCHEMA.names)


def prune_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish results after upserts; return current and deleted rows with a ``removed`` flag."""
    workspace = Workspace.scratch(spark)
    centres = read_centres(spark, data_dir)
    raw_df = read_table(spark, data_dir, "raw_products")
    publish_products(workspace, raw_df, centres, "results")
    updates_df = read_table(spark, data_dir, "product_updates")
    with cached(apply_upserts(raw_df, updates_df, "id", VERSION_COLUMNS)) as merged_df:
        removed_df = publish_products(workspace, merged_df, centres, "results")

    def add_removed_flag(df: DataFrame, is_removed: bool) -> DataFrame:
        return df.select("id", lit(is_removed).alias("removed"), *df.columns[1:])

    return add_removed_flag(workspace.scan_table("results"), False).union(
        add_removed_flag(removed_df, True)
    )


def upsert_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed, unchanged, stale, duplicate and null-key rows in each batch."""
    raw_df = read_table(spark, data_dir, "raw_products")
    updates_df = read_table(spark, data_dir, "product_updates")
    return audit_batches(raw_df, updates_df, "id", VERSION_COLUMNS, "batch_no")


def add_surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a surrogate key to the dump rows, since barcodes can be missing or duplicated."""
    dump_df = read_table(spark, data_dir, "product_dump").select(
        "row_no", "code", "product_name"
    )
    stored_df = loading.overwrite_with_surrogate_key(
        Workspace.scratch(spark), dump_df, "dump_products"
    )
    return stored_df.select("row_no", "id", "code", "product_name")


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 stored products by ID as a post-load sanity check."""
    return preview(read_table(spark, data_dir, "raw_products"), 20, order_by=["id"])
