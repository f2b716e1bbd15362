"""Publish the latest cluster labels to result tables and trace their lineage to the dump."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.functions.numbers import to_int
from larder.learning.centres import Centres
from larder.learning.features import filter_valid_rows
from larder.plans.catalog import build_catalog_lineage
from larder.plans.clustering import cluster_table
from larder.plans.mart import compute_mart
from larder.schemas import CATALOG_SCHEMA, CATALOG_RESULT_TABLE, FEATURES, RESULT_TABLE
from larder.sources.keyed_table import KeyedTable
from larder.sources.workspace import Workspace


def publish(target: KeyedTable, df: DataFrame) -> DataFrame:
    """Overwrite ``target`` with ``df``, which must have unique keys, and return the deleted rows.

    Upserts and deletes happen in a single write, so readers never see labels from two models.
    """
    previous_df = target.read()
    target.replace(df)
    return previous_df.join(target.read(), target.layout.key, "left_anti")


def publish_products(
    workspace: Workspace, raw_df: DataFrame, centres: Centres, table: str
) -> DataFrame:
    """Recompute the mart, assign clusters and ``publish`` the result; return the deleted rows."""
    labelled_df = centres.label(filter_valid_rows(compute_mart(raw_df), FEATURES))
    valid_df = labelled_df.filter(to_int(col("nutrition_score")).isNotNull())
    return publish(workspace.ensure_table(table, RESULT_TABLE), valid_df)


def cluster_and_publish(
    workspace: Workspace, catalog: str, table: str, k: int = 4
) -> DataFrame:
    """Cluster a catalogue file or directory, publish to a keyed table, and return its rows."""
    target = workspace.ensure_table(table, CATALOG_RESULT_TABLE)
    products_df = workspace.scan_stage(catalog, CATALOG_SCHEMA, index="row_index")
    keyed_df = products_df.withColumnRenamed("row_index", "id")
    publish(target, cluster_table(keyed_df, CATALOG_SCHEMA.names[1:], k))
    return target.read()


def trace_labels(workspace: Workspace, dump: str | DataFrame, table: str) -> DataFrame:
    """Return each dump row's barcode, name and published label, or the reason it has no label."""
    labels_df = workspace.scan_table(table).selectExpr("id AS row_index", "prediction")
    lineage_df = build_catalog_lineage(workspace, dump)
    # Most rows have a null join key. Exclude them from the join to avoid skewing a single task.
    joined_df = lineage_df.filter(col("row_index").isNotNull()).join(
        labels_df, "row_index", "left"
    )
    return lineage_df.filter(col("row_index").isNull()).unionByName(
        joined_df, allowMissingColumns=True
    )
