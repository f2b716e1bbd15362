"""Score new products with a previously fitted model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from larder.functions.numbers import is_finite
from larder.functions.text import lowercase
from larder.learning.centres import Centres
from larder.learning.drift import population_stability
from larder.operators.encoding import assign_new_codes
from larder.operators.lookup import LookupTable
from larder.plans.mart import (
    clean_products,
    compute_mart_fill_values,
    build_packaging_labels,
    parse_products,
)
from larder.schemas import (
    DICTIONARY_TABLE,
    FEATURES,
    NUMBERS,
    PACKAGING,
    RAW_NUMERIC_COLUMNS,
    VERSION_COLUMNS,
)
from larder.sources.workspace import Workspace

# Sentinel cluster IDs for the migration report.
UNSCORABLE, ABSENT = -1, -2


@dataclass(frozen=True)
class ScoringModel:
    """Fill values, packaging labels and centres used to assign raw products to clusters."""

    fills: Mapping[str, str]
    labels: LookupTable
    centres: Centres

    def score(self, products_df: DataFrame) -> DataFrame:
        """Add ``packaging_label``, ``unseen`` and ``prediction``, scoring each row independently.

        All unseen packaging values map to the first unused label. The prediction is null if any
        numeric value or coordinate is missing or non-finite.
        """
        encoded_df = _with_features(products_df, self.fills, self.labels)
        prediction = when(is_finite(*FEATURES), col("prediction"))
        return self.centres.label(encoded_df).withColumn("prediction", prediction)


def save_scoring_model(
    workspace: Workspace, raw_df: DataFrame, centres: Centres, name: str
) -> None:
    """Compute the mart's fill values and labels from ``raw_df`` and save them with ``centres``.

    Models are never overwritten, because running jobs may be reading them. ``model.json`` is
    written last and marks the model as complete.
    """
    model_file = workspace.location(f"models/{name}/model.json")
    if model_file.find_json():
        raise FileExistsError(
            f"the model {name} exists; save the new one under another name"
        )
    fill_values = compute_mart_fill_values(raw_df)
    labels_df = build_packaging_labels(raw_df, fill_values).select(
        PACKAGING, "packaging_label"
    )
    workspace.store(labels_df, f"models/{name}/labels")
    model_file.write_json({"fills": fill_values, "centres": centres.to_json()})


def load_scoring_model(workspace: Workspace, name: str) -> ScoringModel:
    metadata = workspace.location(f"models/{name}/model.json").read_json()
    labels_df = workspace.spark.read.parquet(workspace.path(f"models/{name}/labels"))
    return ScoringModel(
        metadata["fills"],
        LookupTable(labels_df, PACKAGING),
        Centres.from_json(metadata["centres"]),
    )


def initialize_dictionary(
    workspace: Workspace, raw_df: DataFrame, table: str
) -> DataFrame:
    """Assign stable labels to the packaging values of existing products, as batch 0."""
    return _append_labels(workspace, raw_df.withColumn("batch_no", lit(0)), table)


def extend_dictionary(
    workspace: Workspace, updates_df: DataFrame, table: str
) -> DataFrame:
    """Append labels for new packaging values in ``updates_df`` and return all labels.

    Expects complete batches. Unlike the mart's labels, these never change, and replaying a batch
    is a no-op.
    """
    keyed_df = updates_df.filter(col("id").isNotNull()).select(
        "update_id", "batch_no", PACKAGING
    )
    return _append_labels(workspace, keyed_df.distinct(), table)


def compute_cluster_migration(
    raw_df: DataFrame, updates_df: DataFrame, centres: Centres
) -> DataFrame:
    """Count products by their nutrient cluster before and after the updates are applied.

    Clusters are assigned first, so the single shuffle moves only the key, version and cluster ID.
    """
    nutrient_centres = centres.only(NUMBERS).renamed(RAW_NUMERIC_COLUMNS)
    cluster = when(is_finite(*RAW_NUMERIC_COLUMNS), col("prediction")).otherwise(
        UNSCORABLE
    )
    baseline_df = nutrient_centres.label(raw_df).select("id", cluster.alias("stored"))
    labelled_updates_df = nutrient_centres.label(
        updates_df.filter(col("id").isNotNull())
    ).select("id", struct(*VERSION_COLUMNS, cluster.alias("cluster")).alias("write"))
    states_df = (
        baseline_df.unionByName(labelled_updates_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("stored").alias("stored"), F.max("write").alias("write"))
    )
    return states_df.groupBy(
        coalesce("stored", lit(ABSENT)).alias("from_cluster"),
        coalesce("write.cluster", "stored").alias("to_cluster"),
    ).agg(count("*").alias("n_products"))


def compute_feature_drift(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Measure each batch's feature drift from the mart of ``raw_df``, to decide when to refit.

    Each update with a non-null key counts once. Features use the mart's fill values and labels.
    """
    fill_values = compute_mart_fill_values(raw_df)
    labels = LookupTable(
        build_packaging_labels(raw_df, fill_values).select(
            PACKAGING, "packaging_label"
        ),
        PACKAGING,
    )
    # Keep null-key updates but null out their features, so their batch is still reported.
    feature_cols = (
        when(col("id").isNotNull(), col(name)).alias(name) for name in FEATURES
    )
    encoded_df = _with_features(updates_df, fill_values, labels)
    batches_df = encoded_df.select(
        "update_id", "batch_no", *feature_cols
    ).dropDuplicates(["update_id"])
    mart_df = labels.join(clean_products(raw_df, fill_values))
    return population_stability(mart_df, batches_df, FEATURES, "batch_no")


def _with_features(
    products_df: DataFrame, fill_values: Mapping[str, str], labels: LookupTable
) -> DataFrame:
    label = col("packaging_label")
    return labels.join(parse_products(products_df, fill_values)).withColumns(
        {
            "unseen": label.isNull(),
            "packaging_label": coalesce(label, lit(labels.n_entries)),
        }
    )


def _append_labels(
    workspace: Workspace, products_df: DataFrame, table: str
) -> DataFrame:
    target = workspace.ensure_table(table, DICTIONARY_TABLE)
    packaging_df = products_df.select(
        lowercase(col(PACKAGING)).alias(PACKAGING), "batch_no"
    )
    target.upsert_distinct(
        assign_new_codes(
            target.read(), packaging_df, PACKAGING, "packaging_label", "batch_no"
        )
    )
    return target.read()
