"""Clean the raw product table and build the numeric mart.

Step order affects the result. Fill values are computed over all raw rows, before any filtering.
Packaging labels are ranked over the remaining rows, after lowercasing.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from larder.functions.numbers import is_missing
from larder.functions.text import lowercase
from larder.operators.changes import diff_snapshots
from larder.operators.columns import rename_columns, select_columns
from larder.operators.coordinates import parse_coordinates
from larder.operators.encoding import (
    add_alphabetical_codes,
    add_frequency_codes,
    count_categories,
    encode_by_frequency,
)
from larder.operators.missing import (
    ImputationStrategy,
    drop_incomplete,
    fill_nulls,
    compute_fill_values,
)
from larder.runtime import disk_caches
from larder.schemas import (
    COLUMN_RENAMES,
    COORDINATES,
    MART_SCHEMA,
    MART_TABLE,
    NUMBERS,
    NUTRIENTS,
    PACKAGING,
    SITE,
)
from larder.sources.delimited import write_csv
from larder.sources.keyed_table import TableLayout
from larder.sources.workspace import Workspace

log = logging.getLogger(__name__)


def compute_mart_fill_values(
    raw_df: DataFrame, strategy: ImputationStrategy = "mode"
) -> dict[str, str]:
    """Compute fill values for packaging and site. Packaging uses only the first listed material."""
    return compute_fill_values(
        raw_df, [PACKAGING, SITE], strategy, first_item_of=[PACKAGING]
    )


def parse_products(raw_df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Fill nulls, rename columns, parse coordinates and lowercase packaging, keeping all rows."""
    return (
        raw_df.transform(fill_nulls, fill_values)
        .transform(rename_columns, COLUMN_RENAMES)
        .transform(parse_coordinates, SITE, COORDINATES)
        .withColumn(PACKAGING, lowercase(col(PACKAGING)))
    )


def clean_products(raw_df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Parse products and drop incomplete rows. Columns outside the raw schema are preserved."""
    return drop_incomplete(
        parse_products(raw_df, fill_values), [*NUMBERS, PACKAGING, *COORDINATES]
    )


def encode_products(
    raw_df: DataFrame,
    strategy: ImputationStrategy = "mode",
    persist: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean products and add ``packaging_label``, retaining the packaging text.

    The cleaned rows are used for both counting and encoding. Pass ``persist`` to compute them once.
    """
    clean_df = clean_products(raw_df, compute_mart_fill_values(raw_df, strategy))
    return encode_by_frequency(
        persist(clean_df) if persist else clean_df, PACKAGING, "packaging_label"
    )


def compute_mart(
    raw_df: DataFrame,
    strategy: ImputationStrategy = "mode",
    persist: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the id and seven numeric features of every complete product."""
    return select_columns(encode_products(raw_df, strategy, persist), MART_SCHEMA.names)


def build_packaging_labels(
    raw_df: DataFrame, fill_values: Mapping[str, str]
) -> DataFrame:
    """Return each distinct packaging in the mart with its ``n_rows`` and ``packaging_label``."""
    counts_df = count_categories(clean_products(raw_df, fill_values), PACKAGING)
    return add_frequency_codes(counts_df, PACKAGING, "packaging_label")


def build_mart(
    workspace: Workspace, table: str, output: str, strategy: ImputationStrategy = "mode"
) -> int:
    """Export the mart of a raw table to the CSV directory ``output`` and return the row count."""
    with disk_caches() as persist:
        mart_df = compute_mart(
            workspace.scan_table(table, many_passes=True), strategy, persist
        )
        n_rows = write_csv(mart_df, workspace.path(output))
    log.info("%d products survive cleaning and are written to %s", n_rows, output)
    return n_rows


def publish_dictionary(
    workspace: Workspace, raw_df: DataFrame, table: str
) -> DataFrame:
    """Overwrite the lookup table for the mart's packaging labels and return its rows."""
    labels_df = build_packaging_labels(raw_df, compute_mart_fill_values(raw_df))
    dictionary_df = add_alphabetical_codes(labels_df, PACKAGING, "alphabetical_code")
    target = workspace.ensure_table(
        table, TableLayout(dictionary_df.schema, key=PACKAGING)
    )
    target.replace(dictionary_df)
    return target.read()


def audit_cleaning_outcomes(
    workspace: Workspace, raw_df: DataFrame, quarantine_name: str
) -> DataFrame:
    """Count raw products by cleaning outcome and quarantine the dropped rows."""
    null_flags = {
        "no_packaging": col(PACKAGING).isNull(),
        "no_site": col(SITE).isNull(),
    }
    outcome = (
        when(is_missing(*NUTRIENTS), "no_nutrient")
        .when(is_missing("nutrition_score"), "no_score")
        .when(is_missing(*COORDINATES), "bad_coordinates")
        .when(col(PACKAGING).isNull(), "no_packaging")
        .otherwise("kept")
    )
    flagged_df = raw_df.withColumns({**null_flags, "original": struct(*raw_df.columns)})
    audit_df = parse_products(flagged_df, compute_mart_fill_values(raw_df)).withColumn(
        "outcome", outcome
    )

    workspace.set_aside(
        audit_df.filter("outcome != 'kept'").select("original.*", "outcome"),
        quarantine_name,
    )
    return audit_df.groupBy("outcome").agg(
        count("*").alias("n_rows"),
        count_if("no_packaging").alias("n_null_packaging"),
        count_if("no_site").alias("n_null_geo"),
    )


def overwrite_mart(workspace: Workspace, raw_df: DataFrame, table: str) -> None:
    """Overwrite the keyed table ``table`` with the mart computed from ``raw_df``."""
    workspace.ensure_table(table, MART_TABLE).replace(compute_mart(raw_df))


def refresh_mart(workspace: Workspace, raw_df: DataFrame, table: str) -> DataFrame:
    """Sync a stored mart with ``raw_df`` and return the changed rows.

    Fill values and labels are recomputed, so a product can change even if its raw row did not.
    Changes are persisted before they are applied, so a failure in between cannot lose them.
    """
    target = workspace.ensure_table(table, MART_TABLE)
    changes_df = workspace.store(
        diff_snapshots(
            target.read(), compute_mart(raw_df), "id", code="packaging_label"
        ),
        f"changes/{target.name}/load-{target.next_write_no()}",
    )
    target.upsert_distinct(changes_df, remove_where=col("change_type") == "removed")
    return changes_df
