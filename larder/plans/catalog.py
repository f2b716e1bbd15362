"""Jobs that process the wide, tab-separated product dump.

The catalog is the dump's equivalent of the mart, with stricter rules: empty strings count as
missing, name and category are required, packaging is imputed with a full list, coordinates are
rounded, the score is truncated, codes are alphabetical and rows are reindexed.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, when
from pyspark.sql.types import StructType

from larder.functions.numbers import is_finite, is_missing, to_int
from larder.functions.text import lowercase
from larder.operators.columns import (
    drop_columns,
    normalize_headers,
    rename_columns,
    select_columns,
)
from larder.operators.coordinates import parse_coordinates
from larder.operators.encoding import encode_alphabetical
from larder.operators.missing import blanks_to_null, drop_incomplete, impute_frequent
from larder.operators.numbering import add_row_index
from larder.schemas import (
    CATALOG_SCHEMA,
    COLUMN_RENAMES,
    COORDINATES,
    DUMP_SCHEMA,
    NUTRIENTS,
    PACKAGING,
    RAW_NUMERIC_COLUMNS,
    RAW_NUTRIENTS,
    SCORE,
    SCORE_SOURCE_HEADER,
    SITE,
)
from larder.sources.delimited import scan_tsv, write_indexed_csv
from larder.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Dump columns required for a catalog product, and the subset that may be imputed.
REQUIRED = ("product_name", PACKAGING, "main_category", SCORE, *RAW_NUTRIENTS, SITE)
FILLABLE = (PACKAGING, SITE)


def read_dump(
    workspace: Workspace, dump: str | DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Read ``row_no`` and ``columns`` from a dump given as a TSV file, directory or DataFrame.

    Empty strings and NaN become null, since a text dump cannot distinguish them from missing
    values. Records with an unparseable number or the wrong field count are quarantined.
    """
    if isinstance(dump, str):
        schema = StructType()
        for name in columns:
            schema.add(
                SCORE_SOURCE_HEADER if name == SCORE else name,
                DUMP_SCHEMA[name].dataType,
            )
        valid_df, rejected_df = scan_tsv(
            workspace.spark, workspace.path(dump), schema, "row_no"
        )
        workspace.set_aside(rejected_df, dump)
        dump = normalize_headers(valid_df, {SCORE_SOURCE_HEADER: SCORE})
    return blanks_to_null(select_columns(dump, ["row_no", *columns]))


def complete_products(products: DataFrame) -> DataFrame:
    """Impute packaging and site, then return the products with no missing values."""
    imputed_df = impute_frequent(products, FILLABLE)
    return drop_incomplete(rename_columns(imputed_df, COLUMN_RENAMES))


def build_catalog(products: DataFrame) -> DataFrame:
    """Build an all-numeric catalog of complete products, reindexed from 0 in dump order."""
    complete_df = drop_columns(
        complete_products(products), ["product_name", "main_category"]
    )
    normalized_df = drop_incomplete(_normalize_products(complete_df))
    # Indexing materializes the rows, so the two encoding passes do not repeat the cleaning.
    encoded_df = encode_alphabetical(
        add_row_index(normalized_df, ["row_no"]), PACKAGING, "code"
    )
    return select_columns(
        encoded_df.withColumn(PACKAGING, col("code")), CATALOG_SCHEMA.names
    )


def prepare_catalog(
    workspace: Workspace, dump: str | DataFrame, output: str
) -> DataFrame:
    """Write a dump's catalog to the ``output`` directory as indexed CSV and read it back."""
    workspace.require_apart(dump, output)
    products = read_dump(workspace, dump, REQUIRED)
    return _export(workspace, build_catalog(products), output, "row_index")


def build_catalog_lineage(workspace: Workspace, dump: str | DataFrame) -> DataFrame:
    """Return each dump row's barcode, name, ``outcome`` and catalog ``row_index``.

    Rows marked ``incomplete``, ``bad_coordinates`` or ``bad_score`` get no index. Rows with an
    infinite nutrient are marked ``not_finite``, and all others are marked ``labelled``.
    """
    imputed_df = impute_frequent(
        read_dump(workspace, dump, ("code", *REQUIRED)), FILLABLE
    )
    null_flags = array(*(col(name).isNull() for name in REQUIRED))
    flagged_df = imputed_df.withColumn("has_gap", array_contains(null_flags, True))
    outcome = (
        when(col("has_gap"), "incomplete")
        .when(is_missing(*COORDINATES), "bad_coordinates")
        .when(col("nutrition_score").isNull(), "bad_score")
        .when(~is_finite(*NUTRIENTS, *COORDINATES), "not_finite")
        .otherwise("labelled")
    )
    outcomes_df = _normalize_products(
        rename_columns(flagged_df, COLUMN_RENAMES)
    ).select("row_no", "code", "product_name", outcome.alias("outcome"))
    is_in_catalog = col("outcome").isin("not_finite", "labelled")
    indexed_df = add_row_index(outcomes_df.filter(is_in_catalog), ["row_no"])
    return indexed_df.unionByName(
        outcomes_df.filter(~is_in_catalog), allowMissingColumns=True
    )


def export_complete_products(
    workspace: Workspace, dump: str | DataFrame, output: str
) -> DataFrame:
    """Write the complete products with their text columns and row numbers, and read them back."""
    workspace.require_apart(dump, output)
    products = complete_products(read_dump(workspace, dump, REQUIRED))
    return _export(workspace, products, output, "row_no")


def extract_ingest_csv(
    workspace: Workspace, dump: str | DataFrame, output: str
) -> DataFrame:
    """Write the dump columns needed for record-based raw ingestion to CSV and read them back."""
    workspace.require_apart(dump, output)
    raw_df = read_dump(workspace, dump, (PACKAGING, *RAW_NUMERIC_COLUMNS, SITE))
    exported_df = _export(
        workspace,
        rename_columns(raw_df, {SCORE: SCORE_SOURCE_HEADER}),
        output,
        "row_no",
    )
    return normalize_headers(exported_df, {"row_no": "id", SCORE_SOURCE_HEADER: SCORE})


def _normalize_products(products: DataFrame) -> DataFrame:
    """Round coordinates, truncate the score and lowercase packaging. Invalid values become null."""
    return (
        parse_coordinates(products, SITE, COORDINATES, digits=2, ignore_extra=False)
        .withColumn("nutrition_score", to_int(col("nutrition_score")))
        .withColumn(PACKAGING, lowercase(col(PACKAGING)))
    )


def _export(
    workspace: Workspace, df: DataFrame, output: str, index_col: str
) -> DataFrame:
    n_rows = write_indexed_csv(df, workspace.path(output), index_col)
    log.info("%d products are written to %s", n_rows, output)
    return workspace.scan_stage(output, df.schema, index_col)
