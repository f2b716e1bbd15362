"""The product data model: column names and schemas for the pipeline's tables and files."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from larder.sources.keyed_table import TableLayout

BIGINT = LongType()
INT = IntegerType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT, TIMESTAMP = StringType(), TimestampNTZType()

PACKAGING = "packaging"
SITE = "first_packaging_code_geo"
SCORE = "nutrition_score_fr_100g"

# Name of the score column in input files and the dump.
SCORE_SOURCE_HEADER = "nutrition-score-fr_100g"

# Map an input file's unnamed first column and score header to the table's column names.
HEADER_ALIASES = {"": "id", SCORE_SOURCE_HEADER: SCORE}

# Raw-to-cleaned name mapping for the four numeric product columns.
COLUMN_RENAMES = {
    "fat_100g": "fat_g",
    "carbohydrates_100g": "carbohydrates_g",
    "proteins_100g": "proteins_g",
    SCORE: "nutrition_score",
}
RAW_NUMERIC_COLUMNS = tuple(COLUMN_RENAMES)
NUMBERS = tuple(COLUMN_RENAMES.values())
RAW_NUTRIENTS = RAW_NUMERIC_COLUMNS[:3]
NUTRIENTS = NUMBERS[:3]
COORDINATES = ("fp_lat", "fp_lon")
FEATURES = (*NUMBERS, *COORDINATES, "packaging_label")

# Updates to a product are ordered by these columns; the highest version takes precedence.
VERSION_COLUMNS = ("written_at", "update_id")


def build_schema(*field_groups: tuple[str | tuple[str, ...], DataType]) -> StructType:
    """Build a schema from pairs of a column name (or tuple of names) and a data type."""
    schema = StructType()
    for names, dtype in field_groups:
        for name in [names] if isinstance(names, str) else names:
            schema.add(name, dtype)
    return schema


_PRODUCT_VALUE_FIELDS = ((PACKAGING, TEXT), (RAW_NUMERIC_COLUMNS, FLOAT), (SITE, TEXT))

RAW_SCHEMA = build_schema(("id", BIGINT), *_PRODUCT_VALUE_FIELDS)
UPDATES_SCHEMA = build_schema(
    (("update_id", "id"), BIGINT),
    ("batch_no", INT),
    ("written_at", TIMESTAMP),
    *_PRODUCT_VALUE_FIELDS
)
LINES_SCHEMA = build_schema((("line_id", "file_id"), BIGINT), ("line_text", TEXT))
DUMP_SCHEMA = build_schema(
    ("row_no", BIGINT),
    ("code", TEXT),
    ("last_modified", TIMESTAMP),
    (
        (
            "product_name",
            "brands",
            PACKAGING,
            "main_category",
            "ingredients_text",
            SITE,
        ),
        TEXT,
    ),
    ((*RAW_NUMERIC_COLUMNS, "energy_100g", "sugars_100g", "salt_100g"), DOUBLE),
)

MART_SCHEMA = build_schema(
    ("id", BIGINT), (NUMBERS, FLOAT), (COORDINATES, DOUBLE), ("packaging_label", INT)
)
# Double-precision mart schema, for features that bypass the raw table.
DOUBLE_MART_SCHEMA = build_schema(
    ("id", BIGINT), ((*NUMBERS, *COORDINATES), DOUBLE), ("packaging_label", INT)
)
CATALOG_SCHEMA = build_schema(
    ("row_index", BIGINT),
    (PACKAGING, INT),
    (NUTRIENTS, DOUBLE),
    ("nutrition_score", INT),
    (COORDINATES, DOUBLE),
)
CENTRE_SETS_SCHEMA = build_schema(
    ("centroid_id", BIGINT), (("k", "cluster_no"), INT), (FEATURES, DOUBLE)
)


def _labelled(numeric_type: DataType, packaging_col: str) -> StructType:
    return build_schema(
        ("id", BIGINT),
        ("prediction", INT),
        (NUTRIENTS, numeric_type),
        ("nutrition_score", INT),
        (COORDINATES, numeric_type),
        (packaging_col, INT),
    )


RAW_TABLE = TableLayout(RAW_SCHEMA)
# Raw table variant for out-of-order updates: each row stores the version of its source update.
VERSIONED_TABLE = TableLayout(
    build_schema(
        ("id", BIGINT),
        *_PRODUCT_VALUE_FIELDS,
        ("written_at", TIMESTAMP),
        ("update_id", BIGINT)
    ),
    version=VERSION_COLUMNS,
)
MART_TABLE = TableLayout(MART_SCHEMA)
RESULT_TABLE = TableLayout(_labelled(FLOAT, "packaging_label"))
CATALOG_RESULT_TABLE = TableLayout(_labelled(DOUBLE, PACKAGING))
DICTIONARY_TABLE = TableLayout(
    build_schema(
        (PACKAGING, TEXT),
        (("packaging_label", "first_batch"), INT),
        ("first_rows", BIGINT),
    ),
    key=PACKAGING,
)
