"""DuckDB reference SQL for the individual pipeline steps."""

from larder.plans.catalog import REQUIRED
from larder.queries.common_sql import (
    FEATURE_LIST,
    PRODUCT_VALUE_COLUMNS,
    VALID_FEATURES,
    parse_decimal,
    round_half_even,
    mode,
)
from larder.queries.dataset import TABLE_SCHEMAS
from larder.schemas import COLUMN_RENAMES, NUMBERS, RAW_NUMERIC_COLUMNS, SCORE, SITE

STORED_PRODUCTS = "SELECT * FROM raw_products"

LATEST_EDITS = """
    SELECT code, last_modified, row_no, product_name, brands
    FROM product_dump WHERE code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY last_modified DESC NULLS LAST, row_no DESC
    ) = 1
"""

PRODUCTS_BY_SEQUENCE = f"""
    SELECT id, {PRODUCT_VALUE_COLUMNS} FROM product_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT * FROM raw_products ANTI JOIN product_updates USING (id)
"""

LOADED_DUMP = f"""
    SELECT row_no AS id, nullif(packaging, '') AS packaging,
           {", ".join(f"nullif({name}, 'NaN')::FLOAT AS {name}" for name in RAW_NUMERIC_COLUMNS)},
           nullif({SITE}, '') AS {SITE}
    FROM product_dump
"""

EXPORTED_UPDATES = f"""
    SELECT * REPLACE (nullif(packaging, '') AS packaging, nullif({SITE}, '') AS {SITE})
    FROM product_updates
"""

FEATURE_ROWS = "SELECT * FROM product_features"

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in TABLE_SCHEMAS
)

CATALOG_COLUMNS = f"SELECT row_no, {', '.join(REQUIRED)} FROM product_dump"

FIRST_RECORDS = f"{CATALOG_COLUMNS} ORDER BY row_no LIMIT 5"

NUMERIC_COLUMNS = f"SELECT * EXCLUDE (packaging, {SITE}) FROM raw_products"

RENAMED_COLUMNS = f"""
    SELECT id, packaging, {", ".join(f"{old} AS {new}" for old, new in COLUMN_RENAMES.items())}, {SITE}
    FROM raw_products
"""

DOWNCAST_FEATURES = f"""
    SELECT * REPLACE ({", ".join(f"{name}::FLOAT AS {name}" for name in NUMBERS)})
    FROM product_features
"""

FILLED_NAMES = """
    SELECT row_no, coalesce(brands, 'unknown') AS brands,
           coalesce(main_category, 'unknown') AS main_category
    FROM product_dump
"""

IMPUTED_PRODUCTS = f"""
    SELECT * REPLACE (
        coalesce(packaging, string_split({mode("packaging", "raw_products")}, ',')[1]) AS packaging,
        coalesce({SITE}, {mode(SITE, "raw_products")}) AS {SITE}
    ) FROM raw_products
"""

PRODUCTS_WITHOUT_MISSING_VALUES = f"""
    SELECT * FROM raw_products
    WHERE COLUMNS(*) IS NOT NULL AND {" AND ".join(f"NOT isnan({name})" for name in RAW_NUMERIC_COLUMNS)}
"""

PRODUCT_ROW_INDEXES = (
    "SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index FROM raw_products"
)

SECOND_LARGEST_GROUPS = f"""
    SELECT column_name, value_text, count(*) AS n_rows
    FROM raw_products UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (packaging, {SITE}))
    GROUP BY column_name, value_text
    QUALIFY row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, value_text NULLS FIRST
    ) = 2
"""

NAMES_BY_FREQUENCY = """
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) - 1
               AS sort_no,
           value_text, count(*) AS n_rows
    FROM product_dump UNPIVOT (value_text FOR column_name IN (brands, main_category))
    GROUP BY column_name, value_text
"""

FIRST_ITEMS = (
    "SELECT id, string_split(packaging, ',')[1] AS first_item FROM raw_products"
)

SECOND_ITEMS = (
    "SELECT id, string_split(packaging, ',')[2] AS second_item FROM raw_products"
)

LOWER_CASE_PACKAGINGS = "SELECT id, lower(packaging) AS packaging FROM raw_products"

LATITUDES = f"""
    SELECT id, string_split({SITE}, ',')[1] AS lat_text, {parse_decimal("lat_text")} AS fp_lat
    FROM raw_products
"""

INTEGER_SCORES = (
    f"SELECT id, try_cast(trunc({SCORE}) AS INT) AS nutrition_score FROM raw_products"
)

ROUNDED_COORDINATES = f"""
    SELECT id, {round_half_even("fp_lat * 100")} / 100 AS fp_lat,
           {round_half_even("fp_lon * 100")} / 100 AS fp_lon
    FROM product_features
"""

CATEGORY_CODES = """
    SELECT main_category, row_no, category_code
    FROM product_dump LEFT JOIN (
        SELECT main_category,
               (row_number() OVER (ORDER BY count(*) DESC, main_category) - 1)::INT AS category_code
        FROM product_dump WHERE main_category IS NOT NULL GROUP BY main_category
    ) USING (main_category)
"""

NAME_CODES = """
    SELECT product_name, row_no,
           if(product_name IS NULL, NULL, dense_rank() OVER (ORDER BY product_name) - 1)::INT
               AS name_code
    FROM product_dump
"""

FEATURE_VECTORS = f"SELECT id, [{FEATURE_LIST}] AS features FROM {VALID_FEATURES}"
