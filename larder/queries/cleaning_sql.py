"""DuckDB reference SQL for the cleaning queries."""

from larder.queries.common_sql import (
    FEATURE_LIST,
    SCORE_IN_INT_RANGE,
    UPDATED_PRODUCTS,
    parse_decimal,
    round_half_even,
    mart,
    mode,
    packaging_labels,
    parsed_products,
)
from larder.schemas import FEATURES, SITE

MART_ROWS = f"SELECT id, {FEATURE_LIST} FROM {mart('raw_products')}"

PACKAGING_DICTIONARY = f"""
    SELECT material AS packaging, n_rows, packaging_label,
           (row_number() OVER (ORDER BY material) - 1)::INT AS alphabetical_code
    FROM {packaging_labels("raw_products")}
"""

CLEANING_OUTCOMES = f"""
    SELECT CASE
               WHEN coalesce(isnan(fat_g) OR isnan(carbohydrates_g) OR isnan(proteins_g), true)
                   THEN 'no_nutrient'
               WHEN coalesce(isnan(nutrition_score), true) THEN 'no_score'
               WHEN fp_lat IS NULL OR fp_lon IS NULL THEN 'bad_coordinates'
               WHEN material IS NULL THEN 'no_packaging'
               ELSE 'kept'
           END AS outcome,
           count(*) AS n_rows, count(*) - count(packaging) AS n_null_packaging,
           count(*) - count({SITE}) AS n_null_geo
    FROM {parsed_products("raw_products", "raw_products")} GROUP BY outcome
"""

_NUMERIC_FEATURES_EQUAL = " AND ".join(f"a.{name} = b.{name}" for name in FEATURES[:-1])

MART_CHANGES = f"""
    WITH updated AS {UPDATED_PRODUCTS}
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                WHEN NOT ({_NUMERIC_FEATURES_EQUAL}) THEN 'changed'
                WHEN a.packaging_label <> b.packaging_label THEN 'recoded' END AS change_type,
           b.* EXCLUDE (id, material)
    FROM {mart("raw_products")} a FULL JOIN {mart("updated")} b ON a.id = b.id
    WHERE change_type IS NOT NULL
"""

STABLE_LABELS = """
    WITH sightings AS (
        SELECT 0 AS batch_no, lower(packaging) AS packaging FROM raw_products
        UNION ALL
        SELECT batch_no, lower(packaging)
        FROM (SELECT DISTINCT ON (update_id) * FROM product_updates WHERE id IS NOT NULL)
    ), firsts AS (
        SELECT packaging, batch_no AS first_batch, count(*) AS first_rows
        FROM sightings WHERE packaging IS NOT NULL GROUP BY packaging, batch_no
        QUALIFY batch_no = min(batch_no) OVER (PARTITION BY packaging)
    )
    SELECT packaging,
           (row_number() OVER (ORDER BY first_batch, first_rows DESC, packaging) - 1)::INT
               AS packaging_label,
           first_batch, first_rows
    FROM firsts
"""

COMPLETE_PRODUCTS = f"""
    WITH blanked AS (
        SELECT row_no, nullif(product_name, '') AS product_name, nullif(packaging, '') AS packaging,
               nullif(main_category, '') AS main_category,
               nullif(nutrition_score_fr_100g, 'NaN') AS nutrition_score,
               nullif(fat_100g, 'NaN') AS fat_g,
               nullif(carbohydrates_100g, 'NaN') AS carbohydrates_g,
               nullif(proteins_100g, 'NaN') AS proteins_g, nullif({SITE}, '') AS {SITE}
        FROM product_dump
    ), filled AS (
        SELECT * REPLACE (coalesce(packaging, {mode("packaging", "blanked")}) AS packaging,
                          coalesce({SITE}, {mode(SITE, "blanked")}) AS {SITE})
        FROM blanked
    )
    SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
"""


def _second_most_frequent(column: str) -> str:
    return f"""(SELECT nullif({column}, '') FROM product_dump
                GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS FIRST LIMIT 1 OFFSET 1)"""


_FILL_VALUES = {
    "packaging": f"string_split({_second_most_frequent('packaging')}, ',')[1]",
    SITE: _second_most_frequent(SITE),
    "main_category": _second_most_frequent("main_category"),
}
_IMPUTED_COLUMNS = (
    f"coalesce(nullif(d.{name}, ''), {fill}) AS {name}"
    for name, fill in _FILL_VALUES.items()
)
_IMPUTED_FLAGS = (
    f"(nullif(d.{name}, '') IS NULL AND {fill} IS NOT NULL)::INT"
    for name, fill in _FILL_VALUES.items()
)

RUNNER_UP_IMPUTATION = f"""
    SELECT row_no, {", ".join(_IMPUTED_COLUMNS)}, {" + ".join(_IMPUTED_FLAGS)} AS n_filled FROM product_dump d
"""

PRODUCT_COORDINATES = f"""
    SELECT *, {round_half_even("fp_lat * 100")} / 100 AS lat_rounded,
           {round_half_even("fp_lon * 100")} / 100 AS lon_rounded
    FROM (
        SELECT id, {parse_decimal(f"split_part({SITE}, ',', 1)")} AS fp_lat,
               {parse_decimal(f"split_part({SITE}, ',', 2)")} AS fp_lon
        FROM raw_products
    )
"""

_LOCATED_PRODUCTS = f"""(
    SELECT *, {parse_decimal(f"split_part({SITE}, ',', 1)")} AS lat,
           {parse_decimal(f"array_to_string(string_split({SITE}, ',')[2:], ',')")} AS lon
    FROM ({COMPLETE_PRODUCTS})
)"""

_NUMBERED_PRODUCTS = f"""(
    SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS row_index,
           (dense_rank() OVER (ORDER BY lower(packaging)) - 1)::INT AS packaging,
           fat_g, carbohydrates_g, proteins_g, trunc(nutrition_score)::INT AS nutrition_score,
           {round_half_even("lat * 100")} / 100 AS fp_lat, {round_half_even("lon * 100")} / 100 AS fp_lon
    FROM {_LOCATED_PRODUCTS} WHERE lat IS NOT NULL AND lon IS NOT NULL AND {SCORE_IN_INT_RANGE}
)"""

CATALOG_ROWS = f"SELECT * EXCLUDE (row_no) FROM {_NUMBERED_PRODUCTS}"

CATALOG_LINKS = f"""
    SELECT row_no, nullif(code, '') AS code, nullif(d.product_name, '') AS product_name,
           CASE WHEN l.fat_g IS NULL THEN 'incomplete'
                WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates'
                WHEN row_index IS NULL THEN 'bad_score'
                WHEN NOT isfinite(n.fat_g + n.carbohydrates_g + n.proteins_g + fp_lat + fp_lon)
                THEN 'not_finite' ELSE 'labelled' END AS outcome,
           row_index
    FROM product_dump d
    LEFT JOIN {_LOCATED_PRODUCTS} l USING (row_no) LEFT JOIN {_NUMBERED_PRODUCTS} n USING (row_no)
"""
