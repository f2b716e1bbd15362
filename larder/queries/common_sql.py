"""Shared DuckDB SQL expressions and subqueries."""

from collections.abc import Sequence

from larder.schemas import FEATURES, RAW_NUMERIC_COLUMNS, SITE

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
PRODUCT_VALUE_COLUMNS = f"packaging, {', '.join(RAW_NUMERIC_COLUMNS)}, {SITE}"
FEATURE_LIST = ", ".join(FEATURES)
SCORE_IN_INT_RANGE = "trunc(nutrition_score::DOUBLE) BETWEEN -2147483648 AND 2147483647"


def all_finite(columns: Sequence[str]) -> str:
    return f"coalesce({' AND '.join(f'isfinite({name})' for name in columns)}, false)"


def parse_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *') THEN trim({expr})::DOUBLE END"


def round_half_even(expr: str) -> str:
    """Return an expression that rounds a double to the nearest integer, with ties to even."""
    return f"""CASE WHEN abs(({expr}) - trunc({expr})) = 0.5
                    THEN 2 * round(({expr}) / 2) ELSE round({expr}) END"""


def mode(column: str, table: str) -> str:
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def parsed_products(table: str, reference_table: str) -> str:
    """Return a subquery that imputes nulls, parses coordinates and lowercases packaging.

    Imputation uses the modes of ``reference_table``. ``complete`` flags the rows of ``table``
    that qualify for the mart.
    """
    numerics_present = " AND ".join(
        f"NOT isnan({name})" for name in RAW_NUMERIC_COLUMNS
    )
    return f"""(
        SELECT *, coalesce({numerics_present} AND material IS NOT NULL
                           AND fp_lat IS NOT NULL AND fp_lon IS NOT NULL, false) AS complete
        FROM (
            SELECT *, fat_100g AS fat_g, carbohydrates_100g AS carbohydrates_g,
                   proteins_100g AS proteins_g, nutrition_score_fr_100g AS nutrition_score,
                   {parse_decimal("split_part(site, ',', 1)")} AS fp_lat,
                   {parse_decimal("split_part(site, ',', 2)")} AS fp_lon
            FROM (
                SELECT *, coalesce({SITE}, {mode(SITE, reference_table)}) AS site,
                       lower(coalesce(
                           packaging, string_split({mode("packaging", reference_table)}, ',')[1]
                       )) AS material
                FROM {table}
            )
        )
    )"""


def packaging_labels(table: str) -> str:
    return f"""(
        SELECT material, count(*) AS n_rows,
               (row_number() OVER (ORDER BY count(*) DESC, material) - 1)::INT AS packaging_label
        FROM {parsed_products(table, table)} WHERE complete GROUP BY material
    )"""


def mart(table: str) -> str:
    """Return the mart subquery for a raw table, including the packaging text as ``material``."""
    return f"""(
        SELECT id, {FEATURE_LIST}, material
        FROM {parsed_products(table, table)} JOIN {packaging_labels(table)} USING (material)
        WHERE complete
    )"""


def labelled(table: str, columns: Sequence[str] = FEATURES, sets: str = "k = 4") -> str:
    """Return a subquery that assigns each row of ``table`` to its nearest centroid.

    Each row appears once per centroid set matching the ``sets`` predicate, with ``k``,
    ``prediction`` and ``squared_distance`` added. ``columns`` are matched by position to the
    leading centroid features.
    """
    diffs = (
        f"(t.{column}::DOUBLE - c.{feature})"
        for column, feature in zip(columns, FEATURES)
    )
    squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
    return f"""(
        SELECT * EXCLUDE (best), best.number AS prediction, best.distance AS squared_distance
        FROM (
            SELECT t.*, s.k, list_min(
                       [{{'distance': {squared_distance}, 'number': c.cluster_no}} FOR c IN s.centres]
                   ) AS best
            FROM {table} t,
                 (SELECT k, list(c) AS centres FROM start_centroids c WHERE {sets} GROUP BY k) s
        )
    )"""


def result_table(mart_sql: str) -> str:
    """Return a query that labels mart rows with the k=4 centroids, cast to the result schema."""
    return f"""
        SELECT id, prediction, fat_g::FLOAT AS fat_g, carbohydrates_g::FLOAT AS carbohydrates_g,
               proteins_g::FLOAT AS proteins_g, trunc(nutrition_score)::INT AS nutrition_score,
               fp_lat::FLOAT AS fp_lat, fp_lon::FLOAT AS fp_lon, packaging_label
        FROM (SELECT * FROM {labelled(mart_sql)} WHERE {all_finite(FEATURES)} AND {SCORE_IN_INT_RANGE})
    """


VALID_FEATURES = f"(SELECT * FROM product_features WHERE {all_finite(FEATURES)})"

LATEST_UPDATES = """(
    SELECT * FROM product_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, update_id DESC) = 1
)"""

UPDATED_PRODUCTS = f"""(
    SELECT id, update_id, {PRODUCT_VALUE_COLUMNS} FROM {LATEST_UPDATES}
    UNION ALL
    SELECT id, NULL, {PRODUCT_VALUE_COLUMNS} FROM raw_products ANTI JOIN product_updates USING (id)
)"""
