"""DuckDB SQL for the expected results of the exact profiling queries."""

from collections.abc import Sequence

from larder.plans.catalog import REQUIRED
from larder.schemas import FEATURES, PACKAGING, RAW_NUMERIC_COLUMNS, SITE


def _unpivot(table: str, columns: Sequence[str], template: str = "{}") -> str:
    """Return a subquery that unpivots ``columns`` into ``(column_name, v)`` rows.

    ``template`` is formatted with each column name to build the expression for ``v``.
    """
    selects = (
        f"SELECT '{c}' AS column_name, {template.format(c)} AS v FROM {table}"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


FREQUENCY_TABLES = f"""
    SELECT column_name,
           row_number() OVER (
               PARTITION BY column_name ORDER BY count(*), v NULLS FIRST
           ) - 1 AS sort_no,
           v AS value_text, count(*) AS n_rows
    FROM {_unpivot("raw_products", [PACKAGING, SITE])} GROUP BY column_name, v
"""

_DUMP_TEXT = _unpivot(
    "product_dump", ["product_name", PACKAGING, "main_category", SITE], "nullif({}, '')"
)

FILL_CANDIDATES = f"""
    WITH ranked AS (
        SELECT column_name, list({{'v': v, 'n': n}} ORDER BY n DESC, v NULLS FIRST) AS every,
               coalesce(max(n) FILTER (v IS NULL), 0) AS null_rows
        FROM (SELECT column_name, v, count(*) AS n FROM {_DUMP_TEXT} GROUP BY ALL)
        GROUP BY column_name
    ), leaders AS (
        SELECT *, [g FOR g IN every IF g.v IS NOT NULL][1] AS top, every[2] AS runner_up FROM ranked
    )
    SELECT column_name, null_rows, top.v AS mode_value, coalesce(top.n, 0) AS mode_rows,
           runner_up.v AS runner_up_value, coalesce(runner_up.n, 0) AS runner_up_rows
    FROM leaders
"""

TOKEN_COUNTS = """
    SELECT token, count(DISTINCT id) AS n_products, count(*) FILTER (place = 1) AS n_first
    FROM (
        SELECT id, trim(lower(unnest(pieces)), ' ') AS token,
               generate_subscripts(pieces, 1) AS place
        FROM (SELECT id, string_split(packaging, ',') AS pieces FROM raw_products)
    )
    WHERE token <> '' GROUP BY token
"""

COLUMN_PROFILES = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
           count(v) - count(u) AS n_unusable, count(DISTINCT u) AS n_distinct,
           min(u) AS min_value, max(u) AS max_value, avg(u) AS mean_value, stddev(u) AS std_value
    FROM (
        SELECT *, if(isfinite(v), v::DOUBLE, NULL) AS u FROM {_unpivot("raw_products", RAW_NUMERIC_COLUMNS)}
    ) GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*), count(*) - count(v), count(*) FILTER (v = ''),
           count(DISTINCT nullif(v, '')), NULL, NULL, NULL, NULL
    FROM {_unpivot("raw_products", [PACKAGING, SITE])} GROUP BY column_name
"""

_MISSING_COLUMN_NAMES = ", ".join(
    f"if(coalesce({f'isnan({c})' if c in RAW_NUMERIC_COLUMNS else f'len({c}) = 0'}, true), '{c}', NULL)"
    for c in REQUIRED
)

MISSING_PATTERNS = f"""
    SELECT missing_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
           missing_columns IN ('packaging', '{SITE}', 'packaging,{SITE}') AS fillable
    FROM (
        SELECT coalesce(nullif(concat_ws(',', {_MISSING_COLUMN_NAMES}), ''), 'none') AS missing_columns
        FROM product_dump
    ) GROUP BY missing_columns
"""

IMPLAUSIBLE_VALUES = f"""
    SELECT id, column_name,
           CASE WHEN NOT isfinite(v) THEN 'not_finite'
                WHEN v < low THEN 'too_low' WHEN v > high THEN 'too_high' END AS problem,
           if(isfinite(v), v, NULL) AS bad_value
    FROM (UNPIVOT product_features ON {", ".join(FEATURES[:6])} INTO NAME column_name VALUE v)
    LEFT JOIN (
        VALUES ('fat_g', 0, 100), ('carbohydrates_g', 0, 100), ('proteins_g', 0, 100),
               ('fp_lat', -90, 90), ('fp_lon', -180, 180)
    ) ranges(column_name, low, high) USING (column_name)
    WHERE problem IS NOT NULL
"""
