"""DuckDB SQL for the expected results of the loading queries."""

from larder.queries.common_sql import (
    DECIMAL_PATTERN,
    PRODUCT_VALUE_COLUMNS,
    UPDATED_PRODUCTS,
    mart,
    result_table,
)
from larder.schemas import (
    RAW_SCHEMA,
    RAW_NUMERIC_COLUMNS,
    SCORE,
    SCORE_SOURCE_HEADER,
    SITE,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_SPLIT_LINES = f"""(
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
               if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM ingest_lines
)"""

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in RAW_SCHEMA.names
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT regexp_full_match({name}, '{DECIMAL_PATTERN}')"
    for name in RAW_NUMERIC_COLUMNS
)

VALIDATED_LINES = f"""(
    WITH headers AS (
        SELECT file_id,
               if(fields[1] = '' AND list_contains(fields, '{SCORE_SOURCE_HEADER}'),
                  ['id'] || [if(f = '{SCORE_SOURCE_HEADER}', '{SCORE}', f) FOR f IN fields[2:]],
                  fields) AS names
        FROM {_SPLIT_LINES} WHERE is_header
    ), named AS (
        SELECT *, {_NAMED_FIELDS} FROM {_SPLIT_LINES} JOIN headers USING (file_id)
        WHERE NOT is_header AND line_text <> ''
    )
    SELECT *, CASE
        WHEN list_sort(names) IS DISTINCT FROM {sorted(RAW_SCHEMA.names)} THEN 'header'
        WHEN len(fields) IS DISTINCT FROM 7 THEN 'shape'
        WHEN NOT regexp_full_match(id, '[+-]?[0-9]+') OR try_cast(id AS BIGINT) IS NULL THEN 'key'
        WHEN {_HAS_INVALID_NUMBER} THEN 'number'
    END AS reason
    FROM named
)"""

LOADED_PRODUCTS = f"""
    SELECT id::BIGINT AS id, packaging,
           {", ".join(f"{name}::DOUBLE::FLOAT AS {name}" for name in RAW_NUMERIC_COLUMNS)}, {SITE}
    FROM {VALIDATED_LINES} j WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY j.id::BIGINT ORDER BY line_id DESC) = 1
"""

REJECTED_LINES = f"""
    SELECT line_id, file_id, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

FILE_SCHEMAS = f"""
    WITH lines AS (SELECT * FROM {_SPLIT_LINES} WHERE line_text <> '' AND fields IS NOT NULL),
    cells AS (
        SELECT file_id, is_header, len(fields) AS width, unnest(fields) AS cell,
               (generate_subscripts(fields, 1) - 1)::INT AS column_no
        FROM lines
    ), paired AS (
        SELECT h.file_id, h.column_no, h.cell AS title, d.cell, nullif(d.cell, '') AS v
        FROM cells h LEFT JOIN cells d
          ON NOT d.is_header
         AND (d.file_id, d.width, d.column_no) = (h.file_id, h.width, h.column_no)
        WHERE h.is_header
    )
    SELECT file_id, column_no, if(title = '', '_c' || column_no, title) AS column_name,
           CASE WHEN count(v) = 0 OR NOT bool_and(regexp_full_match(v, '{DECIMAL_PATTERN}')) THEN 'string'
                WHEN NOT bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'double'
                WHEN count(try_cast(v AS INT)) = count(v) THEN 'int'
                WHEN count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
                ELSE 'double' END AS data_type,
           count(v) AS n_values, count(cell) - count(v) AS n_empty
    FROM paired GROUP BY file_id, column_no, title
"""

UPSERTED_PRODUCTS = f"SELECT id, {PRODUCT_VALUE_COLUMNS} FROM {UPDATED_PRODUCTS}"

BATCH_AUDIT = f"""
    WITH best AS (
        SELECT id, batch_no, (written_at, update_id) AS version, ({PRODUCT_VALUE_COLUMNS}) AS content
        FROM product_updates WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, batch_no ORDER BY written_at DESC, update_id DESC
        ) = 1
    ), with_earlier AS (
        SELECT b.*, e.version AS earlier_version, e.content AS earlier_content
        FROM best b LEFT JOIN best e ON e.id = b.id AND e.batch_no < b.batch_no
        QUALIFY row_number() OVER (PARTITION BY b.id, b.batch_no ORDER BY e.version DESC) = 1
    ), checked AS (
        SELECT batch_no, CASE
            WHEN earlier_version IS NULL AND r.id IS NULL THEN 'inserted'
            WHEN earlier_version > version THEN 'stale'
            WHEN content IS NOT DISTINCT FROM coalesce(earlier_content, ({PRODUCT_VALUE_COLUMNS}))
                THEN 'unchanged'
            ELSE 'changed' END AS outcome
        FROM with_earlier w LEFT JOIN raw_products r ON r.id = w.id
    ), outcomes AS (
        SELECT batch_no, histogram(outcome) AS n FROM checked GROUP BY batch_no
    ), volumes AS (
        SELECT batch_no, count(*) AS n_rows, count(*) - count(DISTINCT update_id) AS n_repeats,
               count(DISTINCT update_id) FILTER (id IS NULL) AS n_keyless
        FROM product_updates GROUP BY batch_no
    )
    SELECT volumes.*,
           coalesce(n['inserted'], 0)::BIGINT AS n_inserted,
           coalesce(n['stale'], 0)::BIGINT AS n_stale,
           coalesce(n['unchanged'], 0)::BIGINT AS n_unchanged,
           coalesce(n['changed'], 0)::BIGINT AS n_changed,
           ((SELECT count(*) FROM raw_products)
            + sum(coalesce(n['inserted'], 0)) OVER (ORDER BY batch_no))::BIGINT AS table_rows
    FROM volumes LEFT JOIN outcomes USING (batch_no)
"""

FIRST_PRODUCTS = "SELECT * FROM raw_products ORDER BY id LIMIT 20"

REPUBLISHED_RESULTS = f"""
    WITH updated AS {UPDATED_PRODUCTS},
         earlier AS ({result_table(mart("raw_products"))}),
         later AS ({result_table(mart("updated"))})
    SELECT id, false AS removed, * EXCLUDE (id) FROM later
    UNION ALL
    SELECT id, true, * EXCLUDE (id) FROM earlier ANTI JOIN later USING (id)
"""
