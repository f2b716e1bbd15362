"""DuckDB SQL for the expected results of the queries that use predefined centroids."""

from larder.queries.common_sql import (
    FEATURE_LIST,
    LATEST_UPDATES,
    UPDATED_PRODUCTS,
    VALID_FEATURES,
    all_finite,
    round_half_even,
    labelled,
    mart,
    packaging_labels,
    parsed_products,
)
from larder.schemas import FEATURES, RAW_NUMERIC_COLUMNS, SITE

_LABELLED = labelled(VALID_FEATURES)
_LABELLED_FOR_ALL_K = labelled(VALID_FEATURES, sets="true")
_UNPIVOTED_FEATURES = (
    f"(UNPIVOT {_LABELLED} ON {FEATURE_LIST} INTO NAME feature_name VALUE v)"
)

NEAREST_CENTRES = f"SELECT id, prediction, squared_distance FROM {_LABELLED}"

COST_PER_K = f"""
    WITH clusters AS (
        SELECT k, prediction AS cluster_no, count(*) AS n, sum(squared_distance) AS cost
        FROM {_LABELLED_FOR_ALL_K} GROUP BY ALL
    )
    SELECT k, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(cost), 0) AS sse,
           (count(*) - count(n))::INT AS n_empty, coalesce(max(n), 0) AS largest_rows
    FROM start_centroids LEFT JOIN clusters USING (k, cluster_no) GROUP BY k
"""

SILHOUETTES = f"""
    WITH points AS {_LABELLED_FOR_ALL_K},
    clusters AS (
        SELECT k, prediction, count(*) AS n, {", ".join(f"avg({f}) AS {f}" for f in FEATURES)},
               {" + ".join(f"var_pop({f})" for f in FEATURES)} AS spread
        FROM points GROUP BY k, prediction
    ), distances AS (
        SELECT k, id, p.prediction, c.n, p.prediction = c.prediction AS own,
               spread + {" + ".join(f"(p.{f} - c.{f}) ** 2" for f in FEATURES)} AS d
        FROM points p JOIN clusters c USING (k)
    ), sides AS (
        SELECT k, id, prediction, max(n) FILTER (own) AS size,
               max(d * n / greatest(n - 1, 1)) FILTER (own) AS a, min(d) FILTER (NOT own) AS b
        FROM distances GROUP BY ALL
    )
    SELECT k, prediction, count(*) AS n_rows,
           avg(CASE WHEN b IS NULL THEN NULL WHEN size = 1 OR greatest(a, b) = 0 THEN 0
                    ELSE (b - a) / greatest(a, b) END) AS silhouette
    FROM sides GROUP BY ALL
"""

TRANSITIONS = f"""
    WITH points AS {_LABELLED_FOR_ALL_K}
    SELECT a.k, a.prediction AS from_cluster, b.prediction AS to_cluster, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY a.k, a.prediction) AS row_share
    FROM points a JOIN points b ON a.id = b.id AND a.k + 1 = b.k
    GROUP BY a.k, a.prediction, b.prediction
"""

SPREAD_PER_FEATURE = f"""
    WITH deviations AS (
        SELECT feature_name, v - avg(v) OVER (PARTITION BY feature_name) AS overall,
               v - avg(v) OVER (PARTITION BY feature_name, prediction) AS inside
        FROM {_UNPIVOTED_FEATURES}
    ), squares AS (
        SELECT feature_name, if(min(overall) = max(overall), 0, sum(overall ** 2)) AS total_ss,
               if(min(overall) = max(overall), 0, sum(inside ** 2)) AS within_ss
        FROM deviations GROUP BY feature_name
    )
    SELECT *, total_ss / nullif(sum(total_ss) OVER (), 0) AS spread_share,
           within_ss / nullif(total_ss, 0) AS unexplained_share
    FROM squares
"""

FEATURE_PROFILES = f"""
    SELECT prediction, feature_name, count(*) AS n_rows, avg(v) AS mean_value,
           stddev(v) AS std_value, min(v) AS min_value, median(v) AS median_value,
           max(v) AS max_value
    FROM {_UNPIVOTED_FEATURES} GROUP BY ALL
"""

EXEMPLARS = f"""
    SELECT prediction,
           (row_number() OVER (PARTITION BY prediction ORDER BY squared_distance, id))::INT
               AS rank_no,
           id, n_alike, squared_distance
    FROM (
        SELECT prediction, squared_distance, min(id) AS id, count(*) AS n_alike
        FROM {_LABELLED} GROUP BY prediction, squared_distance, {FEATURE_LIST}
    ) QUALIFY rank_no <= 10
"""

OUTLIERS = f"""
    WITH points AS {_LABELLED},
    limits AS (
        SELECT prediction,
               list_sort(list(squared_distance))[(99 * count(*) + 99) // 100] AS threshold
        FROM points GROUP BY prediction
    ), beyond AS (
        SELECT id, prediction, squared_distance, threshold,
               [{", ".join(f"abs(p.{f} - c.{f})" for f in FEATURES)}] AS gaps
        FROM points p JOIN limits USING (prediction)
        JOIN start_centroids c ON c.k = p.k AND c.cluster_no = prediction
        WHERE squared_distance > threshold
    )
    SELECT * EXCLUDE (gaps), {list(FEATURES)}[list_position(gaps, list_max(gaps))] AS worst_feature
    FROM beyond
"""

SITE_MAP = f"""
    SELECT lat_hundredths, lon_hundredths, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_clusters,
           first(prediction ORDER BY n DESC, prediction) AS top_prediction, max(n) AS top_rows
    FROM (
        SELECT ({round_half_even("fp_lat * 100")})::INT AS lat_hundredths,
               ({round_half_even("fp_lon * 100")})::INT AS lon_hundredths, prediction, count(*) AS n
        FROM {_LABELLED} WHERE abs(fp_lat) <= 90 AND abs(fp_lon) <= 180 GROUP BY ALL
    ) GROUP BY ALL
"""

TOP_PACKAGINGS = f"""
    SELECT prediction,
           (row_number() OVER (PARTITION BY prediction ORDER BY count(*) DESC, material))::INT
               AS rank_no,
           material AS packaging, packaging_label, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS row_share
    FROM {labelled(mart("raw_products"))} WHERE {all_finite(FEATURES)}
    GROUP BY prediction, material, packaging_label QUALIFY rank_no <= 5
"""

IMPUTATION_RATES = f"""
    SELECT prediction, count(*) AS n_rows, avg((packaging IS NULL)::INT) AS filled_packaging_share,
           avg(({SITE} IS NULL)::INT) AS filled_site_share
    FROM {labelled(mart("raw_products"))} JOIN raw_products USING (id)
    WHERE {all_finite(FEATURES)} GROUP BY prediction
"""

CATEGORY_DISTRIBUTION = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY category) AS category_share,
           n_rows / sum(n_rows) OVER (PARTITION BY prediction) AS cluster_share
    FROM (
        SELECT lower(main_category) AS category, prediction, count(*) AS n_rows
        FROM {labelled("product_dump", RAW_NUMERIC_COLUMNS)}
        WHERE {all_finite(RAW_NUMERIC_COLUMNS)} AND main_category <> '' GROUP BY ALL
    )
"""


def score_updates(updates: str) -> str:
    """Return a subquery that assigns each row of ``updates`` to its nearest predefined centroid.

    Imputation values and packaging labels are derived from the raw table.
    """
    return labelled(f"""(
        WITH labels AS {packaging_labels("raw_products")}
        SELECT w.*, packaging_label IS NULL AS unseen,
               coalesce(packaging_label, (SELECT count(*) FROM labels))::INT AS packaging_label
        FROM {parsed_products(updates, "raw_products")} w LEFT JOIN labels USING (material)
    )""")


SCORED_PRODUCTS = f"""
    SELECT id, packaging_label, unseen, prediction
    FROM {score_updates(LATEST_UPDATES)} WHERE {all_finite(FEATURES)}
"""

_CLUSTER = f"if({all_finite(RAW_NUMERIC_COLUMNS)}, prediction, -1) AS cluster"

MIGRATIONS = f"""
    SELECT coalesce(a.cluster, -2) AS from_cluster, b.cluster AS to_cluster, count(*) AS n_products
    FROM (SELECT id, {_CLUSTER} FROM {labelled("raw_products", RAW_NUMERIC_COLUMNS)}) a
    RIGHT JOIN (SELECT id, {_CLUSTER} FROM {labelled(UPDATED_PRODUCTS, RAW_NUMERIC_COLUMNS)}) b USING (id)
    GROUP BY ALL
"""

_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)
_KEYED_UPDATES = (
    "(SELECT DISTINCT ON (update_id) * FROM product_updates WHERE id IS NOT NULL)"
)

STABILITY_INDEXES = f"""
    WITH cells AS (
        UNPIVOT (
            SELECT NULL::INT AS batch_no, {_AS_DOUBLES} FROM {mart("raw_products")}
            WHERE {all_finite(FEATURES)}
            UNION ALL
            SELECT batch_no, {_AS_DOUBLES} FROM {score_updates(_KEYED_UPDATES)} WHERE {all_finite(FEATURES)}
        ) ON {FEATURE_LIST} INTO NAME feature_name VALUE amount
    ), ordered AS (
        SELECT feature_name, list(amount ORDER BY amount) AS amounts
        FROM cells WHERE batch_no IS NULL GROUP BY feature_name
    ), deciles AS (
        SELECT feature_name,
               list_distinct([amounts[(p * len(amounts) + 9) // 10] FOR p IN range(1, 10)]) AS cuts
        FROM ordered
    ), counts AS (
        SELECT batch_no, feature_name, len([c FOR c IN cuts IF c < amount]) AS bin, count(*) AS n
        FROM cells LEFT JOIN deciles USING (feature_name) GROUP BY 1, 2, 3
    ), bins AS (
        SELECT batch_no, feature_name, unnest(range(coalesce(len(cuts), 0) + 1)) AS bin
        FROM (SELECT DISTINCT batch_no FROM product_updates)
        CROSS JOIN (SELECT unnest({list(FEATURES)}) AS feature_name)
        LEFT JOIN deciles USING (feature_name)
    ), filled AS (
        SELECT b.*, coalesce(l.n, 0) AS seen, coalesce(m.n, 0) AS expected
        FROM bins b
        LEFT JOIN counts l ON l.batch_no = b.batch_no AND l.feature_name = b.feature_name
                          AND coalesce(l.bin, 0) = b.bin
        LEFT JOIN counts m ON m.batch_no IS NULL AND m.feature_name = b.feature_name
                          AND m.bin = b.bin
    ), shares AS (
        SELECT *, (seen + 1) / sum(seen + 1) OVER side AS a,
               (expected + 1) / sum(expected + 1) OVER side AS b
        FROM filled WINDOW side AS (PARTITION BY batch_no, feature_name)
    )
    SELECT batch_no, feature_name, sum(seen)::BIGINT AS n_rows,
           if(sum(seen) * sum(expected) > 0, sum((a - b) * ln(a / b)), NULL) AS psi
    FROM shares GROUP BY batch_no, feature_name
"""
