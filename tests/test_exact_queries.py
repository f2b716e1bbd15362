"""Compare each query that has an exact result with its DuckDB reference SQL."""

import pytest

from larder.queries import (
    cleaning,
    cleaning_sql,
    clusters,
    clusters_sql,
    fitting,
    fitting_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    steps,
    steps_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    loading.ingest_raw_table: loading_sql.LOADED_PRODUCTS,
    loading.ingest_rejects: loading_sql.REJECTED_LINES,
    loading.infer_csv_schema: loading_sql.FILE_SCHEMAS,
    loading.upsert_products: loading_sql.UPSERTED_PRODUCTS,
    loading.prune_result_table: loading_sql.REPUBLISHED_RESULTS,
    loading.upsert_batch_audit: loading_sql.BATCH_AUDIT,
    loading.preview_table: loading_sql.FIRST_PRODUCTS,
    profiling.value_counts: profiling_sql.FREQUENCY_TABLES,
    profiling.most_frequent: profiling_sql.FILL_CANDIDATES,
    profiling.packaging_token_counts: profiling_sql.TOKEN_COUNTS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILES,
    profiling.missing_patterns: profiling_sql.MISSING_PATTERNS,
    profiling.implausible_values: profiling_sql.IMPLAUSIBLE_VALUES,
    cleaning.build_mart: cleaning_sql.MART_ROWS,
    cleaning.packaging_dictionary: cleaning_sql.PACKAGING_DICTIONARY,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_OUTCOMES,
    cleaning.refresh_mart: cleaning_sql.MART_CHANGES,
    cleaning.extend_dictionary: cleaning_sql.STABLE_LABELS,
    cleaning.export_complete_products: cleaning_sql.COMPLETE_PRODUCTS,
    cleaning.impute_runner_up: cleaning_sql.RUNNER_UP_IMPUTATION,
    cleaning.parse_coordinates: cleaning_sql.PRODUCT_COORDINATES,
    clusters.assign_clusters: clusters_sql.NEAREST_CENTRES,
    clusters.cluster_cost: clusters_sql.COST_PER_K,
    clusters.silhouette_by_k: clusters_sql.SILHOUETTES,
    clusters.cluster_transitions: clusters_sql.TRANSITIONS,
    clusters.feature_dominance: clusters_sql.SPREAD_PER_FEATURE,
    clusters.cluster_profiles: clusters_sql.FEATURE_PROFILES,
    clusters.cluster_exemplars: clusters_sql.EXEMPLARS,
    clusters.cluster_outliers: clusters_sql.OUTLIERS,
    clusters.site_cluster_map: clusters_sql.SITE_MAP,
    clusters.cluster_top_packaging: clusters_sql.TOP_PACKAGINGS,
    clusters.cluster_fill_share: clusters_sql.IMPUTATION_RATES,
    clusters.cluster_category_mix: clusters_sql.CATEGORY_DISTRIBUTION,
    clusters.score_new_products: clusters_sql.SCORED_PRODUCTS,
    clusters.cluster_migration: clusters_sql.MIGRATIONS,
    clusters.feature_drift: clusters_sql.STABILITY_INDEXES,
    fitting.center_features: fitting_sql.CENTRED_FEATURES,
    fitting.standardize_features: fitting_sql.STANDARDISED_FEATURES,
    steps.scan_table: steps_sql.STORED_PRODUCTS,
    steps.ensure_table: steps_sql.LATEST_EDITS,
    steps.upsert: steps_sql.PRODUCTS_BY_SEQUENCE,
    steps.ingest: steps_sql.LOADED_DUMP,
    steps.write_csv: steps_sql.EXPORTED_UPDATES,
    steps.write_indexed_csv: steps_sql.FEATURE_ROWS,
    steps.preview: steps_sql.FIRST_RECORDS,
    steps.row_count: steps_sql.TABLE_SIZES,
    steps.select_columns: steps_sql.CATALOG_COLUMNS,
    steps.drop_columns: steps_sql.NUMERIC_COLUMNS,
    steps.rename_columns: steps_sql.RENAMED_COLUMNS,
    steps.conform: steps_sql.DOWNCAST_FEATURES,
    steps.fill_nulls: steps_sql.FILLED_NAMES,
    steps.impute_frequent: steps_sql.IMPUTED_PRODUCTS,
    steps.drop_incomplete: steps_sql.PRODUCTS_WITHOUT_MISSING_VALUES,
    steps.add_row_index: steps_sql.PRODUCT_ROW_INDEXES,
    steps.nth_frequent: steps_sql.SECOND_LARGEST_GROUPS,
    steps.sort_by_frequency: steps_sql.NAMES_BY_FREQUENCY,
    steps.first_token: steps_sql.FIRST_ITEMS,
    steps.split_item: steps_sql.SECOND_ITEMS,
    steps.lowercase: steps_sql.LOWER_CASE_PACKAGINGS,
    steps.to_double: steps_sql.LATITUDES,
    steps.to_int: steps_sql.INTEGER_SCORES,
    steps.round_half_even: steps_sql.ROUNDED_COORDINATES,
    steps.encode_by_frequency: steps_sql.CATEGORY_CODES,
    steps.encode_alphabetical: steps_sql.NAME_CODES,
    steps.assemble_features: steps_sql.FEATURE_VECTORS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))
