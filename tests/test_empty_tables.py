"""Check that every query runs when the product tables are empty."""

import inspect

import pytest

from larder.queries import cleaning, clusters, fitting, loading, profiling, steps

QUERIES = [
    function
    for module in (loading, profiling, cleaning, clusters, fitting, steps)
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
]

# These reports return one row per table, column, set or centre; all other queries return no rows.
FIXED_ROW_COUNTS = {
    "row_count": 6,
    "most_frequent": 4,
    "column_profile": 6,
    "approx_feature_quantiles": 49,
    "cluster_cost": 9,
    "choose_k": 9,
    "cluster_stability": 10,
    "catalog_elbow": 9,
    "product_groups": 4,
    "refit_clusters": 4,
    "fit_kmeans": 4,
    "sampled_kmeans": 4,
    "kmeans_from_start": 4,
    "trimmed_kmeans": 4,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )
