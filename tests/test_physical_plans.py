"""Test the physical plan properties that let queries scale to large, skewed tables."""

import re

import numpy as np
import pytest

from larder.learning.centres import Centres
from larder.operators.changes import get_latest_writes
from larder.operators.lookup import join_sparse_matches
from larder.queries import cleaning, clusters, fitting, loading, profiling, steps
from larder.queries.dataset import read_table, read_valid_features
from larder.runtime import session_settings
from larder.schemas import FEATURES, VERSION_COLUMNS
from larder.sources.keyed_table import TableLayout
from larder.streaming.products import PackagingCounts
from tests.support import rows, shuffled_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, sample_dir, like_a_cluster, capsys):
    def explain(query, mode="simple") -> str:
        df = query(spark, sample_dir)
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        clusters.assign_clusters,
        cleaning.parse_coordinates,
        cleaning.impute_runner_up,
        fitting.standardize_features,
        profiling.implausible_values,
        loading.add_surrogate_id,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize("query", [profiling.value_counts, steps.encode_by_frequency])
def test_row_numbering_avoids_single_partition_shuffle(plan_of, query):
    assert not re.search("SinglePartition|Window|Cartesian|NestedLoop", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [clusters.cluster_exemplars, clusters.sample_per_cluster, steps.nth_frequent],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(query)
    )


def test_latest_writes_are_partially_aggregated_before_shuffle(plan_of):
    def read_latest_updates(spark, data_dir):
        return get_latest_writes(
            read_table(spark, data_dir, "product_updates"), "id", VERSION_COLUMNS
        )

    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_max", plan_of(read_latest_updates)
    )


def test_multi_pass_scan_avoids_repeated_shuffles(spark, workspace, plan_of):
    table = workspace.ensure_table("keys", TableLayout(spark.range(0).schema))
    for _ in range(2):
        table.upsert(spark.range(5))
    assert "Exchange" in plan_of(lambda *_: workspace.scan_table("keys"))
    assert "Exchange" not in plan_of(
        lambda *_: workspace.scan_table("keys", many_passes=True)
    )
    table.merge_writes()
    assert "Exchange" not in plan_of(lambda *_: workspace.scan_table("keys"))


@pytest.mark.parametrize("version", [(), ("value",)])
def test_read_after_small_upsert_avoids_full_table_shuffle(
    spark, workspace, like_a_cluster, version
):
    base_df = spark.range(5000).selectExpr("id", "1 AS value")
    table = workspace.ensure_table(
        "values", TableLayout(base_df.schema, version=version)
    )
    table.replace(base_df)
    table.upsert(spark.range(4996, 5002).selectExpr("id", "int(id % 2 * 2) AS value"))
    for current_df in (table.read(), spark.table(table.name)):
        # Allow for six changes, their Bloom filter words, four matching rows and a few false positives.
        assert shuffled_rows(current_df) <= 20
        assert sum(row.value for row in current_df.collect()) == 4996 + 6 + 2 * len(
            version
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_shuffles_few_rows_when_lookup_is_too_large_to_broadcast(
    spark, like_a_cluster, how
):
    left_df = spark.range(5000).selectExpr("nullif(id, 7) AS id", "-id AS other")
    lookup_df = spark.range(0, 6000, 200).selectExpr("id", "1 AS mark")
    joined_df = join_sparse_matches(left_df, lookup_df, ["id"], how)
    assert 0 < shuffled_rows(joined_df) < 200
    assert rows(joined_df) == rows(left_df.join(lookup_df, "id", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_skips_bloom_filter_that_would_saturate(
    spark, like_a_cluster, capsys, how
):
    left_df = spark.range(5000).selectExpr("nullif(id, 7) AS id", "-id AS other")
    large_lookup_df = spark.range(0, 6000, 3).selectExpr("id", "1 AS mark")
    joined_df = join_sparse_matches(left_df, large_lookup_df, ["id"], how)
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert rows(joined_df) == rows(left_df.join(large_lookup_df, "id", how))


def test_micro_batch_shuffles_only_affected_products(spark, workspace, sample_dir):
    job = PackagingCounts(
        workspace, "counts", read_table(spark, sample_dir, "raw_products")
    )
    updates_df = job.prepare(read_table(spark, sample_dir, "product_updates"))
    job.load(updates_df.filter("update_id > 20"), 0)
    latest_df = get_latest_writes(
        updates_df.filter("update_id <= 20"), "id", VERSION_COLUMNS
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert shuffled_rows(job._moves(latest_df)) <= 6 * 21


@pytest.mark.parametrize(
    "query",
    [clusters.cluster_cost, clusters.cluster_transitions, clusters.cluster_exemplars],
)
def test_single_pass_queries_do_not_persist(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert query(spark, sample_dir).count()


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(clusters.cluster_category_mix, "formatted")
    assert re.search(r"PushedFilters:.*IsNotNull\(fat_100g\)", plan)
    assert "ingredients_text" not in plan


def thirty_clusters(spark, data_dir):
    centres = np.random.default_rng(0).uniform(size=(30, len(FEATURES)))
    return Centres.of(FEATURES, centres).label(read_valid_features(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        thirty_clusters,
        clusters.cluster_outliers,
        clusters.cluster_top_packaging,
        fitting.cluster_hierarchy,
        fitting.soft_clusters,
    ],
)
def test_codegen_for_large_expressions_stays_below_jit_limit(spark, plan_of, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert 0 < max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
