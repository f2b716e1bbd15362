"""Check model-fitting and randomised queries against brute-force references and invariants."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from larder.queries import (
    cleaning,
    cleaning_sql,
    clusters,
    common_sql,
    fitting,
    profiling,
    steps,
)
from larder.schemas import (
    CATALOG_SCHEMA,
    FEATURES,
    NUMBERS,
    PACKAGING,
    RAW_NUTRIENTS,
    SCORE,
    SITE,
)
from tests import brute_force
from tests.brute_force import (
    assert_good_clustering,
    compute_squared_distances,
    read_feature_rows,
    means,
)
from tests.support import assert_same_table, run_sql


def result(query, spark, data_dir, *sort_cols) -> pd.DataFrame:
    return (
        query(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


def assert_report_matches_centres(
    report: pd.DataFrame, points: np.ndarray, slack: float
) -> None:
    sq_dists = compute_squared_distances(points, report[list(FEATURES)].to_numpy())
    labels = sq_dists.argmin(axis=1)
    assert list(report["prediction"]) == [0, 1, 2, 3]
    assert_array_equal(report["n_rows"], np.bincount(labels))
    assert_allclose(
        report["sse"], np.bincount(labels, sq_dists.min(axis=1)), 1e-7, 1e-6
    )
    assert report["sse"].sum() <= slack * brute_force.compute_best_cost(points, 4)


@pytest.mark.parametrize("query", [fitting.fit_kmeans, fitting.sampled_kmeans])
def test_kmeans_report_matches_centres(spark, data_dir, query):
    report = result(query, spark, data_dir, "prediction")
    assert_report_matches_centres(report, read_feature_rows(data_dir)[1], slack=1.2)


def test_product_groups_cover_all_finite_mart_rows(spark, data_dir):
    mart = (
        run_sql(cleaning_sql.MART_ROWS, data_dir)
        .to_pandas()[list(FEATURES)]
        .to_numpy(float)
    )
    report = result(fitting.product_groups, spark, data_dir, "prediction")
    assert_report_matches_centres(
        report, mart[np.isfinite(mart).all(axis=1)], slack=1.2
    )


def test_refit_covers_updated_mart_and_preserves_cluster_ids(spark, sample_dir):
    sql = f"WITH updated AS {common_sql.UPDATED_PRODUCTS} FROM {common_sql.mart('updated')}"
    mart = run_sql(sql, sample_dir).to_pandas()[list(FEATURES)].to_numpy(float)
    report = result(fitting.refit_clusters, spark, sample_dir, "prediction")
    assert_report_matches_centres(
        report, mart[np.isfinite(mart).all(axis=1)], slack=1.2
    )

    baseline = result(fitting.product_groups, spark, sample_dir, "prediction")
    new_centres, old_centres = (
        table[list(FEATURES)].to_numpy() for table in (report, baseline)
    )
    assert_allclose(report["moved"], np.linalg.norm(new_centres - old_centres, axis=1))
    assert list(compute_squared_distances(new_centres, old_centres).argmin(axis=1)) == [
        0,
        1,
        2,
        3,
    ]


def test_clustering_quality_on_standardised_features(spark, data_dir):
    ids, points = read_feature_rows(data_dir)
    labelled = result(fitting.cluster_standardized, spark, data_dir, "id")
    assert_array_equal(labelled["id"], ids)
    assert_good_clustering(
        points / points.std(axis=0), labelled["prediction"].to_numpy()
    )


def test_nutrient_clustering_preserves_input_values(spark, data_dir):
    _, points = read_feature_rows(data_dir, NUMBERS)
    labelled = result(steps.cluster_table, spark, data_dir, "id")
    assert_array_equal(labelled[list(NUMBERS)], points)
    assert_good_clustering(points, labelled["prediction"].to_numpy())


def test_catalog_clustering_quality_and_elbow_sse(spark, data_dir):
    table = fitting.cluster_and_publish(spark, data_dir).toArrow()
    valid_sql = f"SELECT * FROM ({cleaning_sql.CATALOG_ROWS}) WHERE {common_sql.all_finite(NUMBERS)}"
    actual = table.select(["id", *CATALOG_SCHEMA.names[1:]]).rename_columns(
        CATALOG_SCHEMA.names
    )
    assert_same_table(
        actual, run_sql(f"{valid_sql} AND isfinite(fp_lat + fp_lon)", data_dir)
    )
    published = table.to_pandas()
    points = published[CATALOG_SCHEMA.names[1:]].to_numpy(float)
    assert_good_clustering(points, published["prediction"].to_numpy())

    for row in result(fitting.catalog_elbow, spark, data_dir, "k").itertuples():
        assert row.sse == pytest.approx(
            compute_squared_distances(points, np.stack(row.centres)).min(axis=1).sum()
        )


def test_labels_trace_back_to_source_rows(spark, data_dir):
    traced = fitting.trace_catalog_labels(spark, data_dir).toArrow()
    expected_lineage = run_sql(cleaning_sql.CATALOG_LINKS, data_dir)
    assert_same_table(traced.drop_columns("prediction"), expected_lineage)
    traced = traced.to_pandas()
    assert_array_equal(traced["prediction"].notna(), traced["outcome"] == "labelled")
    catalog = run_sql(cleaning_sql.CATALOG_ROWS, data_dir).to_pandas()
    labelled = traced.dropna(subset="prediction").merge(catalog, on="row_index")
    points = labelled[CATALOG_SCHEMA.names[1:]].to_numpy(float)
    assert_good_clustering(points, labelled["prediction"].to_numpy(int))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"SELECT batch_no, id::TEXT AS id, lower(packaging) AS packaging, {SITE}"
    updates = run_sql(f"{sql} FROM product_updates", data_dir).to_pandas()
    estimates = profiling.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == 3 * updates["batch_no"].nunique()
    for batch_no, column, *approx_counts in estimates:
        masks = updates["batch_no"] == batch_no, updates["batch_no"] <= batch_no
        exact_counts = [updates[column][mask].nunique() for mask in masks]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, data_dir
):
    sql = f"SELECT id::TEXT AS id, packaging, {SITE} FROM product_updates"
    updates = run_sql(sql, data_dir).to_pandas()
    reported = profiling.approx_frequent_values(spark, data_dir).collect()
    for column in ("id", PACKAGING, SITE):
        counts = updates[column].value_counts()
        estimates = {value: n for name, value, n in reported if name == column}
        assert set(counts.index[counts > counts.sum() / 100]) <= set(estimates)
        for value, estimate in estimates.items():
            assert abs(estimate - counts[value]) <= counts.sum() / 200 <= counts[value]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    features = run_sql("SELECT * FROM product_features", data_dir).to_pandas()
    for name, percent, estimate in profiling.approx_feature_quantiles(
        spark, data_dir
    ).collect():
        values = np.sort(features[name][np.isfinite(features[name])])
        ranks = np.flatnonzero(values == estimate) + 1
        assert (
            np.abs(ranks - percent * len(values) / 100).min() <= len(values) / 1000 + 1
        )


def test_kmeans_trace_matches_lloyds_algorithm(spark, data_dir):
    (_, points), centres = read_feature_rows(
        data_dir
    ), brute_force.read_initial_centres(data_dir)
    expected = []
    for iteration in range(1, 21):
        sq_dists = compute_squared_distances(points, centres)
        labels = sq_dists.argmin(axis=1)
        prev_centres = centres
        centres = means(points, labels, centres)
        for cluster_id, centre in enumerate(centres):
            sq_errors = sq_dists[labels == cluster_id, cluster_id]
            expected.append(
                [iteration, cluster_id, len(sq_errors), sq_errors.sum(), *centre]
            )
        if np.linalg.norm(centres - prev_centres, axis=1).max() <= 1e-4:
            break
    trace = result(fitting.kmeans_from_start, spark, data_dir, "round_no", "prediction")
    assert_allclose(trace.to_numpy(float), expected, rtol=1e-9, atol=1e-9)


def test_trimmed_kmeans_matches_brute_force(spark, data_dir):
    (_, points), centres = read_feature_rows(
        data_dir
    ), brute_force.read_initial_centres(data_dir)
    for _ in range(10):
        sq_dists = compute_squared_distances(points, centres)
        labels, min_sq_dists = sq_dists.argmin(axis=1), sq_dists.min(axis=1)
        is_inlier = (
            min_sq_dists <= np.sort(min_sq_dists)[(99 * len(points) + 99) // 100 - 1]
        )
        centres = means(points[is_inlier], labels[is_inlier], centres)
    counts = [
        np.bincount(labels[mask], minlength=4) for mask in (is_inlier, ~is_inlier)
    ]
    fitted = result(fitting.trimmed_kmeans, spark, data_dir, "prediction")
    assert_allclose(
        fitted.to_numpy(float), np.c_[range(4), *counts, centres], 1e-9, 1e-9
    )


def test_farthest_first_matches_brute_force(spark, data_dir):
    ids, points = read_feature_rows(data_dir)
    sq_dists_to_mean = compute_squared_distances(points, points.mean(axis=0)[None])[
        :, 0
    ]
    centre_indices = [sq_dists_to_mean.argmin()]
    expected_sq_dists = [sq_dists_to_mean.min()]
    while len(centre_indices) < 10:
        min_sq_dists = compute_squared_distances(points, points[centre_indices]).min(
            axis=1
        )
        centre_indices.append(min_sq_dists.argmax())
        expected_sq_dists.append(min_sq_dists.max())
    actual = result(fitting.farthest_first_centres, spark, data_dir, "pick_no")
    assert_array_equal(actual["id"], ids[centre_indices])
    assert_allclose(actual["squared_distance"], expected_sq_dists)


def test_choose_k_maximises_pairwise_silhouette(spark, data_dir):
    _, points = read_feature_rows(data_dir)
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    scores = result(fitting.choose_k, spark, data_dir, "k")
    assert list(scores["k"]) == list(range(2, 11))
    assert list(np.flatnonzero(scores["chosen"])) == [scores["silhouette"].argmax()]
    for row in scores.itertuples():
        centres = np.stack(row.centres)
        labels = compute_squared_distances(points, centres).argmin(axis=1)
        assert len(set(labels)) == row.k
        assert_allclose(means(points, labels, centres), centres, atol=1e-3)
        assert row.silhouette == pytest.approx(
            brute_force.compute_silhouettes(points, labels).mean()
        )


def test_cluster_stability_matches_adjusted_rand_index(spark, data_dir):
    _, points = read_feature_rows(data_dir)
    pairs = result(fitting.cluster_stability, spark, data_dir, "run_a", "run_b")
    assert len(pairs) == 10
    for pair in pairs.itertuples():
        a, b = (
            compute_squared_distances(points, np.stack(c)).argmin(1)
            for c in (pair.centres_a, pair.centres_b)
        )
        assert pair.agreement == pytest.approx(brute_force.adjusted_rand_index(a, b))


def test_hierarchy_bisects_each_parent_cluster(spark, data_dir):
    ids, points = read_feature_rows(data_dir)
    hierarchy = result(fitting.cluster_hierarchy, spark, data_dir, "id")
    assert_array_equal(hierarchy["id"], ids)
    parents = np.zeros(len(ids), int)
    for level in ("group_2", "group_4", "group_8"):
        children = hierarchy[level].to_numpy()
        assert_array_equal(children // 2, parents)
        for parent in set(parents):
            members = points[parents == parent]
            labels = children[parents == parent] % 2
            assert labels[0] == 0
            assert len(set(labels)) == min(len(np.unique(members, axis=0)), 2)
            sq_dists = compute_squared_distances(
                members, means(members, labels, members[[0, 0]])
            )
            assert np.mean(sq_dists.argmin(axis=1) == labels) >= 0.98
        parents = children


def test_soft_clustering_mixture_model_converges(spark, data_dir):
    ids, points = read_feature_rows(data_dir, NUMBERS)
    assignments = result(fitting.soft_clusters, spark, data_dir, "id")
    probs = assignments[["p0", "p1", "p2", "p3"]].to_numpy()
    assert_array_equal(assignments["id"], ids)
    assert_allclose(probs.sum(axis=1), 1)
    assert_array_equal(assignments["prediction"], probs.argmax(axis=1))

    likelihood, next_probs = brute_force.run_em_step(points, probs)
    assert np.abs(next_probs - probs).mean() < 0.01
    baseline_likelihood, _ = brute_force.run_em_step(points, np.ones((len(points), 1)))
    for seed in range(3):
        ref_probs = np.random.default_rng(seed).dirichlet([0.2] * 4, len(points))
        for _ in range(150):
            ref_likelihood, ref_probs = brute_force.run_em_step(points, ref_probs)
        assert (
            likelihood - baseline_likelihood
            >= (ref_likelihood - baseline_likelihood) / 2
        )


def test_pca_projection_matches_svd(spark, data_dir):
    _, points = read_feature_rows(data_dir)
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    directions = np.linalg.svd(points, full_matrices=False).Vh[:2]
    components = np.array([d * np.sign(d[np.abs(d).argmax()]) for d in directions])
    projected = result(fitting.project_components, spark, data_dir, "id")
    assert_allclose(projected[["pc1", "pc2"]], points @ components.T, atol=1e-8)


def test_stratified_samples_are_uniform_deterministic_and_weighted(spark, data_dir):
    ids, points = read_feature_rows(data_dir)
    labels = compute_squared_distances(
        points, brute_force.read_initial_centres(data_dir)
    ).argmin(axis=1)
    sample = result(
        clusters.sample_per_cluster, spark, data_dir, "prediction", "draw_no"
    )
    rerun = result(
        clusters.sample_per_cluster, spark, data_dir, "prediction", "draw_no"
    )
    assert sample.equals(rerun)
    assert set(sample["prediction"]) == set(labels)
    for cluster_id, sampled in sample.groupby("prediction"):
        members = ids[labels == cluster_id]
        assert list(sampled["draw_no"]) == list(range(1, min(100, len(members)) + 1))
        assert sampled["id"].is_unique and set(sampled["id"]) <= set(members)
        assert sampled["sample_weight"].sum() == pytest.approx(len(members))
        assert all(
            abs(np.mean(sampled["id"] <= i) - np.mean(members <= i)) < 0.2
            for i in members
        )


def test_score_estimates_match_least_squares_fit(spark, data_dir):
    raw = pd.read_parquet(f"{data_dir}/raw_products.parquet").sort_values("id")
    nutrients = raw[list(RAW_NUTRIENTS)].to_numpy(float)
    is_valid = ((nutrients >= 0) & (nutrients <= 100)).all(axis=1)
    inputs = np.c_[nutrients[is_valid], np.ones(is_valid.sum())]
    scores = raw[SCORE].to_numpy(float)[is_valid]
    has_score = np.isfinite(scores)
    weights = np.linalg.lstsq(inputs[has_score], scores[has_score])[0]
    estimated = result(cleaning.estimate_missing_scores, spark, data_dir, "id")
    assert_array_equal(estimated["id"], raw["id"][is_valid])
    assert_array_equal(estimated["imputed"], ~has_score)
    assert_allclose(estimated["estimate"], inputs @ weights, rtol=1e-6, atol=1e-6)
