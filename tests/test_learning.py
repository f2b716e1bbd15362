import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.clustering import KMeans

from larder.learning import blocks, describe, evaluation, points
from larder.learning.centres import Centres
from larder.learning.features import assemble_features, center_features
from larder.learning.hierarchy import bisect_rows
from larder.learning.kmeans import (
    SWEEP_SETTINGS,
    KMeansModel,
    converge,
    elbow_sweep,
    fit_kmeans,
)
from larder.learning.mixture import fit_mixture
from larder.learning.points import point_cloud
from larder.learning.quantiles import values_at_ranks
from larder.learning.regression import add_linear_estimate
from larder.learning.seeding import farthest_first
from larder.queries.dataset import read_valid_features
from larder.schemas import FEATURES
from tests import brute_force
from tests.support import rows

XY = ["x", "y"]
# Four points around each corner of a square.
BLOBS = [
    (x + dx, y + dy)
    for x, y, dx, dy in itertools.product(*[(0, 100)] * 2, *[(-1, 1)] * 2)
]


@pytest.fixture
def plane(frame):
    """Return a factory for DataFrames of 2D points, with sequential ids in input order."""
    schema = "id long, x double, y double"
    return lambda pairs: frame(
        schema, [(i, *map(float, pair)) for i, pair in enumerate(pairs)]
    )


class TestScaling:
    def test_constant_feature_scales_to_exactly_zero(self, plane):
        df = plane([(0.1, y) for y in range(99)]).repartition(7)
        scaled = np.array(rows(center_features(df, XY, with_std=True)))
        assert not scaled[:, 1].any()
        assert scaled[:, 2].std(ddof=1) == pytest.approx(1)

    def test_single_row_scales_to_zero(self, plane):
        assert rows(center_features(plane([(3, 4)]), XY, with_std=True)) == [
            (0, 0.0, 0.0)
        ]

    def test_preserves_feature_order_and_drops_rows_with_infinity(self, plane):
        scaled_df = center_features(plane([(0, 0), (2, 20), (np.inf, 0)]), ["y", "x"])
        assert rows(scaled_df) == [(0, -10.0, -1.0), (1, 10.0, 1.0)]

    def test_null_feature_raises(self, frame):
        df = frame("id long, x double, y double", [(1, 1.0, None), (2, 1.0, 2.0)])
        with pytest.raises(ValueError, match="feature y"):
            center_features(df, XY)
        with pytest.raises(Exception, match="FAILED_EXECUTE_UDF"):
            assemble_features(df, XY).collect()


class TestKMeans:
    def test_recovers_blobs_and_orders_cluster_ids_by_centre(self, plane):
        model = fit_kmeans(plane(BLOBS), XY)
        assert_allclose(model.original_points, [(0, 0), (0, 100), (100, 0), (100, 100)])
        sizes_df = describe.cluster_sizes(model.label(plane(BLOBS)))
        assert rows(sizes_df) == [(cluster_id, 4, 8.0) for cluster_id in range(4)]

    def test_sse_is_at_most_one_percent_above_mllib(self, spark, sample_dir):
        df = read_valid_features(spark, sample_dir)
        cluster_stats = describe.cluster_sizes(
            fit_kmeans(df, FEATURES).label(df)
        ).collect()
        mllib_model = KMeans(k=4, seed=1).fit(assemble_features(df, FEATURES))
        assert (
            sum(row.sse for row in cluster_stats)
            <= 1.01 * mllib_model.summary.trainingCost
        )

    def test_fit_is_independent_of_partitioning(self, plane):
        df = plane(np.random.default_rng(1).uniform(size=(3000, 2)))
        fitted_centres = [
            fit_kmeans(df.repartition(n), XY, k=6).original_points for n in (1, 5)
        ]
        assert_allclose(*fitted_centres, atol=1e-9)

    def test_outliers_among_many_duplicates_get_separate_clusters(self, spark):
        df = spark.range(100_000).selectExpr(
            "id", "if(id < 3, pow(1000, id), 0) AS x", "0 AS y"
        )
        assert_allclose(
            fit_kmeans(df, XY).original_points[:, 0], [0, 1, 1e3, 1e6], atol=1e-6
        )

    def test_fewer_distinct_points_than_clusters(self, plane):
        df = plane([(0.1, 0.7)] * 30 + [(5, 5)])
        sizes = rows(describe.cluster_sizes(fit_kmeans(df, XY).label(df)))
        assert [size for _, size, _ in sizes] == [30, 1]

    def test_empty_cluster_is_reinitialized(self, plane):
        initial_centres = np.array([(0, 0), (0, 100), (100, 50), (9e3, 9e3)])
        with point_cloud(plane(BLOBS), XY) as cloud:
            [centres] = converge(cloud, [initial_centres], SWEEP_SETTINGS)
        assert_allclose(centres, [(0, 0), (0, 100), (100, 100), (100, 0)])

    def test_elbow_sweep_converges_for_every_k(self, plane):
        data = np.random.default_rng(2).normal(50, [1, 9], size=(2000, 2))
        for k, sse, fitted in elbow_sweep(plane(data), XY).collect():
            sq_distances = brute_force.compute_squared_distances(
                data, centres := np.array(fitted)
            )
            labels = sq_distances.argmin(axis=1)
            assert len(set(labels)) == k
            assert sse == pytest.approx(sq_distances.min(axis=1).sum())
            assert_allclose(
                brute_force.means(data, labels, centres), centres, atol=1e-3
            )

    def test_reloaded_model_predicts_same_labels(self, plane, workspace):
        model = fit_kmeans(plane(BLOBS), XY, k=3, with_std=True)
        model.save(workspace.location("model.json"))
        reloaded = KMeansModel.load(workspace.location("model.json"))
        assert rows(reloaded.label(plane(BLOBS))) == rows(model.label(plane(BLOBS)))

    @pytest.mark.parametrize("k", [1, 9, 20])
    def test_assigns_nearest_centre_for_any_k(self, plane, k):
        data = np.random.default_rng(4).uniform(size=(200, 2))
        predictions = rows(
            Centres.of(XY, data[:k]).label(plane(data)).select("id", "prediction")
        )
        assert predictions == list(
            enumerate(
                brute_force.compute_squared_distances(data, data[:k]).argmin(axis=1)
            )
        )

    def test_breaks_ties_by_lowest_cluster_id(self, plane):
        centres = Centres(("x", "y"), (3, 7, 8), np.array([(2.0, 0), (0, 0), (0, 0)]))
        predictions_df = centres.label(plane([(1, 0), (0, 0)]))
        assert rows(predictions_df.select("id", "prediction")) == [(0, 3), (1, 7)]


class TestDegenerateData:
    def test_bisect_assigns_identical_points_to_first_child(self, plane):
        groups_df = bisect_rows(
            plane([(9, 9), (0.1, 0.3), (0.1, 0.3), (0.1, 0.3)]), XY, depth=2
        )
        assert [row[3:] for row in rows(groups_df)] == [(0, 0), (1, 2), (1, 2), (1, 2)]

    def test_farthest_first_stops_when_distinct_points_are_exhausted(self, plane):
        with point_cloud(plane([(6, 0), (0, 0), (0, 0)]), XY) as cloud:
            assert [seed_point[:2] for seed_point in farthest_first(cloud, 10)] == [
                (4.0, 1),
                (36.0, 0),
            ]

    def test_silhouette_is_zero_for_singleton_and_null_for_single_cluster(self, plane):
        centres_by_k = {
            2: Centres.of(XY, [(0, 0), (9, 0)]),
            3: Centres.of(XY, [(0, 0), (99, 0), (0, 0)]),
        }
        scores_df = evaluation.silhouette_by_cluster(
            plane([(0, 0), (0, 0), (9, 0)]), XY, centres_by_k
        )
        assert rows(scores_df) == [(2, 0, 2, 1.0), (2, 1, 1, 0.0), (3, 0, 3, None)]

    def test_explained_variance_ratio_is_null_for_constant_feature(self, plane):
        predictions_df = Centres.of(XY, [(0, 0), (0, 9)]).label(
            plane([(0.1, y) for y in range(10)])
        )
        assert rows(describe.feature_variance_shares(predictions_df, XY))[0] == (
            "x",
            0.0,
            0.0,
            0.0,
            None,
        )

    def test_mixture_probabilities_sum_to_one_with_two_distinct_points(self, plane):
        df = plane([(0, 0)] * 5 + [(1e9, 1)])
        probabilities = np.array(
            rows(fit_mixture(df, XY).label(df).select("p0", "p1", "p2", "p3"))
        )
        assert_allclose(probabilities.sum(axis=1), 1)

    @pytest.mark.parametrize("known", [[(1, 2, 5)], [(1, 2, 5), (2, 4, 7), (3, 6, 9)]])
    def test_regression_with_too_few_or_collinear_rows(self, frame, known):
        df = frame("x float, y float, target float", [*known, (1, 2, None)])
        for x, _, _, estimate in rows(add_linear_estimate(df, XY, "target")):
            assert estimate == pytest.approx(3 + 2 * x, abs=1e-4)


class TestPointCloud:
    def test_merges_partial_aggregates_when_tasks_exceed_fan_in(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(points, "MERGE_FAN_IN", 3)
        with point_cloud(spark.range(0, 1000, 1, 20), ["id"]) as cloud:
            assert cloud.n_tasks == 20
            assert cloud.fold(lambda keys, values: [len(keys), values.sum()]) == [
                1000,
                499_500,
            ]

    def test_merges_partial_aggregates_in_partition_order(self, spark, monkeypatch):
        monkeypatch.setattr(points, "MERGE_FAN_IN", 3)
        ids = points.aggregate_rows(
            spark.range(0, 40, 1, 20), ["id"], lambda keys, _: keys, np.append
        )
        assert list(ids) == list(range(40))

    def test_bisect_limits_data_passes_and_preserves_session_config(
        self, spark, monkeypatch
    ):
        original_fold, calls = points.PointCloud.fold, []
        monkeypatch.setattr(
            points.PointCloud,
            "fold",
            lambda *args: calls.append(1) or original_fold(*args),
        )
        original_conf = spark.conf.getAll
        points_df = spark.range(0, 64, 1, 1).selectExpr(
            "id", "double(conv(id % 8, 10, 2)) AS x"
        )
        assert rows(bisect_rows(points_df, ["x"]).filter("group_8 != id % 8")) == []
        assert len(calls) <= 3 * 6
        assert spark.conf.getAll == original_conf

    def test_fit_mixture_raises_if_not_converged(self, spark):
        with pytest.raises(RuntimeError, match="not settled"):
            fit_mixture(
                spark.range(0, 50, 1, 1).selectExpr("id", "id AS x"), ["x"], max_iter=1
            )

    def test_evicted_blocks_are_recomputed(self, spark):
        with point_cloud(spark.range(0, 1000, 1, 4).repartition(3), ["id"]) as cloud:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
            assert cloud.fold(lambda _, values: values.sum()) == 499_500

    def test_unpersists_cache_and_restores_config_on_exit(self, spark):
        conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        before = spark.conf.get(conf_key), len(
            spark.sparkContext._jsc.getPersistentRDDs()
        )
        with point_cloud(spark.range(200), ["id"]) as cloud:
            assert cloud.n_rows == 200
        assert before == (
            spark.conf.get(conf_key),
            len(spark.sparkContext._jsc.getPersistentRDDs()),
        )

    @pytest.mark.parametrize("likely", [(-np.inf, np.inf), (5.0, 6.0), (0.0, 0.0)])
    def test_order_statistics_are_exact(self, frame, likely):
        rng = np.random.default_rng(3)
        wide = rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000)
        narrow = 1 + rng.integers(0, 4000, 3000) * 2.0**-52
        tied = rng.choice([-0.0, 0.0, 0.0, 7.0], 3000)
        df = frame(
            "id long, a double, b double, c double",
            zip(range(3000), wide, narrow, tied),
        )
        ranks = np.array([1, 2, 1500, 1501, 2970, 3000])
        with point_cloud(df, ["a", "b", "c"]) as cloud:
            actual = values_at_ranks(
                cloud, lambda _, x: dict(enumerate(x)), lambda _: ranks, likely
            )
        assert_array_equal(
            [actual[i] for i in range(3)], np.sort([wide, narrow, tied])[:, ranks - 1]
        )


@given(
    arrays(float, (3, 40), elements=st.integers(-3, 3)),
    arrays(float, (5, 3), elements=st.integers(-3, 3)),
    st.sampled_from([0, 0.1, 1e9]),
)
def test_membership_matrix_matches_brute_force_including_ties(block, centres, offset):
    membership = blocks.membership_matrix(block + offset, centres + offset)
    expected = brute_force.compute_squared_distances(
        block.T + offset, centres + offset
    ).argmin(axis=1)
    assert_array_equal(membership, np.eye(5)[:, expected])


def test_random_values_are_uniform_and_uncorrelated_across_seeds():
    first, second = (
        blocks.uniform_from_keys(np.arange(-50_000, 50_000), seed) for seed in (1, 2)
    )
    assert np.abs(np.sort(first) - np.linspace(0, 1, len(first))).max() < 0.01
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_rand_index_does_not_overflow_on_trillions_of_rows():
    assert evaluation.adjusted_rand_index(np.array([[0, 1e12], [2e12, 0]])) == 1
    assert evaluation.adjusted_rand_index(np.full((2, 2), 1e12)) == pytest.approx(
        0, abs=1e-9
    )
