import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import desc, expr, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from larder.operators import columns, encoding, missing, numbering, ranking, sketches
from larder.operators.coordinates import parse_coordinates
from larder.operators.lookup import BROADCAST_BUDGET_KEY, LookupTable
from larder.operators.profiling import profile_columns
from larder.runtime import session_settings
from tests.support import rows


class TestColumns:
    def test_missing_columns_raise(self, frame):
        df = frame("a int", [(1,)])
        for transform in (
            columns.select_columns,
            columns.drop_columns,
            columns.rename_columns,
        ):
            with pytest.raises(ValueError, match="'b'"):
                transform(df, {"b": "c"})

    def test_headers_are_renamed_only_if_all_are_present(self, frame):
        mapping = {"_c0": "id", "a-b": "a_b"}
        full_match_df = frame("_c0 int, `a-b` int", [])
        partial_match_df = frame("_c0 int, a_b int", [])
        assert columns.normalize_headers(full_match_df, mapping).columns == [
            "id",
            "a_b",
        ]
        assert columns.normalize_headers(partial_match_df, mapping).columns == [
            "_c0",
            "a_b",
        ]

    def test_conform_to_schema_matches_by_name_and_raises_on_overflow(self, frame):
        target_schema = StructType.fromDDL("whole int, part float")
        source_schema = "part double, extra int, whole double"
        conformed_df = columns.conform_to_schema(
            frame(source_schema, [(0.1, 0, -2.7)]), target_schema
        )
        assert rows(conformed_df) == [(-2, np.float32(0.1))]
        with pytest.raises(ArithmeticException):
            columns.conform_to_schema(
                frame(source_schema, [(0.1, 0, 3e9)]), target_schema
            ).collect()


class TestMissingValues:
    @pytest.mark.parametrize(
        ("values", "mode", "runner_up"),
        [
            (["a", "a", "a", "b", "b", None], "a", "b"),
            (["b", "b", "a", "a", None, None, None], "a", "a"),
            (["a", "a", None, "b"], "a", None),
            (["", "", "z"], "", "z"),
            ([None, None], None, None),
        ],
    )
    def test_imputation_strategies(self, frame, values, mode, runner_up):
        df = frame("c string", zip(values))
        assert missing.compute_fill_values(df, ["c"], "mode").get("c") == mode
        assert missing.compute_fill_values(df, ["c"], "runner_up").get("c") == runner_up

    def test_only_imputed_values_are_truncated_to_first_item(self, frame):
        df = frame("c string, d string", [("x,y", None), (None, None)])
        imputed_df = missing.impute_frequent(
            df, ["c", "d"], first_item_of=["c"], count_as="n"
        )
        assert rows(imputed_df) == [("x", None, 1), ("x,y", None, 0)]

    def test_infinity_is_not_missing(self, frame):
        df = frame("x double", zip([1.0, math.nan, None, math.inf]))
        assert rows(missing.drop_incomplete(df)) == [(1.0,), (math.inf,)]

    def test_profile_handles_missing_and_single_values(self, frame):
        df = frame(
            "x float, y float, t string", [(0.0, math.nan, ""), (-0.0, 2.0, None)]
        )
        assert rows(profile_columns(df, df.columns)) == [
            ("t", 2, 1, 1, 0, None, None, None, None),
            ("x", 2, 0, 0, 1, 0.0, 0.0, 0.0, 0.0),
            ("y", 2, 0, 1, 1, 2.0, 2.0, 2.0, None),
        ]


def test_extra_coordinate_is_ignored_or_yields_null_longitude(frame):
    df = frame("site string", [("1.015, 2,3",)])
    assert rows(parse_coordinates(df, "site", ("lat", "lon"))) == [(1.015, 2.0)]
    strict_df = parse_coordinates(
        df, "site", ("lat", "lon"), digits=2, ignore_extra=False
    )
    assert rows(strict_df) == [(1.01, None)]


@pytest.mark.usefixtures("like_a_cluster")
class TestNumbering:
    def test_row_index_is_contiguous_across_partitions(self, spark):
        keys_df = spark.range(0, 5000, 1, 7).select(xxhash64("id").alias("key"))
        indexed_df = numbering.add_row_index(keys_df, [desc("key")])
        assert indexed_df.select(spark_partition_id()).distinct().count() > 1
        assert [index for _, index in rows(indexed_df)] == list(reversed(range(5000)))

    def test_row_index_restarts_at_zero_per_group(self, spark):
        df = spark.range(900).withColumn(
            "series", expr("if(id < 700, 'long', 'short')")
        )
        indexed_df = numbering.add_row_index(df, ["id"], restart_at="series")
        assert [index for *_, index in rows(indexed_df)] == [*range(700), *range(200)]

    def test_surrogate_ids_are_unique_for_duplicate_rows(self, spark):
        duplicates_df = spark.range(0, 1000, 1, 5).select(lit("same"))
        assert numbering.add_surrogate_id(duplicates_df).distinct().count() == 1000

    def test_encodes_categories_in_frequency_or_code_point_order(self, frame):
        df = frame("c string", zip([*"zzzbbaac", None]))
        by_frequency = dict(rows(encoding.encode_by_frequency(df, "c", "code")))
        assert by_frequency == {"z": 0, "a": 1, "b": 2, "c": 3, None: None}
        alphabetical = dict(rows(encoding.encode_alphabetical(df, "c", "code")))
        assert alphabetical == {"a": 0, "b": 1, "c": 2, "z": 3, None: None}


@pytest.mark.usefixtures("like_a_cluster")
class TestLookup:
    @pytest.fixture
    def table(self, spark):
        return spark.range(3000).selectExpr("string(id) AS key", "id * 2 AS value")

    @pytest.fixture
    def skewed(self, spark):
        """Return skewed rows: 25% each of a matched hot key, an unmatched hot key, nulls and unique keys."""
        key_expr = "CASE id % 4 WHEN 0 THEN '7' WHEN 1 THEN 'unknown' WHEN 2 THEN string(id) END AS key"
        return spark.range(0, 8000, 1, 8).selectExpr(key_expr, "id")

    @pytest.mark.parametrize("budget", [1, 2000, 10**8])
    def test_matches_left_join_for_any_broadcast_budget(
        self, spark, table, skewed, budget
    ):
        with session_settings(spark, {BROADCAST_BUDGET_KEY: str(budget)}):
            lookup = LookupTable(table, "key")
        assert lookup.fits_budget == (budget == 10**8)
        assert rows(lookup.join(skewed)) == rows(skewed.join(table, "key", "left"))

    @pytest.mark.parametrize("counted", [False, True])
    def test_hot_keys_do_not_cause_partition_skew(self, table, skewed, counted):
        counts_df = encoding.count_categories(skewed, "key") if counted else None
        joined_df = LookupTable(table, "key").join(skewed, counts_df)
        partition_sizes = Counter(
            pid for pid, _ in rows(joined_df.select(spark_partition_id(), "value"))
        )
        assert (
            partition_sizes.total() == 8000 and max(partition_sizes.values()) < 8000 / 8
        )


class TestRanking:
    def test_tie_breaking_is_independent_of_row_order(self, frame):
        records = [(1, 5, "a"), (1, 5, "b"), (1, None, "z"), (2, None, None)]
        for ordered in (records, records[::-1]):
            latest_df = ranking.latest_per_key(
                frame("k int, v int, t string", ordered), ["k"], ["v"]
            )
            assert rows(latest_df) == [(1, 5, "b"), (2, None, None)]

    def test_rejects_limit_above_window_group_limit_threshold(self, spark):
        with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
            ranking.top_per_group(spark.range(1), ["id"], ["id"], 10**6)


class TestSketches:
    def test_distinct_counts_are_within_tolerance_and_include_empty_strings(
        self, spark
    ):
        df = spark.range(0, 90_000, 1, 6).selectExpr(
            "int(id / 30000) AS batch",
            "id % 70000 AS many",
            "if(id < 30000, NULL, '') AS blank",
        )
        estimates = rows(sketches.distinct_growth(df, "batch", ["many", "blank"]))
        assert [row[2:] for row in estimates[0::2]] == [(0, 0), (1, 1), (1, 1)]
        exact = [(30_000, 30_000), (30_000, 60_000), (30_000, 70_000)]
        np.testing.assert_allclose(
            [row[2:] for row in estimates[1::2]], exact, rtol=0.03
        )

    def test_finds_heavy_hitters_among_nulls_and_rare_values(self, spark):
        value_expr = "CASE WHEN id % 10 > 0 THEN NULL WHEN id % 900 = 0 THEN -1 ELSE id END AS value"
        df = spark.range(0, 90_000, 1, 6).selectExpr(
            value_expr, "string(NULL) AS absent"
        )
        assert rows(sketches.heavy_hitters(df, df.columns)) == [("value", "-1", 100)]

    def test_percentiles_are_within_rank_error_bound(self, spark):
        x_expr = "if(id < 100000, id + 1, double('NaN')) AS x"
        df = spark.range(0, 120_000, 1, 6).selectExpr(x_expr, "double('inf') AS y")
        *x_rows, y_low, y_high = rows(
            sketches.approx_percentiles(df, ["x", "y"], [1, 99])
        )
        assert all(
            abs(estimate - percent * 1000) <= 51 for _, percent, estimate in x_rows
        )
        assert (y_low, y_high) == (("y", 1, None), ("y", 99, None))
