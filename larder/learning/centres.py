"""Cluster centres and nearest-centre assignment."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from larder.functions.evaluation import prevent_inlining, build_feature_columns
from larder.functions.sql_text import double_literal, quoted, squared_distance

# Centres are job parameters embedded as literals in the query plan, so their number is capped.
MAX_CENTRES = 10_000

# Distances are computed in batches of this size, each in its own generated method, because the JVM
# does not JIT-compile very large methods.
_CENTRES_PER_METHOD = 8


@dataclass(frozen=True, eq=False)
class Centres:
    """A set of cluster centres: row ``i`` of ``points`` is the centre of cluster ``numbers[i]``.

    Distances are squared Euclidean. Cluster ids are in ascending order, and ties go to the lowest.
    """

    features: tuple[str, ...]
    numbers: tuple[int, ...]
    points: np.ndarray

    @classmethod
    def of(cls, features: Sequence[str], points) -> "Centres":
        """Create centres with cluster ids assigned from 0 in input order."""
        return cls(
            tuple(features), tuple(range(len(points))), np.array(points, dtype=float)
        )

    def only(self, features: Sequence[str]) -> "Centres":
        """Return these centres projected onto a subset of their features."""
        indices = [self.features.index(name) for name in features]
        return Centres(tuple(features), self.numbers, self.points[:, indices])

    def renamed(self, features: Sequence[str]) -> "Centres":
        """Return these centres with new feature column names."""
        return Centres(tuple(features), self.numbers, self.points)

    def coordinate(self, feature: str, cluster_col: str = "prediction") -> Column:
        """Look up the ``feature`` coordinate of the centre whose id is in ``cluster_col``."""
        values = self.points[:, self.features.index(feature)]
        cases = (
            f"WHEN {n} THEN {double_literal(v)}" for n, v in zip(self.numbers, values)
        )
        return expr(f"CASE {quoted(cluster_col)} {' '.join(cases)} END")

    def label(
        self, df: DataFrame, feature_exprs: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the nearest centre's id as ``prediction``, and the ``squared_distance`` to it.

        This is a projection with no join or shuffle, so it also works on streaming DataFrames.
        ``feature_exprs`` optionally supplies SQL expressions to use in place of the feature
        columns. Rows with an invalid feature get a non-finite distance and an undefined prediction.
        """
        feature_cols = build_feature_columns(
            feature_exprs or (f"double({quoted(name)})" for name in self.features)
        )
        distance_cols = {
            f"_distance_{index}": expr(squared_distance(list(feature_cols), point))
            for index, point in enumerate(self.points)
        }
        min_distance_sql = f"least(_distance_0, {', '.join(distance_cols)})"
        cases = " ".join(
            f"WHEN {name} THEN {n}" for name, n in zip(distance_cols, self.numbers)
        )
        prediction_sql = f"CASE squared_distance {cases} ELSE {self.numbers[0]} END"

        df = df.withColumns(feature_cols)
        for batch_idx, batch in enumerate(
            batched(distance_cols.items(), _CENTRES_PER_METHOD)
        ):
            (name, first_col), *remaining_cols = batch
            df = df.withColumn(
                name, prevent_inlining(first_col) if batch_idx else first_col
            )
            df = df.withColumns(dict(remaining_cols))
        df = df.withColumn("squared_distance", expr(min_distance_sql))
        return df.withColumn("prediction", expr(prediction_sql)).drop(
            *feature_cols, *distance_cols
        )

    def to_json(self) -> dict:
        return {
            "features": list(self.features),
            "numbers": list(self.numbers),
            "points": self.points.tolist(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "Centres":
        return cls(
            tuple(data["features"]), tuple(data["numbers"]), np.array(data["points"])
        )


def read_centre_sets(df: DataFrame, features: Sequence[str]) -> dict[int, Centres]:
    """Read one centre set per ``k`` from a table with ``k``, ``cluster_no`` and feature columns."""
    rows = df.select("k", "cluster_no", *features).take(MAX_CENTRES + 1)
    if len(rows) > MAX_CENTRES:
        raise ValueError(
            f"more than {MAX_CENTRES} centres; this is no table of parameters"
        )

    centres_by_k = defaultdict(dict)
    for k, cluster_id, *point in sorted(rows):
        centres_by_k[k].setdefault(cluster_id, point)
    return {
        k: Centres(
            tuple(features), tuple(points), np.array(list(points.values()), dtype=float)
        )
        for k, points in centres_by_k.items()
    }
