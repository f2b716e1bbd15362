"""Row validation and feature centring or standardisation for clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.numbers import is_finite
from larder.functions.sql_text import double_literal, quoted
from larder.operators.columns import require_columns, select_columns


def filter_valid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    require_columns(df.columns, features)
    return df.filter(is_finite(*features))


def filter_invalid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops."""
    return df.filter(~is_finite(*features))


def assemble_features(
    df: DataFrame, features: Sequence[str], name: str = "features"
) -> DataFrame:
    """Add the features, in the given order, as an MLlib vector. A null or NaN fails the job."""
    return VectorAssembler(inputCols=list(features), outputCol=name).transform(df)


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - mean) / spread``."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], with_std: bool = False
    ) -> "Scaler":
        """Compute the scaling statistics in one pass. Features must be finite in every row.

        The spread is the sample standard deviation if ``with_std``, and otherwise 1. A constant
        feature is mapped to exactly 0.
        """
        require_columns(df.columns, features)
        spread_sql = "stddev({0})" if with_std else "1D"
        stats_sql = (
            "struct(count_if({0} IS NULL), min({0}), max({0}), avg({0}), "
            + spread_sql
            + ")"
        )
        row = df.selectExpr(
            *(stats_sql.format(f"double({quoted(f)})") for f in features)
        ).first()

        means, spreads = [], []
        for name, (n_null, min_value, max_value, mean, std) in zip(
            features, row, strict=True
        ):
            if n_null or not np.isfinite([min_value or 0.0, max_value or 0.0]).all():
                raise ValueError(f"feature {name} has null, NaN or infinite values")
            is_constant = min_value == max_value
            means.append((min_value or 0.0) if is_constant else mean)
            spreads.append(1.0 if is_constant else std)
        return cls(tuple(features), tuple(means), tuple(spreads))

    def expressions(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            f"((double({quoted(name)}) - {double_literal(mean)}) / {double_literal(spread)})"
            for name, mean, spread in zip(
                self.features, self.means, self.spreads, strict=True
            )
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        scaled_cols = map(expr, self.expressions())
        return df.withColumns(dict(zip(self.features, scaled_cols, strict=True)))

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Convert scaled points, one per row, back to the features' original units."""
        return points * self.spreads + self.means


def center_features(
    df: DataFrame, features: Sequence[str], with_std: bool = False
) -> DataFrame:
    """Subtract each feature's mean, and divide by its standard deviation if ``with_std``.

    The feature columns come last, in the order given. Rows with a NaN or infinite feature are
    dropped. A null feature raises an error, because it means that the input has not been cleaned.
    """
    require_columns(df.columns, features)
    has_null = expr(" OR ".join(f"{quoted(name)} IS NULL" for name in features))
    filtered_df = df.filter(is_finite(*features) | has_null)
    other_cols = [name for name in df.columns if name not in features]
    scaled_df = Scaler.fit(filtered_df, features, with_std).transform(filtered_df)
    return select_columns(scaled_df, [*other_cols, *features])
