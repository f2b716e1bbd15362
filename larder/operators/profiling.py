"""Exact column-level data quality metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    stack,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from larder.functions.numbers import is_finite
from larder.runtime import create_local_dataframe


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with ``table_name`` and ``n_rows``, to union with other tables' counts."""
    return df.agg(lit(table_name).alias("table_name"), count("*").alias("n_rows"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, invalid and distinct counts and numeric summary statistics for each column.

    NaN, infinities and empty strings are invalid (``n_unusable``) and are excluded from the
    distinct count and the statistics.
    """
    stack_args = []
    for name in columns:
        value = col(name)
        if isinstance(df.schema[name].dataType, NumericType):
            # Adding zero normalizes -0.0 to 0.0.
            is_valid = is_finite(name)
            number = value.cast("double") + 0.0
            text = lit("")
        else:
            text = value.cast("string")
            number = lit(None).cast("double")
            is_valid = text != ""
        stack_args += [
            lit(name),
            value.isNull(),
            when(is_valid, number),
            when(is_valid, text),
        ]
    # Unpivot to one row per cell. ``text`` is null exactly when the value is null or invalid.
    stacked = stack(lit(len(columns)), *stack_args).alias(
        "column_name", "is_null", "number", "text"
    )

    column_names_df = create_local_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    return (
        df.select(stacked)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count("is_null").alias("n_rows"),
            count_if("is_null").alias("n_null"),
            count_if(~col("is_null") & isnull("text")).alias("n_unusable"),
            count_distinct("text", zeroifnull("number")).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
            stddev_samp("number").alias("std_value"),
        )
    )


def find_out_of_range(
    df: DataFrame, key: str, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return one row per value that is non-finite or outside its column's inclusive range."""
    checks = {
        name: when(col(name).isNotNull() & ~is_finite(name), "not_finite")
        .when(col(name) < low, "too_low")
        .when(col(name) > high, "too_high")
        for name, (low, high) in ranges.items()
    }
    results = [
        struct(
            lit(name).alias("column_name"),
            check.alias("problem"),
            when(is_finite(name), col(name).cast("double")).alias("bad_value"),
        )
        for name, check in checks.items()
    ]
    invalid_df = df.filter(coalesce(*checks.values()).isNotNull())
    return invalid_df.select(key, inline(array(*results))).filter(
        col("problem").isNotNull()
    )
