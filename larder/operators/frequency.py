"""Frequency tables and most frequent values of string columns.

Multiple columns are counted in one pass. Results are in long format: ``column_name``,
``value_text`` and ``n_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    desc,
    explode,
    transform,
    trim,
    when,
)

from larder.functions.text import first_token, lowercase, split_list
from larder.operators.numbering import add_row_index
from larder.operators.ranking import top_per_group
from larder.runtime import create_local_dataframe


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_null: bool = True
) -> DataFrame:
    """Count each distinct value in each column, including null if ``keep_null`` is set."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    long_df = string_df.unpivot([], list(columns), "column_name", "value_text")
    if not keep_null:
        long_df = long_df.filter(col("value_text").isNotNull())
    return long_df.groupBy("column_name", "value_text").agg(count("*").alias("n_rows"))


def sort_by_frequency(counts: DataFrame, ascending: bool = True) -> DataFrame:
    """Add ``sort_no``, each value's position by count within its column.

    Ties are ordered nulls first, then by code point.
    """
    count_order = asc("n_rows") if ascending else desc("n_rows")
    indexed_df = add_row_index(
        counts, [count_order, "value_text"], "sort_no", "column_name"
    )
    return indexed_df.select("column_name", "sort_no", "value_text", "n_rows")


def nth_frequent(
    df: DataFrame, columns: Sequence[str], n: int = 2, keep_null: bool = True
) -> DataFrame:
    """Return each column's ``n``-th most frequent value, if it has one.

    Ties are ordered nulls first, then by code point.
    """
    top_values = _largest_groups(
        value_counts(df, columns, keep_null), ["column_name"], n
    )
    return top_values.filter(col("rank_no") == n).drop("rank_no")


def most_frequent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's most frequent non-null value. All-null columns are omitted.

    Spark's ``mode`` aggregate would collect every distinct value of a column in one task.
    """
    return nth_frequent(df, columns, 1, keep_null=False)


def imputation_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, mode and second most frequent value (counting null)."""
    counts = value_counts(df, columns).withColumn("is_null", col("value_text").isNull())
    # Only the null group and the two largest non-null groups affect the result.
    top_values = _largest_groups(counts, ["column_name", "is_null"], 2)
    top_values = top_values.withColumn(
        "is_mode", ~col("is_null") & (col("rank_no") == 1)
    )
    ranked_df = _largest_groups(top_values, ["column_name"], 3)

    def get_value_where(condition):
        return F.max(when(condition, col("value_text")))

    def get_count_where(condition):
        return F.max(when(condition, col("n_rows")).otherwise(0))

    column_names_df = create_local_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    return (
        ranked_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            get_count_where(col("is_null")).alias("null_rows"),
            get_value_where(col("is_mode")).alias("mode_value"),
            get_count_where(col("is_mode")).alias("mode_rows"),
            get_value_where(col("rank_no") == 2).alias("runner_up_value"),
            get_count_where(col("rank_no") == 2).alias("runner_up_rows"),
        )
    )


def token_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows that contain, and that start with, each comma-separated token in ``column``.

    Tokens are lowercased, trimmed of spaces and deduplicated within each row.
    """
    text = lowercase(col(column))
    tokens = array_distinct(transform(split_list(text), lambda token: trim(token)))
    # Most lists are duplicates, so aggregate first and split each distinct list once.
    list_counts = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))
    )
    exploded_df = list_counts.select(
        "n", trim(first_token(text)).alias("first"), explode(tokens).alias("token")
    )
    n_first = when(col("token") == col("first"), col("n")).otherwise(0)
    return (
        exploded_df.filter(col("token") != "")
        .groupBy("token")
        .agg(F.sum("n").alias("n_rows"), F.sum(n_first).alias("n_first"))
    )


def _largest_groups(counts: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    return top_per_group(counts, group_cols, [desc("n_rows"), "value_text"], n)
