"""Detect, impute and drop missing values."""

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from larder.functions.sql_text import quoted
from larder.functions.text import first_token
from larder.operators.frequency import most_frequent, nth_frequent
from larder.runtime import create_local_dataframe

ImputationStrategy = Literal["mode", "runner_up"]

_IMPUTATION_STRATEGIES = {"mode": most_frequent, "runner_up": nth_frequent}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null in every column. Whitespace is preserved."""
    cleaned_cols = {}
    for name, dtype in df.dtypes:
        value = col(quoted(name))
        if dtype == "string":
            cleaned_cols[name] = when(value != "", value)
        elif dtype in ("float", "double"):
            cleaned_cols[name] = when(~isnan(value), value)
    return df.withColumns(cleaned_cols)


def compute_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    strategy: ImputationStrategy = "mode",
    first_item_of: Collection[str] = (),
) -> dict[str, str]:
    """Compute the fill value for each string column, omitting columns that have none.

    ``"mode"`` uses the most frequent non-null value. ``"runner_up"`` uses the second most frequent
    value counting null, which equals the mode only when null is the most frequent.
    Fill values for the columns in ``first_item_of`` are truncated before the first comma.
    """
    if strategy not in _IMPUTATION_STRATEGIES:
        raise ValueError(
            f"unknown fill rule {strategy!r}; choose from {list(_IMPUTATION_STRATEGIES)}"
        )
    value = col("value_text")
    is_list = col("column_name").isin(list(first_item_of))
    selected_df = _IMPUTATION_STRATEGIES[strategy](df, columns).filter(
        value.isNotNull()
    )
    fill_values = selected_df.select(
        "column_name", when(is_list, first_token(value)).otherwise(value)
    )
    return dict(fill_values.collect())


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in each given column with its fill value. NaN is left unchanged."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def impute_frequent(
    df: DataFrame,
    columns: Sequence[str],
    strategy: ImputationStrategy = "mode",
    first_item_of: Collection[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Impute nulls in string columns from their value counts; see ``compute_fill_values``.

    ``count_as`` names a new column for the number of values imputed in each row.
    """
    fill_values = compute_fill_values(df, columns, strategy, first_item_of)
    if count_as:
        null_flags = (col(name).isNull().cast("int") for name in fill_values)
        df = df.withColumn(count_as, sum(null_flags, lit(0)))
    return fill_nulls(df, fill_values)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in ``subset`` (default: all columns). Infinities are kept.

    Unlike ``na.drop``, this builds a separate predicate per column, allowing predicate pushdown.
    """
    dtypes = dict(df.dtypes)
    conditions = []
    for name in dtypes if subset is None else subset:
        conditions.append(f"{quoted(name)} IS NOT NULL")
        if dtypes[name] in ("float", "double"):
            conditions.append(f"NOT isnan({quoted(name)})")
    return df.filter(" AND ".join(conditions) or "true")


def missing_patterns(
    df: DataFrame, columns: Sequence[str], fillable_cols: Collection[str]
) -> DataFrame:
    """Count rows by which of ``columns`` are null, NaN or empty.

    A pattern is marked ``fillable`` if all of its missing columns are in ``fillable_cols``.
    """
    null_flags_df = blanks_to_null(df.select(*columns)).select(
        *(col(name).isNull().alias(name) for name in columns)
    )
    # This collects at most 2^len(columns) patterns, regardless of the row count.
    counts = null_flags_df.groupBy(*columns).count().collect()
    n_rows = sum(row[-1] for row in counts)

    patterns = []
    for *flags, count in counts:
        missing_cols = [name for name, flag in zip(columns, flags, strict=True) if flag]
        is_fillable = bool(missing_cols) and set(missing_cols) <= set(fillable_cols)
        patterns.append(
            (",".join(missing_cols) or "none", count, count / n_rows, is_fillable)
        )
    schema = "missing_columns string, n_rows bigint, row_share double, fillable boolean"
    return create_local_dataframe(df.sparkSession, patterns, schema)
