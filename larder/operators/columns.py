"""Select, rename and cast columns, raising on missing columns that Spark would silently ignore."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from larder.functions.sql_text import quoted


def require_columns(actual: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    available = list(actual)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"missing columns {missing}; found {available}")


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    names = list(columns)
    require_columns(df.columns, names)
    return df.select(*map(quoted, names))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns."""
    names = list(columns)
    require_columns(df.columns, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns from the keys of ``mapping`` to its values."""
    require_columns(df.columns, mapping)
    return df.withColumnsRenamed(dict(mapping))


def normalize_headers(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename only if every old name is present, since together they identify a file dialect."""
    return rename_columns(df, mapping) if set(mapping) <= set(df.columns) else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    Doubles are rounded to the nearest float or truncated to integers. A value that cannot be
    represented in the target type fails the job under Spark's default ANSI mode.
    """
    require_columns(df.columns, schema.names)
    return df.select(
        *(col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in schema)
    )
