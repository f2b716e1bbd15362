"""Dense integer encoding of categorical columns.

The cardinality of free-text categories grows with the table, so the dictionary is a DataFrame,
indexed in parallel and joined via ``LookupTable``. ``StringIndexer`` would hold it in one process.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by

from larder.operators.lookup import LookupTable
from larder.operators.numbering import add_row_index


def count_categories(df: DataFrame, column: str) -> DataFrame:
    """Return the row count (``n_rows``) of each distinct non-null value in ``column``."""
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(count("*").alias("n_rows"))


def add_frequency_codes(categories: DataFrame, column: str, code_col: str) -> DataFrame:
    """Assign zero-based codes by descending ``n_rows``, breaking ties by code point."""
    return _add_codes(categories, [desc("n_rows"), column], code_col)


def add_alphabetical_codes(
    categories: DataFrame, column: str, code_col: str
) -> DataFrame:
    """Assign zero-based codes to distinct categories in code point order."""
    return _add_codes(categories, [column], code_col)


def encode_by_frequency(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Encode ``column`` as ``code_col``, with 0 for the most frequent value. Nulls stay null."""
    dictionary = add_frequency_codes(count_categories(df, column), column, code_col)
    return LookupTable(dictionary.select(column, code_col), column).join(
        df, counts=dictionary
    )


def encode_alphabetical(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Encode ``column`` as ``code_col``, with 0 for the lowest value. Nulls stay null."""
    dictionary = add_alphabetical_codes(count_categories(df, column), column, code_col)
    return LookupTable(dictionary.select(column, code_col), column).join(
        df, counts=dictionary
    )


def assign_new_codes(
    dictionary: DataFrame, df: DataFrame, column: str, code_col: str, batch_col: str
) -> DataFrame:
    """Return new entries that extend ``dictionary`` with the unseen values in ``df``.

    Codes are ordered by the first batch containing the value (``first_batch``), then by descending
    count in that batch (``first_rows``), then by code point. Processing batches incrementally or
    all at once therefore gives the same codes.
    """
    batch_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column, col(batch_col).alias("first_batch"))
        .agg(count("*").alias("first_rows"))
    )
    first_seen_df = batch_counts.groupBy(column).agg(
        F.min("first_batch").alias("first_batch"),
        min_by("first_rows", "first_batch").alias("first_rows"),
    )
    unseen_df = first_seen_df.join(dictionary, column, "left_anti")
    order_by = ["first_batch", desc("first_rows"), column]
    return _add_codes(unseen_df, order_by, code_col, start=dictionary.count())


def _add_codes(
    categories: DataFrame, order_by: list, code_col: str, start: int = 0
) -> DataFrame:
    indexed_df = add_row_index(categories, order_by, code_col)
    return indexed_df.withColumn(code_col, (col(code_col) + start).cast("int"))
