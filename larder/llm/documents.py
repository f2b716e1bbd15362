"""Schema conventions and row key helpers for document DataFrames.

A document DataFrame has an integer ``doc_id`` and a string ``text``. Both are nullable, duplicate
rows are allowed, and additional columns may have any name. Null text is treated as empty. Words are
delimited by ASCII whitespace, matching ``bytes.split``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Join key for matching results back to their source rows. The columns are never null, and they are
# equal only for rows with the same id and the same text.
ROW_KEY = ["doc_rank", "text_key"]
ROW_KEY_SCHEMA = "doc_rank long, text_key long"

_NULL_ID_RANK = 2**63 - 1


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns. ``doc_rank`` is the id, with null ids ranked last."""
    return [
        coalesce(doc_id(), lit(_NULL_ID_RANK)).alias("doc_rank"),
        xxhash64(doc_id(), text()).alias("text_key"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*row_key(), struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame, col_name: str) -> DataFrame:
    """Left-join ``col_name`` onto ``docs``. ``results`` must have at most one row per row key."""
    joined_df = with_row_key(docs).join(results, ROW_KEY, "left")
    return joined_df.select(
        col("row").withField(col_name, col(col_name)).alias("row")
    ).select("row.*")


def set_aside(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the rest into a pass-through ``row`` struct."""
    row_struct = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row_struct.alias("row"))


def restore(docs: DataFrame) -> DataFrame:
    """Undo ``set_aside``, restoring the original columns with the current ``text``."""
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
