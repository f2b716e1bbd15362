"""Join strategies for large tables and skewed keys, with bounded broadcast sizes."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    struct,
    to_json,
)

from larder.functions.sql_text import quoted
from larder.runtime import cut_lineage

# Session config key and default for the maximum broadcast size, in bytes.
BROADCAST_BUDGET_KEY = "spark.larder.broadcastBytes"
DEFAULT_BROADCAST_BUDGET = 64 * 1024 * 1024

# Per-row memory overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64


def broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BUDGET_KEY, str(DEFAULT_BROADCAST_BUDGET)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether ``table`` fits the budget. It is scanned once, so it should be materialized."""
    _, size_bytes = _estimate_table_size(table)
    return size_bytes <= broadcast_budget(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``table`` fits the budget, or a sort-merge join otherwise."""
    return broadcast(table) if fits_broadcast(table) else table.hint("merge")


def bloom_join_sql(
    spark: SparkSession, left_sql: str, how: str, right_sql: str, key: str
) -> str:
    """Build SQL that filters ``left_sql`` with a Bloom filter over the keys of ``right_sql``.

    ``SEMI`` keeps possible matches and ``ANTI`` keeps definite non-matches. The filter has one row
    per non-zero 64-bit word. Its word count is capped by the budget, so it is always broadcast and
    the left side is never shuffled. With the default budget, five million keys give a false
    positive rate of about 2%.
    """
    word_index = f"pmod(xxhash64({quoted(key)}), {_bloom_word_count(spark)})"
    mask = " | ".join(
        f"shiftleft(1L, hash({quoted(key)}) >> {shift})" for shift in (0, 6, 12)
    )
    bloom_sql = f"SELECT {word_index} AS _word, bit_or({mask}) AS _bits FROM ({right_sql}) GROUP BY _word"
    return (
        f"SELECT /*+ BROADCAST(bloom) */ * FROM ({left_sql}) LEFT {how} JOIN ({bloom_sql}) bloom"
        f" ON _word = {word_index} AND (~_bits & ({mask})) = 0"
    )


def join_sparse_matches(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"] = "inner",
) -> DataFrame:
    """Join a materialized ``table`` that few rows of ``df`` match, without shuffling the rest.

    A table within the budget is broadcast. For a larger one, a Bloom filter on the last join key
    is broadcast instead, and only the rows that pass it are shuffled. That key must have the same
    type on both sides. A table with more rows than the filter has bits would saturate it, so that
    case falls back to a sort-merge join, which scans ``df`` only once.
    """
    n_entries, size_bytes = _estimate_table_size(table)
    if size_bytes <= broadcast_budget(df.sparkSession):
        return df.join(broadcast(table), list(join_keys), how)
    if n_entries > 64 * _bloom_word_count(df.sparkSession):
        return df.join(table.hint("merge"), list(join_keys), how)

    def apply_bloom_filter(join_type: str) -> DataFrame:
        sql = bloom_join_sql(
            df.sparkSession, "TABLE {rows}", join_type, "TABLE {table}", join_keys[-1]
        )
        return df.sparkSession.sql(sql, rows=df, table=table)

    joined_df = apply_bloom_filter("SEMI").join(
        table.hint("merge"), list(join_keys), how
    )
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(apply_bloom_filter("ANTI"), True)
    )


class LookupTable:
    """A reusable lookup table with one row per ``key``, whose size is estimated once.

    A table within the budget is broadcast. For a larger one, only the entries for hot keys are
    broadcast. The remaining rows are shuffled, and none of their keys is frequent enough to
    overload a task. The table is scanned more than once, so it should be materialized.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.budget = broadcast_budget(table.sparkSession)
        self.n_entries, size_bytes = _estimate_table_size(table)
        self.fits_budget = size_bytes <= self.budget

    def join(self, df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Left join ``df`` to the lookup table. The added columns are null for unmatched keys.

        Pass precomputed ``counts`` (``n_rows`` per key in ``df``) to avoid an extra scan.
        """
        if self.fits_budget:
            return df.join(broadcast(self.table), self.key, "left")

        non_null_df = df.filter(col(self.key).isNotNull())
        if counts is None:
            counts = cut_lineage(
                non_null_df.groupBy(self.key).agg(count("*").alias("n_rows"))
            )
        hot_entries = self._hot_entries(
            counts.select(self.key, col("n_rows").alias("_n"))
        )
        broadcast_joined_df = (
            df.join(
                broadcast(hot_entries.withColumn("_hot", lit(True))), self.key, "left"
            )
            .filter(col("_hot") | col(self.key).isNull())
            .drop("_hot")
        )
        cold_df = non_null_df.join(
            broadcast(hot_entries.select(self.key)), self.key, "left_anti"
        )
        return broadcast_joined_df.unionByName(
            cold_df.join(self.table.hint("merge"), self.key, "left")
        )

    def _hot_entries(self, counts: DataFrame) -> DataFrame:
        """Return entries whose fraction of the rows is at least their fraction of the budget.

        Keys missing from the table qualify too. The row fractions sum to at most one, so the
        combined entries fit the budget.
        """
        total_rows = counts.agg(F.sum("_n")).first()[0] or 1
        entries = counts.join(self.table.hint("merge"), self.key, "left")
        is_hot = col("_n") / total_rows >= _estimate_row_bytes(self.table) / self.budget
        return cut_lineage(entries.filter(is_hot).drop("_n"))


def _bloom_word_count(spark: SparkSession) -> int:
    return max(broadcast_budget(spark) // _ROW_OVERHEAD_BYTES, 1)


def _estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the table's row count and estimated broadcast size in bytes."""
    n_rows, size_bytes = table.agg(
        count("*"), F.sum(_estimate_row_bytes(table))
    ).first()
    return n_rows, size_bytes or 0


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Conservatively estimate a row's in-memory size, for columns of any type."""
    return (
        octet_length(to_json(struct(*df.columns))).cast("bigint") + _ROW_OVERHEAD_BYTES
    )
