"""Maintain the product table and its derived counts from a stream of updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, stack, struct

from larder.operators.changes import get_latest_writes
from larder.operators.encoding import count_categories
from larder.plans.loading import upsert_updates, seed_table
from larder.runtime import cached
from larder.schemas import (
    BIGINT,
    PACKAGING,
    TEXT,
    TIMESTAMP,
    VERSIONED_TABLE,
    VERSION_COLUMNS,
    build_schema,
)
from larder.sources.keyed_table import TableLayout
from larder.sources.workspace import Workspace
from larder.streaming.job import StreamJob
from larder.streaming.state import RunningTotals

_PRODUCT_PACKAGING_TABLE = TableLayout(
    build_schema(
        ("id", BIGINT),
        (PACKAGING, TEXT),
        ("written_at", TIMESTAMP),
        ("update_id", BIGINT),
    ),
    version=VERSION_COLUMNS,
)
_COUNTS_SCHEMA = build_schema((PACKAGING, TEXT), ("n_rows", BIGINT))


class ProductUpserts(StreamJob):
    """Upserts into a keyed product table, handling late, duplicate and out-of-order updates.

    Versions are stored with the rows, so the stream itself needs no state and no watermark.
    """

    def __init__(
        self, workspace: Workspace, table: str, initial_df: DataFrame | None = None
    ):
        super().__init__(workspace, table)
        self.table = workspace.ensure_table(table, VERSIONED_TABLE)
        if initial_df is not None:
            seed_table(self.table, initial_df)

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_updates(self.workspace, batch_df, self.table, f"delivery-{batch_id}")

    def read(self) -> DataFrame:
        return self.table.read()


class PackagingCounts(StreamJob):
    """Maintains product counts per packaging as updates change the products' packaging.

    Each micro-batch writes only the counts it changes; there is never a full recount.
    """

    def __init__(self, workspace: Workspace, table: str, initial_df: DataFrame):
        super().__init__(workspace, table)
        self._products = workspace.ensure_table(
            f"{table}_products", _PRODUCT_PACKAGING_TABLE
        )
        self._counts = RunningTotals(workspace, table, _COUNTS_SCHEMA)
        seed_table(self._products, initial_df)
        self._counts.start_from(count_categories(initial_df, PACKAGING))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_PRODUCT_PACKAGING_TABLE.schema.names)

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the counts first, tagged with the batch ID. A replay then either finds that ID, or
        # finds the products already updated and has no deltas to add.
        latest_df = get_latest_writes(batch_df, "id", VERSION_COLUMNS)
        with cached(latest_df), cached(self._moves(latest_df)) as changes_df:
            self._counts.add(_compute_count_deltas(changes_df), batch_id)
            self._products.upsert_distinct(changes_df)

    def read(self) -> DataFrame:
        """Return each packaging in use with its ``n_products`` count and ``is_mode`` flag."""
        counts_df = self._counts.read().filter(col("n_rows") > 0)
        mode_row = counts_df.orderBy(desc("n_rows"), PACKAGING).first()
        is_mode = col(PACKAGING) == (mode_row[PACKAGING] if mode_row else None)
        return counts_df.select(PACKAGING, "n_rows", is_mode).toDF(
            PACKAGING, "n_products", "is_mode"
        )

    def _moves(self, latest_df: DataFrame) -> DataFrame:
        """Return updates newer than any stored version, with the previous packaging as ``had``."""
        products_df = self._products.read_for_join(latest_df)
        version = struct(*VERSION_COLUMNS)
        existing_df = products_df.select(
            "id", col(PACKAGING).alias("had"), version.alias("held")
        )
        is_newer = col("held").isNull() | (version > col("held"))
        return latest_df.join(existing_df, "id", "left").filter(is_newer)


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the net change in product count per packaging, omitting zero deltas."""
    deltas = stack(lit(2), PACKAGING, lit(1), "had", lit(-1)).alias(PACKAGING, "step")
    return (
        changes_df.select(deltas)
        .filter(col(PACKAGING).isNotNull())
        .groupBy(PACKAGING)
        .agg(F.sum("step").alias("n_rows"))
        .filter(col("n_rows") != 0)
    )
