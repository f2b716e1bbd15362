"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from larder.operators.ranking import latest_per_key
from larder.plans.loading import get_valid_records, checked_source
from larder.runtime import cached
from larder.schemas import BIGINT, LINES_SCHEMA, RAW_TABLE, build_schema
from larder.sources.keyed_table import TableLayout
from larder.sources.lines import FILE_LINES_SCHEMA, assign_line_ids
from larder.sources.workspace import Workspace
from larder.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Upserts a stream of CSV lines into a keyed table. Micro-batches must contain whole files.

    The table ``<table>_origins`` tracks the source file and line of each key. The highest
    ``line_id`` wins, so file arrival order does not matter. The target table is shared with
    ``ingest``; between the two, the later load takes precedence.
    """

    line_schema = LINES_SCHEMA

    def __init__(
        self, workspace: Workspace, table: str, layout: TableLayout = RAW_TABLE
    ):
        super().__init__(workspace, table)
        file_id = self.line_schema["file_id"]
        line_id = self.line_schema["line_id"]
        origins_schema = StructType([layout.schema[layout.key], file_id, line_id])
        ledger_schema = StructType(
            [file_id, *build_schema((("n_accepted", "n_rejected"), BIGINT))]
        )
        self.table = workspace.ensure_table(table, layout)
        self._origins = workspace.ensure_table(
            f"{table}_origins", TableLayout(origins_schema, layout.key)
        )
        self._ledger = workspace.ensure_table(
            f"{table}_ledger", TableLayout(ledger_schema, "file_id")
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"{self.table.name}/delivery-{batch_id}"
        with checked_source(
            self.workspace, batch_df, self.table.layout, load_name
        ) as checked_df:
            with cached(
                self._prevailing(get_valid_records(checked_df, "file_id"))
            ) as latest_df:
                self.table.upsert_distinct(latest_df)
                self._origins.upsert_distinct(latest_df)
            # Include files without data lines in the ledger.
            status_df = checked_df.select(
                "file_id", col("reason").isNull().alias("accepted")
            )
            files_df = status_df.unionByName(
                batch_df.select("file_id"), allowMissingColumns=True
            )
            self._ledger.upsert_distinct(
                files_df.groupBy("file_id").agg(
                    count_if("accepted").alias("n_accepted"),
                    count_if(~col("accepted")).alias("n_rejected"),
                )
            )

    def read(self) -> DataFrame:
        """Return per-file counts of accepted lines, rejected lines and rows still current."""
        counts_df = (
            self._origins.read().groupBy("file_id").agg(count("*").alias("n_current"))
        )
        return (
            self._ledger.read()
            .join(counts_df, "file_id", "left")
            .na.fill({"n_current": 0})
        )

    def _prevailing(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, if the key is new or its stored ``line_id`` is lower."""
        key = self.table.layout.key
        existing_df = self._origins.read_for_join(df).select(
            key, col("line_id").alias("held")
        )
        latest_df = latest_per_key(df, [key], ["line_id"])
        return latest_df.join(existing_df, key, "left").filter(
            "held IS NULL OR line_id > held"
        )


class FileIngest(LineIngest):
    """``LineIngest`` for CSV files from ``read_text_stream``. Later file names take precedence."""

    line_schema = FILE_LINES_SCHEMA

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        super().load(assign_line_ids(batch_df), batch_id)
