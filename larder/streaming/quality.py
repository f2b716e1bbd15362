"""Daily data quality metrics on incoming updates, used to detect model drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when
from pyspark.sql.types import DateType

from larder.functions.numbers import is_finite
from larder.schemas import (
    BIGINT,
    DOUBLE,
    PACKAGING,
    RAW_NUMERIC_COLUMNS,
    SITE,
    build_schema,
)
from larder.sources.workspace import Workspace
from larder.streaming.job import DeduplicatingStreamJob
from larder.streaming.state import RunningTotals

_COUNT_COLUMNS = (
    "n_writes",
    "n_keyless",
    "n_null_packaging",
    "n_null_geo",
    "n_complete",
)
_MEASURE_NAMES = ("fat", "carbohydrates", "proteins", "score")
_SUM_COLUMNS = tuple(f"sum_{name}" for name in _MEASURE_NAMES)
_DAILY_TOTALS_SCHEMA = build_schema(
    ("write_date", DateType()), (_COUNT_COLUMNS, BIGINT), (_SUM_COLUMNS, DOUBLE)
)


class DailyQuality(DeduplicatingStreamJob):
    """Tracks volume, null counts and nutrient means per write date.

    A late update is added to the stored totals for the date it was written.
    """

    def __init__(self, workspace: Workspace, table: str):
        super().__init__(workspace, table)
        self._days = RunningTotals(workspace, table, _DAILY_TOTALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_complete = is_finite(*RAW_NUMERIC_COLUMNS)
        flags = [
            lit(True),
            *(col(name).isNull() for name in ("id", PACKAGING, SITE)),
            is_complete,
        ]
        measures = (
            when(is_complete, col(name)).otherwise(0) for name in RAW_NUMERIC_COLUMNS
        )
        write_date = col("written_at").cast("date")
        return stream.select("update_id", write_date, *flags, *measures).toDF(
            "update_id", *_DAILY_TOTALS_SCHEMA.names
        )

    def load_unseen(self, updates_df: DataFrame, batch_id: int) -> None:
        counts = (count_if(name).alias(name) for name in _COUNT_COLUMNS)
        sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        self._days.add(updates_df.groupBy("write_date").agg(*counts, *sums), batch_id)

    def read(self) -> DataFrame:
        """Return daily counts, and daily means over updates whose four measures are all finite."""
        means = (
            try_divide(f"sum_{n}", "n_complete").alias(f"mean_{n}")
            for n in _MEASURE_NAMES
        )
        return self._days.read().select("write_date", *_COUNT_COLUMNS, *means)
