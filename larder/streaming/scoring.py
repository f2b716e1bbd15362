"""Score incoming updates with a frozen model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.plans.scoring import ScoringModel
from larder.schemas import BIGINT, INT, RAW_SCHEMA, build_schema
from larder.sources.workspace import Workspace
from larder.streaming.job import DeduplicatingStreamJob
from larder.streaming.state import MicroBatchLog

_LABELLED_SCHEMA = build_schema(
    (("update_id", "id"), BIGINT), (("packaging_label", "prediction"), INT)
)


class UpdateScoring(DeduplicatingStreamJob):
    """Scores each update with a non-null key and appends it to the output table exactly once."""

    def __init__(self, workspace: Workspace, output: str, model: ScoringModel):
        super().__init__(workspace, output)
        self._model = model
        self._labelled = MicroBatchLog(workspace, output, _LABELLED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("id").isNotNull()).select(
            "update_id", *RAW_SCHEMA.names
        )

    def load_unseen(self, updates_df: DataFrame, batch_id: int) -> None:
        self._labelled.write(self._model.score(updates_df), batch_id)

    def read(self) -> DataFrame:
        return self._labelled.read().drop("delivery_no")
