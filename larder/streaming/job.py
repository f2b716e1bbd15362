"""Sources, checkpointing and restart behaviour shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder.sources.records import with_file_split
from larder.sources.workspace import Workspace
from larder.streaming.state import SeenIds


def read_parquet_stream(
    workspace: Workspace, input_dir: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from a directory. ``options`` are passed to the file source."""
    reader = workspace.spark.readStream.schema(schema).options(**options)
    return reader.parquet(workspace.path(input_dir))


def read_text_stream(workspace: Workspace, input_dir: str, **options) -> DataFrame:
    """Stream lines from the text files in a directory, adding each line's file split."""
    reader = workspace.spark.readStream.options(**options)
    return with_file_split(reader.text(workspace.path(input_dir)))


class StreamJob(ABC):
    """Base class for streaming jobs that write each micro-batch with ``load``.

    After a restart, Spark replays the uncommitted micro-batch with the same rows and batch ID
    (stored as ``delivery_no``). Every ``load`` must therefore be idempotent under full or partial
    replay.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.workspace = workspace
        self.name = name

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        checkpoint = self.workspace.path(f"checkpoints/{self.name}")
        writer = self.prepare(stream).writeStream.foreachBatch(self.load)
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Unlike ``load``, this is pushed down to the file scan."""
        return stream

    @abstractmethod
    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


class DeduplicatingStreamJob(StreamJob):
    """A job that processes each ``update_id`` once, however late its duplicates arrive.

    A watermark would drop late updates or let late duplicates through, and without one Spark's
    state store would grow unbounded on the executors. Seen IDs are therefore stored in Parquet,
    partitioned into buckets so that a micro-batch reads only the buckets its IDs map to.
    """

    def __init__(self, workspace: Workspace, name: str):
        super().__init__(workspace, name)
        self._seen = SeenIds(workspace, f"seen_writes/{name}", "update_id")

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._seen.unseen(batch_df, batch_id) as updates_df:
            self.load_unseen(updates_df, batch_id)

    @abstractmethod
    def load_unseen(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch that has been deduplicated against all earlier ones."""
