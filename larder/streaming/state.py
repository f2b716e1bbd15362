"""Persistent state for streaming jobs, with writes that are idempotent under micro-batch replay."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from larder.operators.columns import conform_to_schema
from larder.runtime import cached, create_local_dataframe
from larder.sources.keyed_table import TableLayout
from larder.sources.storage import Location, create_overwrite_writer
from larder.sources.workspace import Workspace


class MicroBatchLog:
    """An append-only Parquet table with one partition per micro-batch, overwritten on replay."""

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        self._workspace = workspace
        self._name = name
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        partition = f"{self._name}/delivery_no={batch_id}"
        self._workspace.store(conform_to_schema(df, self._schema), partition)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed micro-batches, or those with a batch ID less than ``before``.

        The batch ID is returned in the ``delivery_no`` column.
        """
        spark = self._workspace.spark
        log_dir = self._workspace.location(self._name)
        schema = _with_delivery_no(self._schema)
        batch_ids = [
            int(name.partition("=")[2]) for name in log_dir.names("delivery_no=*")
        ]
        if not batch_ids:
            return create_local_dataframe(spark, [], schema)
        if before is None:
            # Micro-batches are written sequentially, so only the last can be incomplete.
            before = (
                max(batch_ids)
                + (log_dir / f"delivery_no={max(batch_ids)}").is_complete()
            )
        return (
            spark.read.schema(schema)
            .parquet(log_dir.path)
            .filter(col("delivery_no") < before)
        )


class SeenIds:
    """Deduplication state: the values of the integer column ``key`` seen in earlier micro-batches.

    Ranges of ``ids_per_run`` consecutive IDs are assigned round-robin to ``n_buckets`` buckets, so
    sequential IDs fill one bucket at a time and a late duplicate adds just one bucket to the read.
    A micro-batch reads the buckets its IDs map to and appends a segment to each. A bucket with
    ``max_pieces`` segments is compacted into one. Each micro-batch ends by writing a manifest of
    the current segments, so finding them never requires a directory listing.
    """

    ids_per_run = 1 << 22
    n_buckets = 4096
    max_pieces = 8

    def __init__(self, workspace: Workspace, name: str, key: str):
        self._folder = workspace.location(name)
        self._key = key

    @contextmanager
    def unseen(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield a cached DataFrame with one row per new ID; later batches treat these as seen."""
        bucket_expr = expr(
            f"pmod({self._key} div {self.ids_per_run}, {self.n_buckets})"
        )
        batch_buckets = [
            bucket for (bucket,) in batch_df.select(bucket_expr).distinct().collect()
        ]
        manifest = self._pieces_before(batch_id)
        seen_df = self._read(manifest, batch_buckets)
        new_df = batch_df.dropDuplicates([self._key]).join(
            seen_df, self._key, "left_anti"
        )
        with cached(new_df):
            to_compact = [
                bucket
                for bucket in batch_buckets
                if len(manifest.get(bucket, ())) >= self.max_pieces
            ]
            ids_df = new_df.select(self._key).union(self._read(manifest, to_compact))
            bucketed_df = ids_df.withColumn("bucket", bucket_expr).hint(
                "rebalance", "bucket"
            )
            batch_dir = self._delivery(batch_id)
            create_overwrite_writer(bucketed_df, batch_dir, partition_by="bucket").save(
                format="parquet"
            )
            for name in batch_dir.names("bucket=*"):
                bucket = int(name.partition("=")[2])
                manifest[bucket] = [
                    *([] if bucket in to_compact else manifest.get(bucket, [])),
                    batch_id,
                ]
            (batch_dir / "_pieces.json").write_json(manifest)
            yield new_df

    def _pieces_before(self, batch_id: int) -> dict[int, list[int]]:
        """Load the latest earlier manifest, which maps each bucket to its segments' batch IDs."""
        for previous_id in reversed(range(batch_id)):
            if (
                manifest := (self._delivery(previous_id) / "_pieces.json").find_json()
            ) is not None:
                return {
                    int(bucket): batch_ids for bucket, batch_ids in manifest.items()
                }
        return {}

    def _read(
        self, manifest: dict[int, list[int]], buckets: Iterable[int]
    ) -> DataFrame:
        spark = self._folder.spark
        schema = f"{self._key} long"
        paths = [
            f"{self._delivery(n).path}/bucket={b}"
            for b in buckets
            for n in manifest.get(b, ())
        ]
        if not paths:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)

    def _delivery(self, batch_id: int) -> Location:
        return self._folder / f"delivery-{batch_id}"


class RunningTotals:
    """A keyed table of running sums. The first ``schema`` column is the key; the rest are summed.

    Each row records the last micro-batch that updated it, so a replay is not counted twice.
    """

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        self._key, *self._sums = schema.names
        layout = TableLayout(_with_delivery_no(schema), self._key)
        self._table = workspace.ensure_table(name, layout)

    def start_from(self, totals_df: DataFrame) -> None:
        """Seed the table with initial totals, unless it has already been written to."""
        if self._table.next_write_no() == 0:
            self._table.replace(totals_df.withColumn("delivery_no", lit(None)))

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add ``deltas_df`` to the totals. It must have the table's columns and one row per key."""
        existing_totals = struct(*self._sums, "delivery_no").alias("held")
        sums = {name: col(name) + zeroifnull(col("held")[name]) for name in self._sums}
        with cached(deltas_df):
            existing_df = self._table.read_for_join(deltas_df).select(
                self._key, existing_totals
            )
            self._table.upsert_distinct(
                deltas_df.join(existing_df, self._key, "left")
                .filter(~col("held.delivery_no").eqNullSafe(batch_id))
                .withColumns({**sums, "delivery_no": lit(batch_id)})
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("delivery_no")


def _with_delivery_no(schema: StructType) -> StructType:
    return StructType([*schema]).add("delivery_no", "long")
