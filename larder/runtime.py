"""Spark session setup, shared scratch storage and lifecycle management for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import larder

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Let AQE coalesce cached shuffle output, which otherwise keeps all its partitions, however small.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Shuffle files are no longer needed once a result is materialized. Without this setting they
# stay on executor disks until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "larder", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The launcher sets the master."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def enable_pickle_by_value() -> None:
    """Pickle task functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(larder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so that executor loss cannot change the result.

    Unlike ``checkpoint``, Parquet is compressed and supports column pruning in later steps.
    """
    return _stored(df, make_scratch_path(df.sparkSession, "rows"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``cut_lineage`` whose temporary tables are deleted on exit.

    DataFrames used after the block must not depend on these tables.
    """
    scratch_dir = make_scratch_path(spark, "work")
    try:
        yield lambda df: _stored(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _stored(df: DataFrame, folder: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to memory and disk until the block exits, unless it is already cached."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    with session_settings(df.sparkSession, _ADAPTIVE_CACHE_CONF):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def disk_caches() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames as ``DISK_ONLY`` until the block exits.

    Use for data that is costly to parse and too large for memory. Lost partitions are recomputed.
    """
    with ExitStack() as stack:

        def persist_to_disk(df: DataFrame) -> DataFrame:
            if df.storageLevel == StorageLevel.NONE:
                df.persist(StorageLevel.DISK_ONLY)
                stack.callback(df.unpersist)
            return df

        yield persist_to_disk


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values without using Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
