"""Read Parquet tables that have too few partitions for compute-heavy per-row work."""

from pyspark.sql import DataFrame, SparkSession

from larder.runtime import cut_lineage
from larder.sources.storage import Location

# Typical size of a row group, the smallest unit of a file that a task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_balanced(
    spark: SparkSession, path: str, min_task_bytes: int = 1 << 20
) -> DataFrame:
    """Read a Parquet file or directory, repartitioning it if its parallelism is too low.

    The target is one task per core, limited so that each task gets at least ``min_task_bytes``.
    A table with fewer than half that many splits is repartitioned and materialized first. Any
    other table is read as is, so a large table is never shuffled.
    """
    df = spark.read.parquet(path)
    n_files = len(df.inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * n_files >= n_cores:
        return df
    size_bytes = Location(spark, path).size()
    n_splits = max(n_files, size_bytes // _ROW_GROUP_BYTES)
    n_tasks = min(n_cores, size_bytes // min_task_bytes)
    return df if 2 * n_splits >= n_tasks else cut_lineage(df.repartition(n_tasks))
