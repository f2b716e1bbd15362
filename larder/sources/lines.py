"""Read text files into a DataFrame of lines, in the format expected by ``operators.csv_lines``.

A line id consists of the file, split offset and position within the task, which orders the lines
without copying or counting them. Line numbers are computed only for the few lines that need one.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
)
from pyspark.sql.types import StructType

from larder.runtime import create_local_dataframe, session_settings
from larder.sources.records import with_file_split

# Output schema of ``assign_line_ids``.
FILE_LINES_SCHEMA = (
    StructType()
    .add("file_id", "string")
    .add(
        "line_id",
        StructType().add("file", "string").add("split", "long").add("place", "long"),
    )
    .add("line_text", "string")
    .add("is_near_top", "boolean")
)

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits identical across scans in this block, even if the executor count changes."""
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return session_settings(spark, {_MIN_PARTITIONS_KEY: min_partitions})


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of them. Line ids are stable within ``pin_file_splits``.

    Line ids identify a file by its rank in path order, to avoid sorting or shuffling path strings.
    """
    text_df = spark.read.text(path)
    paths = sorted(file.replace(":///", ":/", 1) for file in text_df.inputFiles())
    # Safe to broadcast: no larger than the file listing Spark already holds for the scan.
    file_ranks_df = broadcast(
        create_local_dataframe(
            spark, enumerate(paths), "file_no long, file_path string"
        )
    )
    file_rank = coalesce(
        "file_no", raise_error(concat(lit("unlisted file "), "file_path"))
    )
    return assign_line_ids(
        with_file_split(text_df).join(file_ranks_df, "file_path", "left"), file_rank
    )


def assign_line_ids(text_df: DataFrame, file_key: Column | None = None) -> DataFrame:
    """Assign line ids to text rows with split metadata, ordering files by ``file_key`` or path."""
    line_id = struct(
        (col("file_path") if file_key is None else file_key).alias("file"),
        col("split_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    return text_df.select(
        col("file_path").alias("file_id"),
        line_id.alias("line_id"),
        col("value").alias("line_text"),
        (col("split_start") == 0).alias("is_near_top"),
    )


def with_line_numbers(subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Replace ``line_id`` in a subset of ``lines_df`` with the path and one-based ``line_no``."""
    split = col("line_id.split")
    position = col("line_id.place")
    split_stats_df = lines_df.groupBy("file_id", split.alias("split")).agg(
        F.max(position).alias("last_place"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("split"))
    offsets_df = split_stats_df.select(
        "file_id", "split", (last_line_no - col("last_place")).alias("shift")
    )
    line_no = (position + col("shift")).alias("line_no")
    joined_df = subset_df.withColumn("split", split).join(
        offsets_df, ["file_id", "split"]
    )
    line_id = struct(col("file_id").alias("file_path"), line_no)
    return joined_df.withColumn("line_id", line_id).select(*subset_df.columns)
