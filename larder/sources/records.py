"""Split delimited text into records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline file in a single task, because a task starting mid-file cannot tell whether
it is inside quotes. Here, a first pass computes each split's effect on the quote state, which
determines the starting state of every split. A second pass assembles lines into records within
each split, so only the fragments of records that cross a split boundary are shuffled.
"""

import re
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.runtime import enable_pickle_by_value

enable_pickle_by_value()

# Columns that identify a record's position and define the record order.
RECORD_ORDER = ["file_path", "split_start", "record_no"]

_FRAGMENT_SCHEMA = (
    "file_path string, split_start long, record_no long, text string, "
    "continues boolean, is_open boolean"
)


def with_file_split(df: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``split_start``, the byte offset of each row's file split."""
    return df.withColumns(
        {
            "file_path": col("_metadata.file_path"),
            "split_start": col("_metadata.file_block_start"),
        }
    )


def scan_records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Return the ``RECORD_ORDER`` columns and ``text`` of each non-empty record under ``path``.

    Records end with LF or CRLF. A quote starts a quoted field only at the beginning of the field;
    elsewhere it is a literal character.
    """
    lines = _scan_lines_with_quote_states(spark, path, sep)
    # Safe to broadcast: ten bytes per split, far less than Spark's own per-split metadata.
    states = broadcast(_compute_split_quote_states(lines))
    complete_df = _pieces(lines.join(states, "split", "left")).filter(
        "NOT continues AND NOT is_open"
    )
    boundary_df = _pieces(
        lines.join(states.filter("starts_inside OR ends_inside"), "split")
    )

    file_window = Window.partitionBy("file_path").orderBy("split_start", "record_no")
    record_start = when(~col("continues"), struct("split_start", "record_no"))
    fragments = sort_array(collect_list(struct("split_start", "text")))
    reassembled_df = (
        boundary_df.filter("continues OR is_open")
        .withColumn("opening", last(record_start, ignorenulls=True).over(file_window))
        .groupBy("file_path", "opening")
        .agg(array_join(fragments["text"], "\n").alias("text"))
        .select("file_path", "opening.*", "text")
    )
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return (
        complete_df.select(*RECORD_ORDER, "text")
        .union(reassembled_df)
        .withColumn("text", stripped_text)
    )


def _scan_lines_with_quote_states(
    spark: SparkSession, path: str, sep: str
) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible starting states."""
    separator = re.escape(sep)
    quoted = '"(?:[^"]++|"")*+'
    unquoted = f"[^{separator}]*+"
    open_quote_pattern = rf'\A(?:(?:{quoted}"|(?!")){unquoted}{separator})*+{quoted}\z'
    text = col("value")
    has_quote = text.contains('"')
    return with_file_split(spark.read.text(path, lineSep="\n")).select(
        xxhash64("file_path", "split_start", "_metadata.file_block_length").alias(
            "split"
        ),
        "file_path",
        "split_start",
        text.alias("text"),
        (has_quote & text.rlike(open_quote_pattern)).alias("from_outside"),
        (~has_quote | concat(lit('"'), text).rlike(open_quote_pattern)).alias(
            "from_inside"
        ),
    )


def _compute_split_quote_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and whether it ends inside quotes.

    A line preserves the quote state, toggles it, or resets it to a fixed value. The net effect of
    a split, or of a sequence of splits, therefore depends only on the last reset and the toggles
    that follow it.
    """
    is_reset = col("from_outside") == col("from_inside")
    per_split = (
        lines.drop("text")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("split", "file_path", "split_start")
        .agg(
            F.max(when(is_reset, col("place"))).alias("set_at"),
            collect_list(when(col("from_outside"), col("place"))).alias("turns"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    reset_window = Window.partitionBy("file_path", "n_settings").orderBy("split_start")
    n_toggles = size(
        F.filter("turns", lambda position: position >= zeroifnull("set_at"))
    )
    return (
        per_split.withColumn("turns", n_toggles)
        .withColumn("n_settings", count("set_at").over(file_window))
        .withColumn("ends_inside", F.sum("turns").over(reset_window) % 2 == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .select("split", "starts_inside", "ends_inside")
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Assemble each split's lines into records. The first and last may be fragments."""

    def assemble_partition(batches):
        for _, split_batches in groupby(
            _slice_batches_by_split(batches), lambda batch: batch["split"][0].as_py()
        ):
            yield from _assemble_records(split_batches)

    return lines.mapInArrow(assemble_partition, _FRAGMENT_SCHEMA)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        yield from (
            batch[a:b] for a, b in pairwise([0, *starts, batch.num_rows]) if a < b
        )


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches)
    in_quotes = starts_inside = first["starts_inside"][0].as_py()
    if starts_inside is None:
        raise RuntimeError(
            "the files were split anew; set spark.sql.files.minPartitionNum"
        )

    def build_batch(texts: pa.Array, start_no: int, is_open: bool) -> pa.RecordBatch:
        record_nos = np.arange(start_no, start_no + len(texts))
        split_columns = {
            name: pa.repeat(first[name][0], len(texts)) for name in RECORD_ORDER[:2]
        }
        flags = {
            "continues": (record_nos == 0) & starts_inside,
            "is_open": (record_nos >= 0) & is_open,
        }
        return pa.record_batch(
            {**split_columns, "record_no": record_nos, "text": texts, **flags}
        )

    pending_lines, n_records = first["text"][:0], 0
    for batch in chain([first], batches):
        ends_inside = _compute_line_end_states(batch, in_quotes)
        lines = pa.concat_arrays([pending_lines, batch["text"]])
        offsets = np.append(0, np.flatnonzero(~ends_inside) + len(pending_lines) + 1)
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        texts = texts.filter(pc.invert(pc.is_in(texts, pa.array(["", "\r"]))))
        yield build_batch(texts, n_records, is_open=False)
        pending_lines = lines[offsets[-1] :]
        in_quotes = ends_inside[-1]
        n_records += len(texts)
    if len(pending_lines):
        remainder = pa.ListArray.from_arrays([0, len(pending_lines)], pending_lines)
        yield build_batch(pc.binary_join(remainder, "\n"), n_records, is_open=True)


def _compute_line_end_states(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, using the toggle parity since the last reset."""
    from_outside, from_inside = (
        np.asarray(lines[name]) for name in ("from_outside", "from_inside")
    )
    n_toggles = from_outside.cumsum() + starts_inside
    n_before_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, n_toggles - from_outside, 0)
    )
    return (n_toggles - n_before_reset) % 2 == 1
