"""Ingest data into keyed tables and export them to CSV."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, lit, struct, when
from pyspark.sql.types import StructType

from larder.operators.csv_lines import validate_lines
from larder.operators.numbering import add_surrogate_id
from larder.operators.ranking import latest_per_key
from larder.runtime import cached, cut_lineage, working_tables
from larder.schemas import DOUBLE, FLOAT, HEADER_ALIASES, INT, RAW_TABLE
from larder.sources.delimited import validate_records, read_header, write_csv
from larder.sources.external import ExternalTable
from larder.sources.keyed_table import KeyedTable, TableLayout
from larder.sources.lines import (
    FILE_LINES_SCHEMA,
    scan_lines,
    pin_file_splits,
    with_line_numbers,
)
from larder.sources.records import RECORD_ORDER
from larder.sources.workspace import Workspace

log = logging.getLogger(__name__)


def ingest(
    workspace: Workspace,
    source: str | DataFrame,
    table: str,
    layout: TableLayout = RAW_TABLE,
    by_record: bool = False,
    prune: bool = False,
) -> DataFrame:
    """Upsert CSV files with headers into a keyed table, creating it if needed; return its rows.

    ``source`` is a file, a directory, or a DataFrame of lines. Duplicate keys resolve to the last
    line. Lines and files that do not match ``layout`` are quarantined. With ``prune``, keys
    missing from the source are deleted from the table in the same write.

    By default each line is one record. ``by_record`` also allows quoted line breaks and infinite
    values, and is always used for Spark-written CSV directories with string columns, such as
    extracts.
    """
    target = workspace.ensure_table(table, layout)
    load = f"{target.name}/load-{target.next_write_no()}"
    with checked_source(workspace, source, layout, load, by_record) as validated_df:
        if prune:
            order_by = [*layout.version, "line_id"]
            target.replace(
                latest_per_key(get_valid_records(validated_df), [layout.key], order_by)
            )
        else:
            target.upsert(get_valid_records(validated_df), order_by=["line_id"])
    return target.read()


def append_files(
    workspace: Workspace,
    source: str | DataFrame,
    target: ExternalTable,
    load: str,
    key: str = "id",
) -> DataFrame:
    """Append the lines that pass ``ingest`` validation to an external table and return its rows.

    Lines are validated against the target's schema. Rejected lines are quarantined under ``load``.
    """
    layout = TableLayout(target.read().schema, key)
    with checked_source(workspace, source, layout, load) as validated_df:
        target.append(get_valid_records(validated_df))
    return target.read()


@contextmanager
def checked_source(
    workspace: Workspace,
    source: str | DataFrame,
    layout: TableLayout,
    load: str,
    by_record: bool = False,
) -> Iterator[DataFrame]:
    """Validate ``source``, quarantine rejects under ``load``, and yield the cached results."""
    spark = workspace.spark
    is_path = isinstance(source, str)
    if is_path:
        workspace.require_finished(source)
    with pin_file_splits(spark), working_tables(spark) as materialize:
        if is_path and (
            by_record or is_multiline_spark_export(workspace, source, layout)
        ):
            validated_df, needs_line_numbers = (
                _validate_records(workspace, source, layout),
                False,
            )
        else:
            lines_df = scan_lines(spark, workspace.path(source)) if is_path else source
            validated_df = check_lines(lines_df, layout, materialize)
            needs_line_numbers = lines_df.columns == FILE_LINES_SCHEMA.names
        with cached(validated_df):
            rejected_df = validated_df.filter(col("reason").isNotNull())
            if needs_line_numbers:
                # Line numbering needs an extra scan, so skip it when nothing was rejected.
                lines_to_count_df = (
                    lines_df if rejected_df.count() else lines_df.limit(0)
                )
                rejected_df = with_line_numbers(rejected_df, lines_to_count_df)
            quarantine_lines(workspace, rejected_df, load)
            yield validated_df


def is_multiline_spark_export(
    workspace: Workspace, source: str, layout: TableLayout
) -> bool:
    """Check whether ``source`` is a Spark-written CSV directory that may have multiline records."""
    has_string_columns = any(
        field.dataType.typeName() == "string" for field in layout.schema
    )
    return has_string_columns and bool(workspace.location(source).names("part-*.csv"))


def check_lines(
    lines_df: DataFrame,
    layout: TableLayout,
    materialize: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Validate CSV data lines, returning each with its typed ``record`` or rejection ``reason``."""
    validated_df = validate_lines(
        lines_df, layout.schema, layout.key, HEADER_ALIASES, materialize
    )
    # The raw text of valid lines is no longer needed and would double the cache size.
    return validated_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def get_valid_records(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the records that passed validation, with ``line_id`` and ``extra_cols``."""
    return validated_df.filter(col("reason").isNull()).select(
        "record.*", "line_id", *extra_cols
    )


def quarantine_lines(
    workspace: Workspace, validated_df: DataFrame, name: str
) -> DataFrame:
    """Quarantine rejected lines with their file, position and reason, and return those rows."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return workspace.set_aside(
        rejected_df.select("line_id", "file_id", "reason", "line_text"), name
    )


def seed_table(target: KeyedTable, df: DataFrame) -> None:
    """Seed a new versioned table from ``df``, which must have unique keys.

    Version columns are set to null so that any later update takes precedence.
    """
    if target.next_write_no() == 0:
        target.replace(df.withColumns(dict.fromkeys(target.layout.version, lit(None))))


def upsert_updates(
    workspace: Workspace,
    updates_df: DataFrame,
    target: KeyedTable,
    load: str | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Upsert full-row updates into a keyed table, quarantining null-key rows under ``load``.

    Versioned tables store each row's version, so updates are idempotent and may arrive out of
    order. ``order_by`` breaks version ties between updates in this call.
    """
    is_null_key = col(target.layout.key).isNull()
    load = load or f"load-{target.next_write_no()}"
    workspace.set_aside(updates_df.filter(is_null_key), f"{target.name}/{load}")
    target.upsert(updates_df.filter(~is_null_key), order_by)


def overwrite_with_surrogate_key(
    workspace: Workspace, df: DataFrame, table: str
) -> DataFrame:
    """Overwrite a table with ``df``, adding a surrogate ``id`` as it has no usable natural key."""
    keyed_df = add_surrogate_id(df, "id")
    target = workspace.ensure_table(table, TableLayout(keyed_df.schema))
    target.replace(keyed_df)
    return target.read()


def export_table(
    workspace: Workspace, table: str, output: str, single_file: bool = False
) -> DataFrame:
    """Overwrite the CSV directory ``output`` with a table's rows and read them back."""
    df = workspace.scan_table(table)
    n_rows = write_csv(df, workspace.path(output), single_file)
    log.info("exported %d rows of %s to %s", n_rows, table, output)
    return workspace.scan_stage(output, df.schema)


def _validate_records(
    workspace: Workspace, source: str, layout: TableLayout
) -> DataFrame:
    """Validate multiline CSV files that share a header, returning results like ``check_lines``."""
    path = workspace.path(source)
    header = read_header(workspace.spark, path)
    source_names = {
        name: alias for alias, name in HEADER_ALIASES.items() if alias in header
    }
    read_schema = StructType()
    for field in layout.schema:
        is_narrow = field.dataType in (FLOAT, INT)
        read_schema.add(
            source_names.get(field.name, field.name),
            DOUBLE if is_narrow else field.dataType,
        )

    values = [col("record")[name] for name in read_schema.names]
    cast_values = [
        value.try_cast(field.dataType) for value, field in zip(values, layout.schema)
    ]
    overflows = (
        raw.isNotNull() & cast.isNull() for raw, cast in zip(values, cast_values)
    )
    record = struct(
        *(value.alias(name) for value, name in zip(cast_values, layout.schema.names))
    )
    reason = (
        when(col("reason") == "shape", "shape")
        .when(record[layout.key].isNull(), "key")
        .when(
            col("reason").isNotNull() | array_contains(array(*overflows), True),
            "number",
        )
    )
    return validate_records(
        workspace.spark, path, read_schema, index=layout.key
    ).select(
        col("file_path").alias("file_id"),
        struct(*RECORD_ORDER).alias("line_id"),
        when(reason.isNotNull(), col("text")).alias("line_text"),
        reason.alias("reason"),
        record.alias("record"),
    )
