"""Helpers for running Python functions on Arrow batches, sliced to bound worker memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from larder.runtime import enable_pickle_by_value

enable_pickle_by_value()

TARGET_SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = TARGET_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes, preserving row order.

    A slice is at most 1.5 times ``size`` unless it contains a single row.
    """
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > 1.5 * size:
            step = -(-batch.num_rows // (batch.nbytes // size + 1))
            slices = (
                batch.slice(start, step) for start in range(0, batch.num_rows, step)
            )
            yield from slice_batches(slices, size)
        elif batch.num_rows:
            yield batch


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each string to UTF-8 bytes, treating nulls as empty."""
    return [data or b"" for data in texts.cast(pa.large_binary()).to_pylist()]


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable],
    schema: str,
    size: int = TARGET_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each slice to produce the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        for batch in slice_batches(batches, size):
            if columns := list(func(*batch.columns)):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Apply ``func`` to each partition's rows, in order, to produce the output rows.

    Lists of numbers or booleans are passed as NumPy arrays, and all other types as Python values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        chunks = (
            zip(*map(_column_values, batch.columns)) for batch in slice_batches(batches)
        )
        for rows in batched(
            func(row for chunk in chunks for row in chunk), rows_per_batch
        ):
            yield _to_record_batch(list(zip(*rows)), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Iterable],
    input_cols: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to ``input_cols`` as Arrow arrays.

    Output columns are appended and replace existing columns of the same name. Columns in ``drop``
    are not sent back from the Python worker.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    retained_indices = [
        i for i, name in enumerate(names) if name not in (*output_schema.names, *drop)
    ]

    # Rename columns by position, because the original names may contain dots or backticks.
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    retained_fields = [
        StructField(f"_{i}", renamed_df.schema[i].dataType) for i in retained_indices
    ]
    schema = StructType([*retained_fields, *output_schema])

    def process_batches(batches):
        for batch in slice_batches(batches):
            computed = _to_record_batch(
                list(func(*map(batch.column, input_indices))), arrow_schema
            )
            yield pa.record_batch(
                [*map(batch.column, retained_indices), *computed.columns],
                names=schema.names,
            )

    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *(df.columns[i] for i in retained_indices), *output_schema.names
    )


def _column_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _to_record_batch(columns: list, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, dtype)
        for values, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
