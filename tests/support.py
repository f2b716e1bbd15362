"""Helpers for comparing Spark's results with independently computed ones."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from larder.queries.dataset import TABLE_SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows in sorted order, replacing NaN with ``"NaN"`` so that it compares equal."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    columns = (
        ["NaN" if v != v else v for v in column.to_pylist()] for column in table.columns
    )
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(row):
        return [(row[i] is not None, row[i] == "NaN", row[i]) for i in sort_indices]

    return sorted(zip(*columns), key=sort_key)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing rounding error in doubles only."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names
    assert _get_type_names(table) == _get_type_names(expected)
    assert table.num_rows == expected.num_rows
    inexact = [pa.types.is_float64(dtype) for dtype in table.schema.types]
    for got, wanted in zip(rows(table), rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted, inexact)
        ), f"{got} != {wanted}"


def shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle bytes written."""
    return _sum_plan_metric(df, "shuffleBytesWritten")


def _sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    df.collect()

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def _get_type_names(table: pa.Table) -> list[str]:
    return [field.dataType.simpleString() for field in from_arrow_schema(table.schema)]


def _values_match(got, wanted, inexact: bool) -> bool:
    if inexact and isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
