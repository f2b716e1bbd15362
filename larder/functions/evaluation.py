"""Helpers that control how Spark evaluates expensive expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def prevent_inlining(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so Catalyst cannot inline it into later filters.

    Otherwise, predicate pushdown copies the parsing expression into any filter on a parsed
    column, and each row is parsed again for every reference to that column.
    """
    return explode(array(column))


def build_feature_columns(feature_exprs: Iterable[str]) -> dict[str, Column]:
    """Build temporary feature columns from double-typed SQL expressions, replacing null with NaN.

    Arithmetic on these columns needs no null checks, which keeps the generated code for wide
    expressions below the JVM's method size limit for JIT compilation.
    """
    columns = (F.expr(f"coalesce({expr}, double('NaN'))") for expr in feature_exprs)
    return {f"_feature_{index}": column for index, column in enumerate(columns)}
