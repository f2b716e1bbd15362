"""Helpers for rendering identifiers, literals and expressions as SQL.

Arithmetic with many terms, such as the distances to a set of centres, is passed to Spark as a
single SQL expression. Building it from ``Column`` operators would cost one JVM call per term.
"""

import math
from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def squared_distance(exprs: Sequence[str], point: Sequence[float]) -> str:
    """Build SQL for the squared Euclidean distance from double-typed ``exprs`` to ``point``."""
    diffs = (
        f"({expr} - {double_literal(coord)})"
        for expr, coord in zip(exprs, point, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
