"""Column expressions for parsing, casting, rounding and validating numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, when

from larder.functions.sql_text import quoted

# Spark's casts also accept "inf", "NaN", "1d" and hexadecimal, so validate text before casting.
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_decimal(text: Column, padded: bool = False) -> Column:
    """Check whether ``text`` is a decimal number, allowing surrounding spaces if ``padded``."""
    padding = " *+" if padded else ""
    return text.rlike(rf"\A{padding}{DECIMAL}{padding}\z")


def to_double(text: Column, padded: bool = False) -> Column:
    """Parse ``text`` as a double, returning null if it is not a decimal number."""
    return when(is_decimal(text, padded), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null on invalid input or overflow."""
    return when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast("bigint"))


def to_int(number: Column) -> Column:
    """Cast to int, truncating toward zero. Return null for NaN or on 32-bit overflow."""
    return number.try_cast("int")


def round_half_even(number: Column, digits: int = 2) -> Column:
    """Round half to even in binary floating point, matching NumPy: 1.015 rounds to 1.01.

    ``round`` and ``bround`` use the decimal representation and would return 1.02.
    """
    factor = float(10**digits)
    return rint(number * factor) / factor


def is_finite(*columns: str) -> Column:
    """Check that none of ``columns`` is null, NaN or infinite. Spark orders NaN above infinity."""
    predicate = "{0} IS NOT NULL AND abs(double({0})) < double('inf')"
    return expr(" AND ".join(predicate.format(quoted(name)) for name in columns))


def is_missing(*columns: str) -> Column:
    """Check whether any of the given numeric columns is null or NaN."""
    return expr(
        " OR ".join(f"{name} IS NULL OR isnan({name})" for name in map(quoted, columns))
    )
