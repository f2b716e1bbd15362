"""Parse ``"lat,lon"`` strings into numeric latitude and longitude columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.functions.evaluation import prevent_inlining
from larder.functions.numbers import round_half_even, to_double
from larder.functions.text import first_token, split_item


def parse_coordinates(
    df: DataFrame,
    column: str,
    into: tuple[str, str],
    digits: int | None = None,
    ignore_extra: bool = True,
) -> DataFrame:
    """Replace ``column`` with a latitude and a longitude column, rounded to ``digits`` if given.

    Each token is parsed independently and becomes null unless it is a decimal number, optionally
    padded with spaces. Ranges are not validated. Extra tokens are ignored if ``ignore_extra`` is
    set; otherwise they make the longitude null.
    """
    text = col(column)
    tokens = first_token(text), split_item(text, 1, keep_rest=not ignore_extra)
    for name, token in zip(into, tokens, strict=True):
        value = to_double(token, padded=True)
        rounded = value if digits is None else round_half_even(value, digits)
        df = df.withColumn(name, prevent_inlining(rounded))
    return df.drop(column)
