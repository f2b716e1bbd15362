"""Column expressions for splitting and parsing delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# A CSV field either contains no quotes or is fully quoted with inner quotes doubled. Possessive
# quantifiers let a field of any length match in linear time and constant stack space.
_QUOTED = r'(?:[^"]++|"")*+'
_BARE = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED}"|{_BARE})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'\G("?+)((?<="){_QUOTED}|{_BARE})\1,'


def split_list(text: Column, sep: str = ",") -> Column:
    """Split ``text`` on the literal ``sep``, keeping empty tokens."""
    return split(text, re.escape(sep))


def split_item(
    text: Column, index: int, sep: str = ",", keep_rest: bool = False
) -> Column:
    """Return the token at 0-based ``index``, or null if out of range, without building an array.

    With ``keep_rest``, return everything from that token to the end of the text.
    """
    if index:
        prefix = substring_index(text, sep, index)
        text = when(prefix != text, substr(text, length(prefix) + len(sep) + 1))
    return text if keep_rest else first_token(text, sep)


def first_token(text: Column, sep: str = ",") -> Column:
    """Return the text before the first ``sep``, or the whole text if ``sep`` is absent."""
    return substring_index(text, sep, 1)


def lowercase(text: Column) -> Column:
    """Convert to Unicode lower case for category comparison, without trimming or normalising."""
    return lower(text)


def csv_fields(line: Column) -> Column:
    """Parse a single-line CSV record into unquoted fields, or null if its quoting is malformed.

    Spark's CSV reader repairs stray quotes heuristically, but ingestion must reject such lines.
    """
    return transform(split_csv_escaped(line), unescape_field)


def split_csv_escaped(line: Column) -> Column:
    """Split like ``csv_fields``, but leave inner quotes doubled so that codegen can be used."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT), 2)
    return when(~line.contains('"'), split_list(line)).when(line.rlike(_RECORD), fields)


def unescape_field(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))
