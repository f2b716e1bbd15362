import csv
import io
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.functions import numbers, sql_text, text


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column function on inputs of a given data type."""

    def run(function, data_type, inputs):
        rows = (
            frame(f"value {data_type}", zip(inputs))
            .select(function(F.col("value")))
            .collect()
        )
        return [row[0] for row in rows]

    return run


def test_to_double_parses_only_decimal_strings(evaluate):
    valid = {"+.5": 0.5, "5.": 5.0, "-5e-02": -0.05, "007": 7.0}
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        " 1",
        "1\n",
        "1,5",
        "inf",
        "NaN",
        "1d",
        "0x1p3",
        "٣",
        None,
    ]
    assert evaluate(numbers.to_double, "string", valid) == list(valid.values())
    assert set(evaluate(numbers.to_double, "string", invalid)) == {None}


def test_to_double_allows_only_spaces_as_padding(evaluate):
    parsed = evaluate(
        lambda col: numbers.to_double(col, padded=True), "string", [" 1 ", "\t1", "1 2"]
    )
    assert parsed == [1.0, None, None]


def test_to_bigint_parses_only_64_bit_integers(evaluate):
    inputs = [str(2**63 - 1), str(2**63), str(-(2**63)), "+07", "1.0", " 1"]
    expected = [2**63 - 1, None, -(2**63), 7, None, None]
    assert evaluate(numbers.to_bigint, "string", inputs) == expected


def test_to_int_truncates_toward_zero_and_returns_null_on_overflow(evaluate):
    inputs = [2.7, -2.7, 2**31 - 0.5, 2.0**31, -(2**31) - 0.5, math.nan, math.inf]
    expected = [2, -2, 2**31 - 1, None, -(2**31), None, None]
    assert evaluate(numbers.to_int, "double", inputs) == expected


def test_round_half_even_matches_numpy(evaluate):
    inputs = [0.125, 1.015, 8.345, 47.625, *(np.arange(-3000, 3000, 5) / 1000)]
    assert evaluate(numbers.round_half_even, "double", inputs) == list(
        np.round(inputs, 2)
    )


def test_is_finite_never_returns_null(evaluate):
    inputs = [1.0, None, math.nan, math.inf, -math.inf]
    flags = evaluate(lambda _: numbers.is_finite("value"), "float", inputs)
    assert flags == [True, False, False, False, False]


@pytest.mark.parametrize("index", [0, 1, 2])
def test_split_item_matches_python_split(evaluate, index):
    inputs = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("📦|", repeat=size)
    ]
    expected = [(value.split("|")[index:] or [None])[0] for value in inputs]
    assert (
        evaluate(lambda col: text.split_item(col, index, "|"), "string", inputs)
        == expected
    )


def test_csv_fields_parses_valid_lines_and_rejects_malformed_lines(evaluate):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a",', repeat=n)
    ]

    def parse_strict(line):
        fields = next(csv.reader(io.StringIO(line)))
        quoting_variants = [
            {'"' + field.replace('"', '""') + '"'}
            | ({field} if set(field) <= {"a"} else set())
            for field in fields
        ]
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    assert evaluate(text.csv_fields, "string", lines) == [
        parse_strict(line) for line in lines
    ]


def test_csv_fields_does_not_truncate_large_field(evaluate):
    assert evaluate(text.csv_fields, "string", ['"' + 'x""' * 100_000 + '"']) == [
        ['x"' * 100_000]
    ]


def test_sql_literals_and_identifiers_round_trip(spark):
    doubles = [0.1, -1e-300, 5e-324, math.inf]
    raw_text = "it's a `back\\slash`"
    literals = [
        *map(sql_text.double_literal, doubles),
        sql_text.string_literal(raw_text),
    ]
    row = spark.sql(
        f"SELECT {', '.join(literals)} AS {sql_text.quoted(raw_text)}"
    ).first()
    assert list(row) == [*doubles, raw_text]
    assert row[raw_text] == raw_text
