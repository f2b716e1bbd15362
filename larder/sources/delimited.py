"""Read and write CSV and TSV files with headers, preserving values on a round trip."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    format_string,
    from_csv,
    inline,
    length,
    lit,
    lower,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from larder.functions.evaluation import prevent_inlining
from larder.functions.numbers import is_decimal, to_bigint, to_int
from larder.functions.sql_text import quoted
from larder.operators.columns import require_columns, select_columns
from larder.operators.numbering import add_row_index
from larder.runtime import cut_lineage
from larder.sources.records import RECORD_ORDER, scan_records
from larder.sources.storage import Location, create_overwrite_writer

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "emptyValue": "",
    # The default formats truncate to milliseconds.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Python's NaN and infinity literals. Java's, which Spark writes, are always accepted.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

_SPECIAL_FLOATS = ["nan", "NaN", "inf", "-inf", "Infinity", "-Infinity"]

# Candidate types for schema inference. Each family is ordered from narrowest to widest.
_TYPE_FAMILIES = [["int", "bigint", "double"], ["date", "timestamp"], ["boolean"]]


def read_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Return the column names of a file or directory. Unnamed columns become ``_c<position>``."""
    return spark.read.options(**_CSV_READ_OPTIONS).csv(path, sep=sep).columns


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    index: str | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a directory of them. Large files are split across tasks.

    If ``schema`` is given, its columns are selected by name. Missing columns, mismatched headers
    and values of the wrong type raise errors. Otherwise, all columns are read and their types
    are inferred, which takes an extra pass. ``index`` names an unnamed first column.
    """
    header_names, column_names = _resolve_column_names(spark, path, sep, index)
    if schema is None:
        string_schema = StructType(
            [StructField(name, StringType()) for name in column_names]
        )
        schema = _infer_types(scan_csv(spark, path, string_schema, sep, index))
    types = _get_column_types(column_names, schema)
    if StringType() in types:
        validated_df = validate_records(spark, path, schema, sep, index)
        error_message = format_string("bad %s in %s: %s", "reason", "file_path", "text")
        record = when(col("reason").isNull(), col("record")).otherwise(
            raise_error(error_message)
        )
        return validated_df.select(inline(array(record)))

    # With no string columns there are no multiline fields, so Spark's reader can split the files.
    file_schema = StructType(
        [StructField(*column) for column in zip(header_names, types, strict=True)]
    )
    reader = spark.read.options(**_CSV_READ_OPTIONS, sep=sep)
    df = reader.csv(path, schema=file_schema, enforceSchema=False, mode="FAILFAST")
    return select_columns(df.toDF(*column_names), schema.names)


def validate_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    index: str | None = None,
) -> DataFrame:
    """Return each data record's position, raw ``text``, parsed ``record`` and rejection ``reason``.

    The reason is ``shape`` for a wrong field count, ``value`` for a field of the wrong type, and
    null for a valid record. Columns are selected and headers validated as in ``scan_csv``.
    """
    header_names, column_names = _resolve_column_names(spark, path, sep, index)
    options = {**_CSV_READ_OPTIONS, "sep": sep, "columnNameOfCorruptRecord": "fault"}

    def parse(types: list[DataType]) -> Column:
        fields = (f"_{i} {dtype.simpleString()}" for i, dtype in enumerate(types))
        return from_csv("text", ", ".join([*fields, "fault string"]), options)

    string_fields = parse([StringType()] * len(column_names))
    expected_header = struct(
        *(lit(name or None).cast("string") for name in [*header_names, None])
    )
    header_error = raise_error(
        concat("file_path", lit(f" has another header than {header_names}"))
    )
    is_first = (col("split_start") == 0) & (col("record_no") == 0)
    is_data = (
        when(~is_first, True)
        .when(string_fields == expected_header, False)
        .otherwise(header_error)
    )

    records_df = scan_records(spark, path, sep).where(is_data)
    values = (
        col(f"fields._{column_names.index(name)}").alias(name) for name in schema.names
    )
    reason = when(string_fields["fault"].isNull(), "value").otherwise("shape")
    return records_df.withColumn(
        "fields", prevent_inlining(parse(_get_column_types(column_names, schema)))
    ).select(
        *records_df.columns,
        struct(*values).alias("record"),
        when(col("fields.fault").isNotNull(), reason).alias("reason"),
    )


def scan_tsv(
    spark: SparkSession, path: str, schema: StructType, position_col: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``schema`` columns of a wide TSV dump and return the valid and rejected records.

    ``position_col`` holds the row order. If it is missing, rows are numbered from 0 in file order.
    The dump is parsed once, and both results read a materialized copy of the selected columns.
    """
    has_position = position_col in read_header(spark, path, "\t")
    file_schema = (
        StructType([*StructType().add(position_col, "long"), *schema])
        if has_position
        else schema
    )
    is_rejected = col("reason").isNotNull()
    validated_df = validate_records(spark, path, file_schema, "\t")
    pruned_df = validated_df.withColumn("text", when(is_rejected, col("text")))
    materialized_df = (
        cut_lineage(pruned_df)
        if has_position
        else add_row_index(pruned_df, RECORD_ORDER, position_col)
    )
    valid_df = materialized_df.where(~is_rejected).select(
        *([] if has_position else [position_col]), "record.*"
    )
    return valid_df, materialized_df.where(is_rejected).drop("record")


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, sep: str = ","
) -> int:
    """Overwrite the CSV export at ``path`` with ``df`` and return the number of rows written.

    Every file has a header. Empty strings and nulls are written identically. ``single_file`` sends
    all rows through one task; use it only for small results when a consumer needs one file.
    """
    observation = Observation()
    observed_df = (df.repartition(1) if single_file else df).observe(
        observation, count("*").alias("n")
    )
    writer = create_overwrite_writer(observed_df, Location(df.sparkSession, path))
    writer.save(format="csv", sep=sep, **_CSV_WRITE_OPTIONS)
    return observation.get["n"]


def write_indexed_csv(
    df: DataFrame, path: str, index: str, single_file: bool = False
) -> int:
    """Call ``write_csv`` with ``index`` as an unnamed first column, as tools like pandas expect."""
    value_cols = [quoted(name) for name in df.columns if name != index]
    return write_csv(df.select(col(index).alias(""), *value_cols), path, single_file)


def _resolve_column_names(
    spark: SparkSession, path: str, sep: str, index: str | None
) -> tuple[list[str], list[str]]:
    """Return the raw header names and the corresponding DataFrame column names."""
    header = read_header(spark, path, sep)
    header_names = ["" if name == f"_c{i}" else name for i, name in enumerate(header)]
    return header_names, [index if index and name == "_c0" else name for name in header]


def _get_column_types(column_names: list[str], schema: StructType) -> list[DataType]:
    require_columns(column_names, schema.names)
    return [
        schema[name].dataType if name in schema.names else StringType()
        for name in column_names
    ]


def _infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column."""

    def infer_value_type(value: Column) -> Column:
        is_datetime = (
            value.rlike(r"\A\d{4}-\d\d-\d\d") & value.try_cast("timestamp").isNotNull()
        )
        integer_type = when(to_int(value).isNotNull(), "int").otherwise("bigint")
        return (
            when(to_bigint(value).isNotNull(), integer_type)
            .when(
                is_decimal(value, padded=True) | value.isin(_SPECIAL_FLOATS), "double"
            )
            .when(is_datetime, when(length(value) == 10, "date").otherwise("timestamp"))
            .when(lower(value).isin("true", "false"), "boolean")
            .when(value.isNotNull(), "string")
        )

    def find_common_type(types: list[str]) -> str:
        families = (
            family for family in _TYPE_FAMILIES if types and set(types) <= set(family)
        )
        return next((max(types, key=family.index) for family in families), "string")

    names = list(map(quoted, df.columns))
    types_by_column = df.agg(
        *(collect_set(infer_value_type(col(name))) for name in names)
    ).first()
    return StructType.fromDDL(
        ", ".join(map("{} {}".format, names, map(find_common_type, types_by_column)))
    )
