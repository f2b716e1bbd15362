import csv
import io
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from larder.runtime import session_settings
from larder.schemas import BIGINT, DOUBLE, TEXT, build_schema
from larder.sources.delimited import scan_csv, scan_tsv, write_csv, write_indexed_csv
from larder.sources.lines import scan_lines
from tests.support import rows, shuffled_rows

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "1000"}


@pytest.mark.parametrize("sep", [",", "\t"])
def test_csv_round_trip_preserves_strings(spark, frame, tmp_path, sep):
    alphabet = '",\\\n\r\t #\0é'
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    df = frame(
        "id int, a string, b string", [(i, t, t[::-1]) for i, t in enumerate(texts)]
    )
    assert write_csv(df, str(tmp_path), sep=sep) == len(texts)
    assert rows(scan_csv(spark, str(tmp_path), df.schema, sep)) == rows(df)


def test_csv_round_trip_preserves_floats_and_doubles(spark, frame, tmp_path):
    random_bytes = np.random.default_rng(0).bytes(8000)
    pairs = zip(
        np.frombuffer(random_bytes, np.float32).tolist(),
        np.frombuffer(random_bytes).tolist(),
    )
    edge_cases = [(value, value) for value in (math.nan, math.inf, -math.inf, None)]
    df = frame("f float, d double", [*pairs, *edge_cases])
    write_csv(df, str(tmp_path))
    assert rows(scan_csv(spark, str(tmp_path), df.schema)) == rows(df)


@pytest.mark.parametrize(("single_file", "n_files"), [(False, 4), (True, 1)])
def test_export_overwrites_previous_export(spark, tmp_path, single_file, n_files):
    write_csv(spark.range(100, 200, 1, 6), str(tmp_path))
    df = spark.range(0, 20, 1, 4).selectExpr("id * 2 AS twice", "id")
    write_indexed_csv(df, str(tmp_path), "id", single_file)
    assert [f.read_text().split("\n")[0] for f in tmp_path.glob("*.csv")] == [
        ",twice"
    ] * n_files
    assert rows(scan_csv(spark, str(tmp_path), df.schema, index="id")) == rows(df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (notes := tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert notes.read_text() == "keep me"


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b',name,fat\r\n0,"a,b",1.5\r\n1,,inf\r\n')
    df = scan_csv(spark, str(tmp_path))
    assert df.dtypes == [("_c0", "int"), ("name", "string"), ("fat", "double")]
    assert rows(df) == [(0, "a,b", 1.5), (1, None, math.inf)]


def test_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="'z'"):
        scan_csv(spark, str(tmp_path), build_schema(("z", BIGINT)))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), build_schema((("x", "y"), BIGINT))).collect()


def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path):
    (tmp_path / "1.tsv").write_text('skip\tname\nx\t"two\nlines"\n')
    (tmp_path / "2.tsv").write_text("skip\tname\nx\tsecond\nx\tthird, longest\n")
    dump, _ = scan_tsv(spark, str(tmp_path), build_schema(("name", TEXT)), "row_no")
    assert rows(dump) == [(0, "two\nlines"), (1, "second"), (2, "third, longest")]


def test_handles_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "week 1 (50%) é.csv").write_text("only\n")
    assert scan_lines(spark, str(tmp_path)).first().line_id.file == 0


def test_schema_inference_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("fat,protein\n2,80\n")
    (tmp_path / "b.csv").write_text("protein,fat\n80,2\n")
    with pytest.raises(Exception, match="another header"):
        scan_csv(spark, str(tmp_path)).collect()


def test_schema_inference_widens_compatible_types(spark, tmp_path):
    lines = [
        "a,b,c,d,e,f",
        "1,1,2024-01-01,true,1,",
        "3000000000,.5,2024-01-01T10:00,FALSE,x,",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    types = [dtype for _, dtype in scan_csv(spark, str(tmp_path)).dtypes]
    assert types == ["bigint", "double", "timestamp", "boolean", "string", "string"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_multiline_fields_is_read_in_parallel(spark, tmp_path, line_end):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a"\t\n\ré', k=rng.randint(1, 9))) for _ in range(600)]
    # This field spans several input splits, and each of its lines looks like a record.
    texts[301] = "9\tforged\trow\n" * 300
    expected = [(n, *pair) for n, pair in enumerate(itertools.batched(texts, 2))]
    buffer = io.StringIO()
    records = [("a", "b"), *(row[1:] for row in expected)]
    csv.writer(buffer, delimiter="\t", lineterminator=line_end).writerows(records)
    (dump_path := tmp_path / "dump.tsv").write_text(buffer.getvalue(), newline="")

    schema = build_schema((("a", "b"), TEXT))
    with session_settings(spark, SMALL_SPLITS):
        products, rejects = scan_tsv(spark, str(dump_path), schema, "row_no")
        partition_ids = scan_csv(spark, str(dump_path), schema, "\t").select(
            spark_partition_id()
        )
        assert len(set(rows(partition_ids))) > 5
        assert shuffled_rows(partition_ids) < 50
    assert rows(products) == expected
    assert rejects.isEmpty()


def test_keeps_quotes_in_unquoted_fields_and_rejects_malformed_records(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(
        'name\tfat\n12" pizza\t1\ntrace\t<0.5\n\nshort\n"a\nb"\t2\n'
    )
    schema = build_schema(("name", TEXT), ("fat", DOUBLE))
    products, rejects = scan_tsv(spark, str(tmp_path), schema, "row_no")
    assert rows(products) == [(0, '12" pizza', 1), (3, "a\nb", 2)]
    errors = rejects.select("row_no", "reason", "text")
    assert rows(errors) == [(1, "value", "trace\t<0.5"), (2, "shape", "short")]
