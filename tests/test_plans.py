"""Tests for each batch job's transformation rules and persisted output."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import concat, expr, isnull, lit
from pyspark.sql.types import StructType

from larder.learning.centres import Centres
from larder.operators.changes import apply_upserts
from larder.plans import catalog, clustering, loading, mart, publishing, scoring
from larder.queries.dataset import read_centres, read_table
from larder.schemas import (
    DUMP_SCHEMA,
    FEATURES,
    MART_SCHEMA,
    RAW_SCHEMA,
    RAW_TABLE,
    SCORE,
    SCORE_SOURCE_HEADER,
    VERSIONED_TABLE,
    VERSION_COLUMNS,
    UPDATES_SCHEMA,
)
from larder.sources.delimited import write_csv
from larder.sources.external import ExternalTable
from larder.sources.workspace import Workspace
from tests.awkward_tables import STORED_HEADER
from tests.support import rows


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_products")


@pytest.fixture
def writes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "product_updates")


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Return a function that patches a Workspace scan method to count rows in an accumulator."""

    def instrument_scan(method_name: str):
        original_scan = getattr(Workspace, method_name)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        def counting_scan(*args, **kwargs):
            df = original_scan(*args, **kwargs)
            return df.mapInArrow(count_rows, df.schema)

        monkeypatch.setattr(Workspace, method_name, counting_scan)
        return rows_read

    return instrument_scan


def test_refresh_persists_updated_mart(workspace, raw, writes):
    updated_df = apply_upserts(raw, writes, "id", VERSION_COLUMNS)
    mart.overwrite_mart(workspace, raw, "mart")
    change_types = {
        row.change_type
        for row in mart.refresh_mart(workspace, updated_df, "mart").collect()
    }
    assert change_types == {"added", "removed", "recoded", "changed"}
    assert rows(workspace.scan_table("mart")) == rows(mart.compute_mart(updated_df))
    assert mart.refresh_mart(workspace, updated_df, "mart").isEmpty()


def test_dropped_products_are_quarantined_unchanged(spark, workspace, raw):
    mart.audit_cleaning_outcomes(workspace, raw, "dropped")
    dropped_df = spark.read.parquet(workspace.path("quarantine/dropped"))
    assert rows(dropped_df.drop("outcome")) == rows(
        raw.join(mart.compute_mart(raw), "id", "left_anti")
    )


def test_all_null_column_cannot_be_imputed(workspace, frame):
    raw_df = frame(RAW_SCHEMA, [(1, None, 1.0, 1.0, 1.0, 1.0, "1,2")])
    assert mart.compute_mart(raw_df).isEmpty()
    assert rows(mart.audit_cleaning_outcomes(workspace, raw_df, "dropped")) == [
        ("no_packaging", 1, 1, 0)
    ]


def test_mart_applies_selected_imputation_strategy(frame):
    locations = ["1,1"] * 3 + ["2,2"] * 2 + [None]
    raw_df = frame(
        RAW_SCHEMA,
        [(key, "Can", 1.0, 1.0, 1.0, 1.0, geo) for key, geo in enumerate(locations)],
    )
    assert rows(mart.compute_mart(raw_df, "mode"))[-1][5:7] == (1.0, 1.0)
    assert rows(mart.compute_mart(raw_df, "runner_up"))[-1][5:7] == (2.0, 2.0)


def test_upserts_are_order_independent_and_quarantine_null_keys(
    spark, workspace, raw, writes
):
    table = workspace.ensure_table("products", VERSIONED_TABLE)
    for predicate in ("batch_no > 2", "batch_no <= 2", "batch_no = 1"):
        loading.seed_table(table, raw)
        loading.upsert_updates(workspace, writes.filter(predicate), table)
    expected_df = apply_upserts(raw, writes, "id", VERSION_COLUMNS)
    assert rows(table.read().select(*RAW_SCHEMA.names)) == rows(expected_df)
    null_key_df = spark.read.parquet(
        workspace.path(f"quarantine/{table.name}/load-[12]")
    )
    assert rows(null_key_df) == rows(writes.filter("id IS NULL"))


def test_surrogate_keys_preserve_duplicate_rows(workspace, frame):
    duplicates_df = frame("code string", [(None,), (None,), ("1",), ("1",)])
    stored_rows = rows(
        loading.overwrite_with_surrogate_key(workspace, duplicates_df, "dump")
    )
    assert len({key for _, key in stored_rows if key >= 0}) == 4


def test_labels_are_independent_of_batch_grouping(workspace, raw, writes):
    initial_rows = rows(scoring.initialize_dictionary(workspace, raw, "together"))
    scoring.initialize_dictionary(workspace, raw, "apart")
    writes = writes.withColumn(
        "packaging", concat("packaging", expr("update_id div 150"))
    )
    single_load_rows = rows(scoring.extend_dictionary(workspace, writes, "together"))
    for predicate in ("batch_no <= 2", "batch_no > 2", "batch_no = 3"):
        incremental_df = scoring.extend_dictionary(
            workspace, writes.filter(predicate), "apart"
        )
    assert rows(incremental_df) == single_load_rows
    assert set(initial_rows) < set(single_load_rows)


def test_saved_model_flags_unseen_categories_and_unscorable_rows(
    spark, workspace, frame, awkward_dir
):
    raw_df = frame(RAW_SCHEMA, [(1, "Can,Lid", 1.0, 1.0, 1.0, 1.0, "1,2")])
    centres = read_centres(spark, awkward_dir)
    scoring.save_scoring_model(workspace, raw_df, centres, "model")
    with pytest.raises(FileExistsError):
        scoring.save_scoring_model(workspace, raw_df, centres, "model")

    cases = [("CAN,LID", 1.0), (None, 1.0), ("can,lid", None)]
    ts = datetime(2024, 1, 1)
    updates_df = frame(
        UPDATES_SCHEMA,
        [(i, i, 1, ts, *c, 1.0, 1.0, 1.0, None) for i, c in enumerate(cases)],
    )
    scored_df = scoring.load_scoring_model(workspace, "model").score(updates_df)
    result_df = scored_df.select(
        "id", "packaging_label", "unseen", isnull("prediction")
    )
    assert rows(result_df) == [
        (0, 0, False, False),
        (1, 1, True, False),
        (2, 0, False, True),
    ]


def test_model_fitted_on_sample_generalizes_to_full_dataset(spark):
    feature_exprs = (
        f"id % 4 * 50 + randn({seed}) AS {name}" for seed, name in enumerate(FEATURES)
    )
    products_df = spark.range(0, 40_000, 1, 4).selectExpr("id", *feature_exprs)
    report = clustering.report_model(
        clustering.fit_on_sample(products_df), products_df
    ).collect()
    assert [row.n_rows for row in report] == [10_000] * 4
    assert sum(row.sse for row in report) == pytest.approx(
        40_000 * len(FEATURES), rel=0.02
    )


@pytest.mark.parametrize(
    "job",
    [
        clustering.cluster_mart,
        catalog.prepare_catalog,
        catalog.export_complete_products,
        catalog.extract_ingest_csv,
    ],
)
def test_jobs_refuse_to_overwrite_their_input(workspace, job):
    for source in ("folder", "./folder/part-0.csv"):
        with pytest.raises(ValueError, match="would replace the input"):
            job(workspace, source, "folder")


def test_quarantine_prevents_path_traversal(spark, workspace):
    workspace.set_aside(spark.range(1), "../mart")
    assert workspace.location("").names() == ["quarantine"]


def test_cluster_mart_labels_valid_rows_and_quarantines_invalid_rows(
    spark, workspace, raw
):
    mart_df = mart.compute_mart(raw)
    write_csv(mart_df, workspace.path("mart"))
    labelled_df = clustering.cluster_mart(workspace, "mart", "labelled")
    quarantined_df = spark.read.parquet(workspace.path("quarantine/labelled"))
    assert rows(labelled_df.drop("prediction").union(quarantined_df)) == rows(mart_df)
    assert all(math.isinf(max(map(abs, row))) for row in quarantined_df.collect())


def test_export_mart_scans_once_for_fill_values_and_once_to_clean(
    workspace, raw, count_reads
):
    workspace.ensure_table("raw", RAW_TABLE).replace(raw)
    rows_read = count_reads("scan_table")
    mart.build_mart(workspace, "raw", "mart")
    assert rows_read.value == 2 * raw.count()


def test_cluster_mart_parses_input_once(
    spark, workspace, raw, awkward_dir, count_reads
):
    n_rows = write_csv(mart.compute_mart(raw), workspace.path("mart"))
    rows_read = count_reads("scan_stage")
    clustering.cluster_mart(
        workspace, "mart", "labelled", read_centres(spark, awkward_dir)
    )
    assert rows_read.value == n_rows


def test_cleaning_and_labelling_preserve_null_and_duplicate_ids(
    spark, workspace, frame
):
    valid_values = ("Can", 1.0, 2.0, 3.0, 4.0, "5,6")
    imputable_row = (2, None, 1.0, 2.0, 3.0, 4.0, None)
    inf_row = (3, "", math.inf, 2.0, 3.0, 4.0, "5,6")
    products = [
        (1, *valid_values),
        (1, *valid_values),
        (None, *valid_values),
        imputable_row,
        inf_row,
        (None,) * 7,
    ]
    workspace.store(frame(RAW_SCHEMA, products), "raw")
    workspace.attach_table("raw", path=workspace.path("raw"))
    assert mart.build_mart(workspace, "raw", "mart") == 5
    centres = Centres.of(["fat_g"], [[0.0]])
    labelled_df = clustering.cluster_mart(workspace, "mart", "labelled", centres)
    assert rows(labelled_df) == [
        (key, 0, 1, 2, 3, 4, 5, 6, 0) for key in (None, 1, 1, 2)
    ]
    quarantined_df = spark.read.parquet(workspace.path("quarantine/labelled"))
    assert rows(quarantined_df) == [(3, math.inf, 2, 3, 4, 5, 6, 1)]
    assert workspace.scan_stage("mart", MART_SCHEMA).storageLevel == StorageLevel.NONE


def test_catalog_from_text_dump_matches_catalog_from_table(
    spark, workspace, awkward_dir
):
    dump_df = read_table(spark, awkward_dir, "product_dump")
    reordered_df = dump_df.select(*reversed(dump_df.columns), lit("unnamed").alias(""))
    write_csv(
        reordered_df.withColumnRenamed(SCORE, SCORE_SOURCE_HEADER),
        workspace.path("dump"),
        sep="\t",
    )
    rows_from_text = rows(catalog.prepare_catalog(workspace, "dump", "from_text"))
    assert rows_from_text == rows(
        catalog.prepare_catalog(workspace, dump_df, "from_table")
    )
    assert [row[0] for row in rows_from_text] == list(range(len(rows_from_text)))


def test_build_catalog_applies_catalog_cleaning_rules(frame):
    schema = StructType([DUMP_SCHEMA[name] for name in ("row_no", *catalog.REQUIRED)])
    dump_rows = [
        (9, "Tea", "Tin,Lid", "drinks", -2.7, 1.0, 2.0, 3.0, "1.015, 8.345"),
        (4, "Jam", None, "spreads", 5.0, math.inf, 2.0, 3.0, None),
        (7, "Oil", "BOX", "fats", 1.0, 1.0, 2.0, 3.0, "4,5"),
        (1, None, "Tin,Lid", "nameless", 1.0, 1.0, 2.0, 3.0, "1.015, 8.345"),
        (2, "Three pieces", "Bag", "fats", 1.0, 1.0, 2.0, 3.0, "1,2,3"),
        (3, "Huge score", "Bag ", "fats", 3e9, 1.0, 2.0, 3.0, "6,7"),
    ]
    assert rows(catalog.build_catalog(frame(schema, dump_rows))) == [
        (0, 1, math.inf, 2.0, 3.0, 5, 1.01, 8.35),
        (1, 0, 1.0, 2.0, 3.0, 1, 4.0, 5.0),
        (2, 1, 1.0, 2.0, 3.0, -2, 1.01, 8.35),
    ]


def test_embedded_newline_in_extract_cannot_inject_record(spark, workspace, frame):
    # Synthetic value whose middle line looks like a CSV record for product 1.
    payload = "box\n1,junk,9,9,9,9,\nlid"
    products = [
        (1, "jar", 1.0, 2.0, 3.0, 4.0, "1,2"),
        (2, payload, math.inf, 0.0, 0.0, 0.0, None),
    ]
    dump_df = frame(RAW_SCHEMA, products).withColumnRenamed("id", "row_no")
    catalog.extract_ingest_csv(workspace, dump_df, "delivery")
    assert rows(loading.ingest(workspace, "delivery", "raw")) == products
    assert spark.read.parquet(workspace.path("quarantine/*/*")).isEmpty()


def test_record_mode_applies_same_validation_as_line_mode(spark, workspace):
    records = [
        '"a\nb",1,,,,,1',
        "old,,,,,,2",
        "new,,,,,,2",
        "short,1",
        ",,,,,,x",
        ",<1,,,,,3",
    ]
    Path(workspace.path("week.csv")).write_text("\n".join([STORED_HEADER, *records]))
    loaded_df = loading.ingest(workspace, "week.csv", "raw", by_record=True)
    assert rows(loaded_df.select("id", "packaging")) == [(1, "a\nb"), (2, "new")]
    quarantined_df = spark.read.parquet(workspace.path("quarantine/*/*"))
    expected_errors = [(4, "shape"), (5, "key"), (6, "number")]
    assert rows(quarantined_df.select("line_id.record_no", "reason")) == expected_errors


def test_read_dump_quarantines_row_with_invalid_value(spark, workspace):
    Path(workspace.path("dump.tsv")).write_text("brands\tfat_100g\na\t1\nb\t<0.5\n")
    assert rows(catalog.read_dump(workspace, "dump.tsv", ("fat_100g",))) == [(0, 1.0)]
    assert (
        spark.read.parquet(workspace.path("quarantine/dump.tsv")).first().text
        == "b\t<0.5"
    )


def test_append_files_matches_external_table_columns_by_name(spark, workspace, frame):
    frame("name string, id long", [("old", 1)]).write.orc(
        path := workspace.path("elsewhere")
    )
    Path(workspace.path("new.csv")).write_text("id,name\n1,new\n1,new\nx,bad\n")
    target = ExternalTable(spark, "orc", {"path": path})
    appended_df = loading.append_files(workspace, "*.csv", target, "new")
    assert rows(appended_df) == [("new", 1), ("new", 1), ("old", 1)]
    assert spark.read.parquet(workspace.path("quarantine/new")).first().reason == "key"


def test_cluster_file_supports_csv_without_key_column(spark, workspace):
    lines = ["fat.g,salt", "1,1", "1,1", "2,1", "50,9", "inf,1", "?,2", ",3"]
    Path(workspace.path("plain.csv")).write_text("\n".join(lines))
    labelled_df = clustering.cluster_file(workspace, "plain.csv", "labelled", k=2)
    assert rows(labelled_df.drop("id")) == [(0, 1, 1), (0, 1, 1), (0, 2, 1), (1, 50, 9)]
    assert len(set(rows(labelled_df.select("id")))) == 4
    quarantined_df = spark.read.parquet(workspace.path("quarantine/labelled"))
    assert rows(quarantined_df) == [(None, 3), ("?", 2), ("inf", 1)]


def test_cluster_table_supports_string_key_or_no_key(frame):
    products_df = frame("code string, fat double", [("a", 1), (None, 2), ("c", 50)])
    labelled_df = clustering.cluster_table(products_df, ["fat"], k=2, key="code")
    assert rows(labelled_df) == [(None, 2, 0), ("a", 1, 0), ("c", 50, 1)]
    surrogate_key_df = clustering.cluster_table(products_df, ["fat"], k=2)
    assert rows(surrogate_key_df.drop("id")) == rows(labelled_df)


def test_publishing_smaller_catalog_removes_stale_rows(workspace):
    header = ",packaging,fat_g,carbohydrates_g,proteins_g,nutrition_score,fp_lat,fp_lon"
    for n_products in (9, 5):
        lines = [header, *(f"{key},0,{key},0,0,0,0,0" for key in range(n_products))]
        Path(workspace.path("catalog.csv")).write_text("\n".join(lines))
        published_df = publishing.cluster_and_publish(
            workspace, "catalog.csv", "groups", k=1
        )
        assert rows(published_df.select("id")) == [(key,) for key in range(n_products)]
