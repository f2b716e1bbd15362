"""Integration tests for pipeline output and failure recovery."""

import dataclasses
import os
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from larder import runtime
from larder.learning.centres import Centres
from larder.plans import flow as flow_module
from larder.plans.flow import Pipeline
from larder.plans.loading import ingest
from larder.queries import common_sql, loading, loading_sql
from larder.schemas import FEATURES, MART_SCHEMA, RESULT_TABLE
from tests.awkward_tables import SOURCE_HEADER, STORED_HEADER
from tests.brute_force import assert_good_clustering
from tests.support import assert_same_table, rows, run_sql

# Synthetic input data.
INPUT_CSV = f"""{SOURCE_HEADER}
0,"Plastic,Bag",1.5,20.0,3.0,2.0,"48.5,2.25"
1,"Plastic,Bag",2.5,22.0,4.0,3.0,"48.5,2.25"
2,,30.0,5.0,25.0,14.0,
3,,31.0,6.0,24.0,15.0,
4,Glass,0.0,10.0,0.5,-1.0,"45.75,-0.5"
5,glass,0.5,11.0,0.5,0.0,
6,,,50.0,8.0,9.0,
7,Can,9.0,1.0,20.0,4.0,unknown
8,Box,12.0,60.0,7.0,18.0,43.25
9,,10.0,62.0,6.0,17.0,"50.0,3.0"
"""
EXPECTED_MART = [
    (0, 1.5, 20.0, 3.0, 2.0, 48.5, 2.25, 2),
    (1, 2.5, 22.0, 4.0, 3.0, 48.5, 2.25, 2),
    (2, 30.0, 5.0, 25.0, 14.0, 48.5, 2.25, 0),
    (3, 31.0, 6.0, 24.0, 15.0, 48.5, 2.25, 0),
    (4, 0.0, 10.0, 0.5, -1.0, 45.75, -0.5, 1),
    (5, 0.5, 11.0, 0.5, 0.0, 48.5, 2.25, 1),
    (9, 10.0, 62.0, 6.0, 17.0, 50.0, 3.0, 0),
]
FAT_CENTRES = Centres.of(["fat_g"], [[0.0], [40.0]])
EXPECTED_RESULT = [
    (key, int(fat > 20), fat, *rest) for key, fat, *rest in EXPECTED_MART
]


@pytest.fixture
def flow(workspace):
    Path(workspace.path("delivery.csv")).write_text(INPUT_CSV)
    return Pipeline(workspace, clusters=FAT_CENTRES, retry_seconds=0)


def list_files(flow: Pipeline, stage: str) -> set[Path]:
    return set(Path(flow.workspace.path(stage)).iterdir())


def test_pipeline_builds_mart_and_clusters_idempotently(flow):
    flow = dataclasses.replace(flow, clusters=4)
    result = rows(flow.run("delivery.csv"))
    assert rows(flow.workspace.scan_stage("mart", MART_SCHEMA)) == EXPECTED_MART
    assert [row[1] for row in result] == [1, 1, 3, 3, 0, 0, 2]

    files = list_files(flow, "mart"), list_files(flow, "labelled")
    assert rows(flow.run("delivery.csv")) == result
    assert files == (list_files(flow, "mart"), list_files(flow, "labelled"))


@pytest.mark.parametrize("stage", ["mart", "labelled"])
def test_incomplete_output_is_overwritten_and_never_read(flow, stage):
    flow.run("delivery.csv")
    mart_files = list_files(flow, "mart")
    stage_dir = Path(flow.workspace.path(stage))
    (stage_dir / "_SUCCESS").unlink()
    (stage_dir / "part-torn.csv").write_text("id,fat_g\n99,1")
    with pytest.raises(FileNotFoundError, match="unfinished"):
        flow.workspace.scan_stage(stage, MART_SCHEMA)

    assert rows(flow.run()) == EXPECTED_RESULT
    assert not (stage_dir / "part-torn.csv").exists()
    assert (list_files(flow, "mart") == mart_files) == (stage == "labelled")


def test_supports_relative_workspace_root(flow):
    workspace = dataclasses.replace(
        flow.workspace, root=os.path.relpath(flow.workspace.root)
    )
    assert (
        rows(dataclasses.replace(flow, workspace=workspace).run("delivery.csv"))
        == EXPECTED_RESULT
    )


def test_rebuilt_mart_is_relabelled(flow):
    flow.run("delivery.csv")
    Path(flow.workspace.path("more.csv")).write_text(
        f'{STORED_HEADER}\nTin,50,1,1,1.9,"1,2",10\n'
    )
    assert rows(flow.run("more.csv", rebuild=True)) == [
        *EXPECTED_RESULT,
        (10, 1, 50, 1, 1, 1, 1, 2, 3),
    ]


def test_product_dropped_from_mart_is_deleted_from_results(flow):
    flow.run("delivery.csv")
    Path(flow.workspace.path("gap.csv")).write_text(f"{STORED_HEADER}\n,,,,,,9\n")
    results = flow.run("gap.csv", rebuild=True)
    assert rows(results.select("id")) == [(key,) for key in range(6)]


def test_ingest_rejects_incomplete_stage_output(workspace):
    (stage_dir := Path(workspace.path("labelled"))).mkdir()
    (stage_dir / "part-0.csv").write_text(",".join(RESULT_TABLE.schema.names))
    with pytest.raises(FileNotFoundError, match="unfinished"):
        ingest(workspace, "labelled", "results", RESULT_TABLE)


def test_ingest_materialises_only_headers_and_cleans_up(flow, tmp_path, monkeypatch):
    store, row_counts = runtime._stored, []
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path / "scratch"))
    monkeypatch.setattr(
        runtime,
        "_stored",
        lambda df, path: row_counts.append(df.count()) or store(df, path),
    )
    assert ingest(flow.workspace, "delivery.csv", "raw").count() == 10
    assert row_counts == [1] and not list(tmp_path.glob("scratch/*"))


def test_failed_mart_build_is_retried(flow, monkeypatch):
    build_mart = Mock(side_effect=[TimeoutError, TimeoutError, 7])
    monkeypatch.setattr(flow_module, "build_mart", build_mart)
    flow.ensure_mart()
    assert build_mart.call_count == 3


@pytest.mark.parametrize(("failure", "attempts"), [(TimeoutError, 51), (ValueError, 1)])
def test_retries_are_bounded_and_non_retryable_errors_fail_fast(
    flow, monkeypatch, failure, attempts
):
    build_mart = Mock(side_effect=failure)
    monkeypatch.setattr(flow_module, "build_mart", build_mart)
    with pytest.raises(failure):
        flow.ensure_mart()
    assert build_mart.call_count == attempts


def test_ingest_uses_per_file_headers_and_records_reject_line_numbers(spark, workspace):
    (input_dir := Path(workspace.path("inbox"))).mkdir()
    (input_dir / "1.csv").write_text(
        f"\ufeff{SOURCE_HEADER}\r\n1,old,1,2,3,4,\r\n2,keep,,,,,\r\n"
    )
    (input_dir / "2.csv").write_text(f"{STORED_HEADER}\nnew,,,,,,1\n\nbad,x,,,,,2\n")
    (input_dir / "3.csv").write_text("id,other\n1,2\n")
    loaded = ingest(workspace, "inbox", "raw").select("id", "packaging", "fat_100g")
    assert rows(loaded) == [(1, "new", None), (2, "keep", None)]
    rejects = spark.read.parquet(
        workspace.path(f"quarantine/{workspace.namespace}.raw/load-0")
    )
    reject_locations = rejects.selectExpr(
        "right(file_id, 5)", "line_id.line_no", "reason"
    )
    assert rows(reject_locations) == [("2.csv", 4, "number"), ("3.csv", 2, "header")]


def test_ingest_downcasts_results_and_rejects_score_overflow(workspace):
    lines = [
        ",".join(RESULT_TABLE.schema.names),
        "1,2,0.1,0,0,-2.7,0,0,5",
        "2,2,0,0,0,3e9,0,0,5",
    ]
    Path(workspace.path("labelled.csv")).write_text("\n".join(lines))
    loaded = ingest(workspace, "labelled.csv", "results", RESULT_TABLE)
    assert rows(loaded) == [(1, 2, np.float32(0.1), 0, 0, -2, 0, 0, 5)]


def test_end_to_end_output_matches_reference_mart(spark, sample_dir):
    float_casts = ", ".join(f"{name}::FLOAT AS {name}" for name in ("fp_lat", "fp_lon"))
    expected_sql = f"""
        WITH loaded AS ({loading_sql.LOADED_PRODUCTS})
        SELECT * EXCLUDE (material)
                 REPLACE (trunc(nutrition_score)::INT AS nutrition_score, {float_casts})
        FROM (SELECT * FROM {common_sql.mart("loaded")} WHERE {common_sql.all_finite(FEATURES)})
    """
    result = loading.run_end_to_end(spark, sample_dir).toArrow()
    assert_same_table(
        result.drop_columns("prediction"), run_sql(expected_sql, sample_dir)
    )
    points = result.select(FEATURES).to_pandas().to_numpy(float)
    assert_good_clustering(points, result["prediction"].to_numpy())
