import json
from pathlib import Path

import pytest

from larder import cli
from larder.queries.dataset import read_table
from larder.schemas import RAW_SCHEMA, SCORE, SCORE_SOURCE_HEADER
from larder.sources.delimited import write_csv
from tests.awkward_tables import STORED_HEADER
from tests.support import rows


@pytest.fixture
def larder(spark, workspace, sample_dir, monkeypatch, capsys):
    """Seed the workspace with an unnumbered dump and return a CLI runner that captures stdout."""
    dump = read_table(spark, sample_dir, "product_dump").withColumnRenamed(
        SCORE, SCORE_SOURCE_HEADER
    )
    write_csv(dump.drop("row_no"), workspace.path("dump"), sep="\t")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main(
            [
                "--root",
                workspace.root,
                "--namespace",
                workspace.namespace,
                *command.split(),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_run_individually(larder, workspace):
    larder("extract dump")
    larder("load delivery")
    larder("clean --fill-rule runner_up")
    assert "|  3|" in larder("elbow --max-k 3")
    larder("cluster --k 3")
    larder("load labelled --table Results --layout result")
    assert "prediction" in larder("export results exported --single-file")
    assert workspace.scan_table("results").select("prediction").distinct().count() == 3


@pytest.mark.parametrize("commands", [("load", "catch-up"), ("catch-up", "load")])
def test_pipeline_resumes_after_batch_and_streaming_ingestion(
    larder, workspace, commands
):
    for key, command in enumerate(commands):
        (input_dir := Path(workspace.path(command))).mkdir()
        products = "".join(
            f'{command},1,1,1,1,"1,2",{product_id}\n' for product_id in (key, 7)
        )
        (input_dir / "week.csv").write_text(f"{STORED_HEADER}\n{products}")
        assert ("n_accepted" in larder(f"{command} {command}")) == (
            command == "catch-up"
        )
    stored = workspace.scan_table("raw_products").select("id", "packaging")
    assert rows(stored) == [*enumerate(commands), (7, commands[1])]
    assert "prediction" in larder("run")


def test_streaming_ingestion_rejects_extract_output(larder):
    larder("extract dump")
    with pytest.raises(ValueError, match="use load"):
        larder("catch-up delivery")


def test_appends_extract_to_orc_table(larder, spark, workspace, frame):
    frame(RAW_SCHEMA, []).write.orc(path := workspace.path("elsewhere"))
    larder("extract dump")
    larder(f"append delivery orc {json.dumps({'path': path}, separators=',:')}")
    assert spark.read.orc(path).count() == workspace.scan_stage("delivery").count() > 0


def test_catalog_commands_run_and_publish_is_idempotent(larder):
    assert "product_name" in larder("complete dump")
    larder("catalog dump")
    assert "|  2|" in larder("elbow --folder catalog --layout catalog --max-k 2")
    assert larder("publish") == larder("publish")
    assert "incomplete" in larder("trace dump")
    assert "prediction" in larder("cluster-file catalog grouped --k 2")
