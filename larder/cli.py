"""Command-line interface with one subcommand per job. Relative paths resolve under ``--root``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from larder.operators.ranking import preview
from larder.plans import catalog, clustering, loading, mart, publishing
from larder.plans.flow import Pipeline
from larder.runtime import build_session
from larder.schemas import CATALOG_SCHEMA, MART_SCHEMA, RAW_TABLE, RESULT_TABLE
from larder.sources.external import ExternalTable
from larder.sources.workspace import Workspace
from larder.streaming.ingest import FileIngest
from larder.streaming.job import read_text_stream

TABLE_LAYOUTS = {"raw": RAW_TABLE, "result": RESULT_TABLE}
FOLDER_LAYOUTS = {"mart": MART_SCHEMA, "catalog": CATALOG_SCHEMA}
IMPUTATION_STRATEGIES = ["mode", "runner_up"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job, root, namespace = (options.pop(name) for name in ("job", "root", "namespace"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)

    result_df = job(Workspace(build_session(), root, namespace), **options)
    preview(result_df, order_by=result_df.columns[:1]).show(truncate=60)


def _run(
    workspace: Workspace, source: str | None, k: int, fill_rule: str, rebuild: bool
):
    return Pipeline(workspace, clusters=k, fill_rule=fill_rule).run(source, rebuild)


def _load(
    workspace: Workspace, source: str, table: str, layout: str, **ways: bool
) -> DataFrame:
    return loading.ingest(workspace, source, table, TABLE_LAYOUTS[layout], **ways)


def _append(workspace: Workspace, source: str, format: str, options: str) -> DataFrame:
    target = ExternalTable(workspace.spark, format, json.loads(options))
    return loading.append_files(workspace, source, target, f"appended/{source}")


def _load_incremental(workspace: Workspace, inbox: str, table: str) -> DataFrame:
    if loading.is_multiline_spark_export(workspace, inbox, RAW_TABLE):
        raise ValueError(
            f"{inbox} is an export, whose records may span lines; use load for it"
        )
    job = FileIngest(workspace, table)
    job.catch_up(read_text_stream(workspace, inbox))
    return job.read()


def _clean(workspace: Workspace, table: str, output: str, fill_rule: str) -> DataFrame:
    mart.build_mart(workspace, table, output, fill_rule)
    return workspace.scan_stage(output, MART_SCHEMA)


def _cluster(workspace: Workspace, folder: str, output: str, k: int) -> DataFrame:
    return clustering.cluster_mart(workspace, folder, output, k)


def _elbow(workspace: Workspace, folder: str, layout: str, max_k: int) -> DataFrame:
    k_values = range(2, max_k + 1)
    return clustering.sweep_folder(
        workspace, folder, k_values, FOLDER_LAYOUTS[layout]
    ).drop("centres")


def _trace_lineage(
    workspace: Workspace, dump: str, table: str, output: str
) -> DataFrame:
    workspace.require_apart(dump, output)
    return workspace.store(publishing.trace_labels(workspace, dump, table), output)


@dataclass(frozen=True)
class _CommandSpec:
    """A subcommand's job, positional ``arguments`` and default values for its ``options``.

    An argument in brackets is optional. An option given as a list defines the allowed choices,
    with the first as the default.
    """

    job: Callable[..., DataFrame]
    summary: str
    arguments: Sequence[str] = ()
    options: dict = field(default_factory=dict)


_COMMANDS = {
    "run": _CommandSpec(
        _run,
        "load, clean, cluster and publish; after a stop, carry on from the finished stages",
        ["[source]"],
        {"k": 4, "fill_rule": IMPUTATION_STRATEGIES, "rebuild": False},
    ),
    "load": _CommandSpec(
        _load,
        "load a CSV file or folder into a keyed table",
        ["source"],
        {
            "table": Pipeline.raw_table,
            "layout": [*TABLE_LAYOUTS],
            "by_record": False,
            "prune": False,
        },
    ),
    "append": _CommandSpec(
        _append,
        "append CSV files to a table of any Spark format, whose options are given as JSON",
        ["source", "format", "options"],
    ),
    "catch-up": _CommandSpec(
        _load_incremental,
        "load the CSV files that came into a folder since the last call, and show the ledger",
        ["inbox"],
        {"table": Pipeline.raw_table},
    ),
    "clean": _CommandSpec(
        _clean,
        "clean a raw table into a mart folder",
        options={
            "table": Pipeline.raw_table,
            "output": Pipeline.mart,
            "fill_rule": IMPUTATION_STRATEGIES,
        },
    ),
    "cluster": _CommandSpec(
        _cluster,
        "label the rows of a mart folder with their k-means cluster",
        options={"folder": Pipeline.mart, "output": Pipeline.labelled, "k": 4},
    ),
    "cluster-file": _CommandSpec(
        clustering.cluster_file,
        "label the rows of any numeric CSV file, with or without a key",
        ["source", "output"],
        {"k": 4},
    ),
    "elbow": _CommandSpec(
        _elbow,
        "report the k-means cost of a mart or catalogue folder for each k from 2",
        options={"folder": Pipeline.mart, "layout": list(FOLDER_LAYOUTS), "max_k": 10},
    ),
    "export": _CommandSpec(
        loading.export_table,
        "export a table to a CSV folder",
        ["table", "output"],
        {"single_file": False},
    ),
    "extract": _CommandSpec(
        catalog.extract_ingest_csv,
        "cut a tab-separated dump down to the CSV that the load takes",
        ["dump"],
        {"output": "delivery"},
    ),
    "complete": _CommandSpec(
        catalog.export_complete_products,
        "export the products of a dump that are complete after filling",
        ["dump"],
        {"output": "complete_products"},
    ),
    "catalog": _CommandSpec(
        catalog.prepare_catalog,
        "turn a dump into the renumbered numeric catalogue",
        ["dump"],
        {"output": "catalog"},
    ),
    "publish": _CommandSpec(
        publishing.cluster_and_publish,
        "cluster a catalogue folder straight into a keyed table",
        options={"catalog": "catalog", "table": "catalog_clusters", "k": 4},
    ),
    "trace": _CommandSpec(
        _trace_lineage,
        "bring the published labels back to the barcodes and names of a dump",
        ["dump"],
        {"table": "catalog_clusters", "output": "traced_labels"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Clean and cluster food products."
    )
    parser.add_argument(
        "--root", required=True, help="shared folder for all tables and outputs"
    )
    parser.add_argument(
        "--namespace", default="products", help="catalog namespace of the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(job=command.job)
        for argument in command.arguments:
            subparser.add_argument(
                argument.strip("[]"), nargs="?" if "[" in argument else None
            )
        for option, default in command.options.items():
            _add_option(subparser, f"--{option.replace('_', '-')}", default)
    return parser


def _add_option(parser: argparse.ArgumentParser, flag: str, default: object) -> None:
    if default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, list):
        parser.add_argument(flag, choices=default, default=default[0])
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
