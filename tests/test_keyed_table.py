import dataclasses

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from larder.plans.loading import upsert_updates, seed_table
from larder.runtime import session_settings
from larder.schemas import BIGINT, INT, TEXT, build_schema
from larder.sources.keyed_table import COMPACTION_THRESHOLD, TableLayout
from tests.support import rows, measure_shuffle_bytes

UNVERSIONED_LAYOUT = TableLayout(build_schema(("id", BIGINT), ("note", TEXT)))
VERSIONED_LAYOUT = TableLayout(
    build_schema(("id", BIGINT), ("note", TEXT), ("v", INT)), version=("v",)
)


@pytest.fixture
def table(workspace, frame):
    table = workspace.ensure_table("Notes", UNVERSIONED_LAYOUT)
    table.upsert(
        frame(UNVERSIONED_LAYOUT.schema, [(1, "old"), (2, "keep"), (4, "erase")])
    )
    return table


def test_upsert_updates_inserts_and_preserves_other_rows(
    spark, workspace, frame, table
):
    before_df = table.read()
    for _ in range(2):
        table.upsert(frame("note string, id int", [("new", 1), ("add", 3), (None, 4)]))
    view_df = spark.sql(f"SELECT * FROM {workspace.namespace}.notes")
    assert rows(view_df) == [(1, "new"), (2, "keep"), (3, "add"), (4, None)]
    assert rows(before_df) == [(1, "old"), (2, "keep"), (4, "erase")]


def test_upsert_keeps_last_row_per_key_in_batch(frame, table):
    table.upsert(
        frame("id int, note string, line int", [(1, "z", 1), (1, "a", 2)]), ["line"]
    )
    assert rows(table.read())[0] == (1, "a")


def test_upsert_keeps_highest_version_regardless_of_arrival_order(workspace, frame):
    table = workspace.ensure_table("notes", VERSIONED_LAYOUT)
    for row in [(1, "initial", None), (1, "newest", 9), (1, "late", 3)]:
        table.upsert(frame(VERSIONED_LAYOUT.schema, [row]))
    assert rows(table.read()) == [(1, "newest", 9)]


def test_reads_do_not_shuffle_payload_of_first_upsert_after_seed(spark, workspace):
    table = workspace.ensure_table("notes", VERSIONED_LAYOUT)
    seed_table(table, spark.range(1000).selectExpr("id", "'' AS note"))
    long_note = (
        "array_join(transform(sequence(1, 16), i -> sha2(concat(id, '-', i), 256)), '')"
    )
    table.upsert(
        spark.range(500, 1500).selectExpr("id", f"{long_note} AS note", "1 AS v")
    )
    for current_df in (table.read(), spark.table(table.name)):
        # The upserted notes total about 1 MB, so shuffling them would exceed this limit.
        assert measure_shuffle_bytes(current_df) < 100_000
        assert current_df.filter("length(note) = 1024").count() == 1000


def test_upsert_overwrites_seed_rows_but_not_newer_versions(
    workspace, frame, like_a_cluster
):
    table = workspace.ensure_table("notes", VERSIONED_LAYOUT)
    expected = {key: (key, "seed" if key % 2 else None, None) for key in range(600)}
    seed_table(table, frame(VERSIONED_LAYOUT.schema, expected.values()))
    # Use enough keys to cause Bloom filter false positives on stored rows with no update.
    bulk_updates = [(key, "many", 1) for key in range(300, 900)]
    latest_updates = [
        (1, None, 5),
        (2, "", None),
        (3, "twice", 5),
        (-1, None, None),
        *bulk_updates,
    ]
    ignored_updates = [(3, "twice", 5), (3, "older", 4), (None, "keyless", 9)]
    upsert_updates(
        workspace,
        frame(VERSIONED_LAYOUT.schema, latest_updates + ignored_updates),
        table,
    )
    expected |= {row[0]: row for row in latest_updates}
    assert rows(workspace.scan_table("notes")) == sorted(expected.values())

    table.upsert(frame(VERSIONED_LAYOUT.schema, [(3, "late", 1)]))
    assert rows(table.read()) == sorted(expected.values())
    table.merge_writes()
    table.upsert(frame(VERSIONED_LAYOUT.schema, [(3, "late", 2)]))
    assert rows(table.read()) == sorted(expected.values())


@pytest.mark.parametrize(
    ("seed", "changes", "expected"),
    [
        ([], [(1, "new", 1)], [(1, "new", 1)]),
        ([(1, "seed")], [], [(1, "seed", None)]),
        ([(1, "seed"), (1, "again")], [(1, "new", 1)], [(1, "new", 1)]),
        (
            [(1, "seed"), (2, "seed")],
            [(1, "gone", 1), (3, "gone", 1)],
            [(2, "seed", None)],
        ),
    ],
)
def test_upsert_after_seed_handles_empty_inputs_duplicate_keys_and_deletes(
    workspace, frame, seed, changes, expected
):
    table = workspace.ensure_table("notes", VERSIONED_LAYOUT)
    seed_table(table, frame(UNVERSIONED_LAYOUT.schema, seed))
    table.upsert_distinct(
        frame(VERSIONED_LAYOUT.schema, changes), col("note") == "gone"
    )
    assert rows(table.read()) == expected


def test_deleted_keys_can_be_reinserted(frame, table):
    table.upsert_distinct(
        frame(UNVERSIONED_LAYOUT.schema, [(1, ""), (4, ""), (5, "x")]),
        col("note") == "",
    )
    table.upsert(frame(UNVERSIONED_LAYOUT.schema, [(1, "back")]))
    assert rows(table.read()) == [(1, "back"), (2, "keep"), (5, "x")]


def test_failed_write_leaves_table_unchanged(workspace, frame, table):
    before = rows(table.read())
    with pytest.raises(Exception, match="null id"):
        table.upsert(frame(UNVERSIONED_LAYOUT.schema, [(1, "lost"), (None, "keyless")]))
    assert rows(table.read()) == rows(workspace.scan_table("notes")) == before
    table.upsert(frame(UNVERSIONED_LAYOUT.schema, [(3, "add")]))
    assert rows(table.read()) == sorted([*before, (3, "add")])


def test_scan_finds_table_missing_from_catalog(spark, workspace, frame, table):
    table.upsert(frame(UNVERSIONED_LAYOUT.schema, [(1, "new")]))
    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.name}_writes")
    assert rows(workspace.scan_table("NOTES")) == [
        (1, "new"),
        (2, "keep"),
        (4, "erase"),
    ]


def test_no_data_loss_when_success_markers_are_disabled(spark, workspace, frame):
    table = workspace.ensure_table("notes", UNVERSIONED_LAYOUT)
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        for key in (1, 2):
            table.upsert(frame(UNVERSIONED_LAYOUT.schema, [(key, "kept")]))
    assert rows(table.read()) == [(1, "kept"), (2, "kept")]


def test_changes_are_compacted_into_snapshot_at_threshold(frame, table):
    for i in range(COMPACTION_THRESHOLD):
        assert not table.superseded_folders()
        table.upsert_distinct(frame(UNVERSIONED_LAYOUT.schema, [(1, str(i))]))
    assert len(table.superseded_folders()) == COMPACTION_THRESHOLD + 1
    assert rows(table.read()) == [
        (1, str(COMPACTION_THRESHOLD - 1)),
        (2, "keep"),
        (4, "erase"),
    ]


def test_rejects_conflicting_table_definitions_and_invalid_names(workspace, table):
    with pytest.raises(ValueError, match="another layout"):
        workspace.ensure_table("notes", VERSIONED_LAYOUT)
    with pytest.raises(ValueError, match="already declared"):
        dataclasses.replace(workspace, root=workspace.path("other")).ensure_table(
            "notes", UNVERSIONED_LAYOUT
        )
    with pytest.raises(ValueError, match="must be a letter"):
        workspace.ensure_table("notes; DROP", UNVERSIONED_LAYOUT)
    with pytest.raises(AnalysisException):
        workspace.scan_table("mistyped")
    assert len(rows(table.read())) == 3


def test_root_path_supports_spaces_and_quotes(workspace, frame):
    other_workspace = dataclasses.replace(
        workspace, root=workspace.path("the team's 100% data")
    )
    table = other_workspace.ensure_table("notes", UNVERSIONED_LAYOUT)
    table.upsert(frame(UNVERSIONED_LAYOUT.schema, [(1, "here")]))
    assert rows(table.read()) == [(1, "here")]


def test_attach_table_registers_external_orc_data(workspace, frame):
    frame(UNVERSIONED_LAYOUT.schema, [(1, "elsewhere")]).write.orc(
        workspace.path("foreign")
    )
    workspace.attach_table("Foreign", "orc", path=workspace.path("foreign"))
    assert rows(workspace.scan_table("foreign")) == [(1, "elsewhere")]
