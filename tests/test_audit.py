"""Tests for batch write audits: edge-case classification and shuffle volume."""

import math

import pytest

from larder.operators import changes, sketches
from tests.support import rows, shuffled_rows

STORED_SCHEMA = "id bigint, note string, size double"
UPDATES_SCHEMA = f"batch int, at int, write_id int, {STORED_SCHEMA}"

# Shuffle overhead that is independent of input size: rows for hot keys, plus a few aggregates.
FIXED_ROWS = 10_000 + 100


def audit(stored, writes):
    return changes.audit_batches(stored, writes, "id", ["at", "write_id"], "batch")


@pytest.fixture
def audit_shuffle(spark, monkeypatch):
    """Count rows shuffled to audit 60,000 writes, keyed by a SQL expression, on 20,000 rows."""

    def measure_shuffle(key_expr: str) -> int:
        stored = spark.range(20_000).selectExpr("id", "'old' AS note")
        writes = spark.range(0, 60_000, 1, 4).selectExpr(
            f"{key_expr} AS id",
            "id % 3 AS batch",
            "0 AS at",
            "-id AS write_id",
            "'new' AS note",
        )
        collect, collected = type(stored).collect, []
        with monkeypatch.context() as patch:
            patch.setattr(
                type(stored), "collect", lambda df: collected.append(df) or collect(df)
            )
            audit(stored, writes)
        return sum(map(shuffled_rows, collected))

    return measure_shuffle


def test_write_payloads_are_shuffled_once(audit_shuffle):
    # Stored rows, writes, and the write ids used to count duplicates.
    assert 0 < audit_shuffle("id + 1000") < 20_000 + 60_000 + 60_000 + FIXED_ROWS


def test_hot_key_writes_are_not_all_shuffled_to_one_task(audit_shuffle):
    assert (
        0
        < audit_shuffle("if(id % 2 = 0, 0, id)")
        < 20_000 + 30_000 + 60_000 + FIXED_ROWS
    )


def test_hot_key_split_is_bounded_and_preserves_all_rows(spark):
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "if(id % 5 = 0, -1, nullif(id, 7)) AS id"
    )
    hot_df, cold_df = sketches.split_hot_keys(df, "id", share=0.1)
    assert hot_df.filter("id = -1").count() == 1200 and hot_df.distinct().count() <= 10
    assert rows(hot_df.union(cold_df)) == rows(df)


@pytest.mark.parametrize("n_fillers", [0, 60_000])
def test_edge_cases_are_classified_identically_for_hot_and_cold_keys(
    spark, frame, n_fillers
):
    stored = [(1, None, math.nan), (2, "a", 0.0), (2, "b", 0.0), (None, "keyless", 1.0)]
    writes = [
        # Unchanged and duplicated; then updated (an empty string is not null); then stale.
        (1, 5, 1, 1, None, math.nan),
        (1, 5, 1, 1, None, math.nan),
        (1, 4, 2, 1, "loser", 1.0),
        (2, 5, 3, 1, "", math.nan),
        (3, 1, 4, 1, "", math.nan),
        # Unchanged: duplicate stored keys resolve to the greater row.
        (1, None, 5, 2, "b", -0.0),
        # Inserted; then unchanged, because version ties resolve to the greater row.
        (2, 7, 6, 3, "y", None),
        (2, 7, 6, 3, "z", None),
        (3, 8, 7, 3, "z", None),
        (4, 9, 8, None, "keyless", 1.0),
        (4, 9, 8, None, "keyless", 1.0),
    ]
    # 10,000 more frequent keys displace the edge-case keys from the hot key set.
    filler_df = spark.range(n_fillers).selectExpr(
        "5", "0", "int(id + 9)", "id % 10000 + 9", "''", "0D"
    )
    all_writes = frame(UPDATES_SCHEMA, writes).union(filler_df).coalesce(1)
    _, cold_df = sketches.split_hot_keys(all_writes.filter("id IS NOT NULL"), "id")
    assert cold_df.filter("id < 9").count() == (9 if n_fillers else 0)
    assert rows(audit(frame(STORED_SCHEMA, stored), all_writes))[:4] == [
        (1, 4, 1, 0, 0, 0, 2, 0, 4),
        (2, 3, 1, 0, 1, 0, 0, 1, 5),
        (3, 2, 0, 0, 0, 1, 1, 0, 5),
        (4, 2, 1, 1, 0, 0, 0, 0, 5),
    ]


def test_audit_handles_empty_target_or_updates(frame):
    assert (
        rows(audit(frame(STORED_SCHEMA, [(1, "a", 1.0)]), frame(UPDATES_SCHEMA, [])))
        == []
    )
    report = audit(
        frame(STORED_SCHEMA, []), frame(UPDATES_SCHEMA, [(1, 1, 1, 1, "a", 1.0)])
    )
    assert rows(report) == [(1, 1, 0, 0, 1, 0, 0, 0, 1)]
