"""Check streaming against batch results with late, duplicate and out-of-order data and restarts."""

from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from larder.operators.changes import apply_upserts
from larder.plans.loading import ingest
from larder.plans.scoring import load_scoring_model, save_scoring_model
from larder.queries.dataset import read_centres, read_table
from larder.schemas import NUMBERS, RAW_SCHEMA, RAW_NUMERIC_COLUMNS, VERSION_COLUMNS
from larder.sources.keyed_table import KeyedTable
from larder.streaming.ingest import FileIngest, LineIngest
from larder.streaming.job import read_parquet_stream, read_text_stream
from larder.streaming.kmeans import IncrementalKMeans
from larder.streaming.products import PackagingCounts, ProductUpserts
from larder.streaming.quality import DailyQuality
from larder.streaming.scoring import UpdateScoring
from larder.streaming.state import SeenIds
from tests import brute_force
from tests.awkward_tables import STORED_HEADER
from tests.support import rows

# The latest updates arrive first, and the last micro-batch overlaps both earlier ones.
OUT_OF_ORDER_FILTERS = [
    "update_id >= 300",
    "update_id < 150",
    "update_id BETWEEN 100 AND 350",
]


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_products")


@pytest.fixture
def writes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "product_updates")


@pytest.fixture
def deliver(workspace):
    """Return a runner that streams one micro-batch per predicate, restarting the job for each.

    The second micro-batch is replayed: the job fails after writing it, before Spark commits it.
    """

    def run(job_factory, df, predicates):
        for batch_id, predicate in enumerate(predicates):
            df.where(predicate).write.parquet(workspace.path("inbox"), mode="append")
            stream_df = read_parquet_stream(workspace, "inbox", df.schema)
            if batch_id == 1:
                failing_job = job_factory()
                failing_job.load = inject_failure_after(failing_job.load)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    failing_job.catch_up(stream_df)
            job_factory().catch_up(stream_df)
        return job_factory()

    return run


def inject_failure_after(func):
    def wrapper(*args):
        func(*args)
        raise RuntimeError("stopped on purpose")

    return wrapper


def test_streaming_upserts_match_batch_upserts(workspace, deliver, raw, writes):
    job = deliver(
        lambda: ProductUpserts(workspace, "products", raw), writes, OUT_OF_ORDER_FILTERS
    )
    expected_df = apply_upserts(raw, writes, "id", VERSION_COLUMNS)
    assert rows(job.read().select(*RAW_SCHEMA.names)) == rows(expected_df)


def recompute_packaging_counts(raw_df, updates_df):
    products_df = apply_upserts(raw_df, updates_df, "id", VERSION_COLUMNS).where(
        "packaging IS NOT NULL"
    )
    counts = rows(products_df.groupBy("packaging").count())
    mode = min(counts, key=lambda row: (-row[1], row[0]))
    return [(*row, row == mode) for row in counts]


def test_incremental_counts_match_full_recompute(workspace, deliver, raw, writes):
    job = deliver(
        lambda: PackagingCounts(workspace, "counts", raw), writes, OUT_OF_ORDER_FILTERS
    )
    assert rows(job.read()) == recompute_packaging_counts(raw, writes)


def test_counts_recover_from_failure_between_table_writes(
    workspace, monkeypatch, raw, writes
):
    job = PackagingCounts(workspace, "counts", raw)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(
            KeyedTable,
            "upsert_distinct",
            inject_failure_after(KeyedTable.upsert_distinct),
        )
        job.load(job.prepare(writes), 0)
    job.load(job.prepare(writes), 0)
    assert rows(job.read()) == recompute_packaging_counts(raw, writes)


def test_each_update_is_scored_exactly_once(
    spark, workspace, deliver, raw, writes, awkward_dir
):
    save_scoring_model(workspace, raw, read_centres(spark, awkward_dir), "frozen")
    model = load_scoring_model(workspace, "frozen")
    scored_df = deliver(
        lambda: UpdateScoring(workspace, "scores", model), writes, OUT_OF_ORDER_FILTERS
    ).read()
    expected_df = model.score(writes.where("id IS NOT NULL").distinct())
    assert rows(scored_df) == rows(expected_df.select(*scored_df.columns))


def test_daily_quality_metrics_include_late_updates(workspace, deliver, writes):
    daily_df = deliver(
        lambda: DailyQuality(workspace, "days"), writes, OUT_OF_ORDER_FILTERS
    ).read()
    distinct_pdf = writes.distinct().toArrow().to_pandas()
    by_day = distinct_pdf.groupby(distinct_pdf["written_at"].dt.date)
    for actual, (day, group) in zip(rows(daily_df), by_day, strict=True):
        numeric_values = group[list(RAW_NUMERIC_COLUMNS)].to_numpy(float)
        finite_rows = numeric_values[np.isfinite(numeric_values).all(axis=1)]
        null_counts = (
            group[["id", "packaging", "first_packaging_code_geo"]].isna().sum()
        )
        assert actual[:6] == (day, len(group), *null_counts, len(finite_rows))
        assert actual[6:] == (
            pytest.approx(finite_rows.mean(axis=0)) if len(finite_rows) else (None,) * 4
        )


def test_incremental_kmeans_is_independent_of_micro_batch_boundaries(
    spark, workspace, deliver, writes, awkward_dir
):
    initial_centres = read_centres(spark, awkward_dir)
    predicates = [
        "update_id < 50",
        "update_id BETWEEN 20 AND 250",
        "update_id NOT BETWEEN 9 AND 250",
    ]
    history_df = deliver(
        lambda: IncrementalKMeans(workspace, "centres", initial_centres),
        writes,
        predicates,
    ).read()
    distinct_pdf = writes.distinct().toArrow().to_pandas()
    reference_centres = brute_force.read_initial_centres(awkward_dir, NUMBERS)
    assert_allclose(
        rows(history_df),
        brute_force.compute_running_centres(distinct_pdf, reference_centres),
    )


def test_out_of_order_batch_raises_or_is_quarantined(spark, workspace, sample_dir):
    initial_centres = read_centres(spark, sample_dir)
    updates_df = read_table(spark, sample_dir, "product_updates")
    job = IncrementalKMeans(workspace, "centres", initial_centres)
    batches = {n: job.prepare(updates_df.where(f"batch_no = {n}")) for n in (1, 2, 3)}
    job.load(batches[1], 0)
    job.load(batches[3], 1)
    history_rows = rows(job.read())
    with pytest.raises(ValueError, match="batch 2 arrived after batch 3"):
        job.load(batches[2], 2)

    IncrementalKMeans(workspace, "centres", initial_centres, set_aside_late=True).load(
        batches[2], 2
    )
    assert rows(job.read()) == history_rows
    late_df = spark.read.parquet(workspace.path("quarantine/centres/delivery-2"))
    assert rows(late_df) == rows(batches[2].distinct())


def test_deduplication_prunes_and_compacts_buckets(workspace, frame):
    seen_ids = SeenIds(workspace, "seen", "id")
    seen_ids.ids_per_run, seen_ids.max_pieces = 100, 2

    def deduplicate_batch(batch_id, ids):
        with seen_ids.unseen(frame("id long", zip(ids)), batch_id) as unseen_df:
            return [key for (key,) in rows(unseen_df)]

    assert deduplicate_batch(0, [1, 1, 150, 250]) == [1, 150, 250]
    assert deduplicate_batch(1, [1, 2]) == [2]
    assert deduplicate_batch(2, [2, 3]) == deduplicate_batch(2, [2, 3]) == [3]
    # Corrupt all files except the first bucket's compacted data, so reading any of them fails.
    for file in Path(workspace.path("seen")).glob("delivery-[01]/*/*.parquet"):
        file.write_text("spoilt")
    assert deduplicate_batch(3, [1, 2, 3, 900]) == [900]


def test_line_ingest_is_independent_of_file_arrival_order(
    spark, workspace, deliver, awkward_dir
):
    lines_df = read_table(spark, awkward_dir, "ingest_lines")
    predicates = ["file_id > 1", "file_id = 0", "file_id = 1"]
    job = deliver(lambda: LineIngest(workspace, "streamed"), lines_df, predicates)
    batch_rows = rows(ingest(workspace, lines_df, "at_once"))
    assert rows(job.table.read().select(*RAW_SCHEMA.names)) == batch_rows

    ingest_stats = np.array(rows(job.read()))
    n_rejected = spark.read.parquet(workspace.path("quarantine/*.streamed/*")).count()
    assert list(ingest_stats[-1]) == [21, 0, 0, 0]
    assert list(ingest_stats[:, 2:].sum(axis=0)) == [n_rejected, len(batch_rows)]


def test_file_ingest_resolves_duplicate_keys_by_highest_file_name(workspace):
    (input_dir := Path(workspace.path("inbox"))).mkdir()
    job = FileIngest(workspace, "products")
    for name, body in [
        ("2.csv", "a,,,,,,1\nb,,,,,,1\n"),
        ("1.csv", "c,,,,,,1\nd,,,,,,2\ntorn"),
    ]:
        (input_dir / name).write_text(f"{STORED_HEADER}\n{body}")
        job.catch_up(read_text_stream(workspace, "inbox"))
    assert rows(workspace.scan_table("products").select("id", "packaging")) == [
        (1, "b"),
        (2, "d"),
    ]
    assert [row[1:] for row in rows(job.read())] == [(2, 1, 1), (2, 0, 1)]
