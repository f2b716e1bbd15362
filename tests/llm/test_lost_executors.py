"""Check that results are unchanged when shuffle output is lost, as happens on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from larder.llm import queries
from tests.llm.corpus import assert_same_rows


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output as each job starts, and assert that a stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    seen_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stage_ids = (
        stage
        for job in seen_job_ids
        for stage in status_tracker.getJobInfo(job).stageIds
    )
    assert any(
        info and info.currentAttemptId
        for info in map(status_tracker.getStageInfo, stage_ids)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_bytes,
        queries.repeated_passages,
        queries.repeated_lines,
        queries.benchmark_leaks,
        queries.language_scores,
        queries.quality_verdicts,
    ],
)
def test_results_are_unchanged_after_stage_retries(
    spark, text_dir, like_a_cluster, query
):
    expected = [tuple(row) for row in query(spark, text_dir).collect()]
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, text_dir), expected)
