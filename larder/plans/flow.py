"""End-to-end pipeline: source CSV files to raw table, mart, clusters and result table.

Stages exchange data only through directories and tables, so rerunning resumes an interrupted run.
Complete outputs are reused, partial ones are overwritten, and upserts are idempotent.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from larder.learning.centres import Centres
from larder.operators.missing import ImputationStrategy
from larder.plans.clustering import cluster_mart
from larder.plans.loading import ingest
from larder.plans.mart import build_mart
from larder.schemas import RAW_TABLE, RESULT_TABLE
from larder.sources.workspace import Workspace

log = logging.getLogger(__name__)

# An invalid name, schema or path would fail again on retry. Other errors may be transient.
_NON_RETRYABLE_ERRORS = (AnalysisException, FileExistsError, TypeError, ValueError)


@dataclass(frozen=True)
class Pipeline:
    """The product pipeline, with its dataset names and its imputation and clustering settings."""

    workspace: Workspace
    raw_table: str = "raw_products"
    mart: str = "mart"
    labelled: str = "labelled"
    result_table: str = "product_clusters"
    fill_rule: ImputationStrategy = "mode"
    clusters: int | Centres = 4
    mart_attempts: int = 51
    retry_seconds: float = 5.0

    def run(
        self, source: str | DataFrame | None = None, rebuild: bool = False
    ) -> DataFrame:
        """Ingest ``source`` if given, run the downstream stages and return the result table.

        A complete mart is reused. Pass ``rebuild`` to include newly ingested rows. The result
        table is synced to the labelled rows, so products no longer in the mart are deleted.
        """
        if source is not None:
            ingest(self.workspace, source, self.raw_table, RAW_TABLE)
            if self.workspace.location(self.mart).is_complete() and not rebuild:
                log.warning(
                    "the mart is older than this load; rebuild it to take in new rows"
                )
        self.ensure_mart(rebuild)
        self.ensure_labels()
        return ingest(
            self.workspace, self.labelled, self.result_table, RESULT_TABLE, prune=True
        )

    def ensure_mart(self, rebuild: bool = False) -> None:
        """Build the mart if no complete one exists or ``rebuild`` is set, retrying on failure."""
        if self.workspace.location(self.mart).is_complete() and not rebuild:
            log.info("keeping the complete mart in %s", self.mart)
            return
        _retry(
            lambda: build_mart(
                self.workspace, self.raw_table, self.mart, self.fill_rule
            ),
            self.mart_attempts,
            self.retry_seconds,
        )

    def ensure_labels(self) -> None:
        """Cluster the mart unless complete labels exist for this mart version and ``clusters``."""
        has_centroids = isinstance(self.clusters, Centres)
        inputs = {
            "mart_completed_at": self.workspace.location(self.mart).completed_at(),
            "clusters": self.clusters.to_json() if has_centroids else self.clusters,
        }
        output_dir = self.workspace.location(self.labelled)
        manifest = output_dir / "_inputs.json"
        if output_dir.is_complete() and manifest.find_json() == inputs:
            log.info("keeping the complete labels in %s", self.labelled)
            return
        cluster_mart(self.workspace, self.mart, self.labelled, self.clusters)
        manifest.write_json(inputs)


def _retry(
    stage: Callable[[], object], max_attempts: int, delay_seconds: float
) -> None:
    for attempt in range(1, max_attempts):
        try:
            stage()
            return
        except _NON_RETRYABLE_ERRORS:
            raise
        except Exception as exc:
            log.warning("attempt %d of %d failed: %s", attempt, max_attempts, exc)
            time.sleep(delay_seconds)
    stage()
