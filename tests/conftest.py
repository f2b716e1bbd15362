import pytest

from larder.operators.lookup import BROADCAST_BUDGET_KEY
from larder.runtime import build_session, create_local_dataframe, session_settings
from larder.sources.workspace import Workspace
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so per-job setup dominates the runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("larder-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path), Workspace.scratch(spark).namespace)


@pytest.fixture
def like_a_cluster(spark):
    """Force large-table plans on small data: no partition coalescing and minimal broadcasting."""
    settings = {
        BROADCAST_BUDGET_KEY: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset with no products; only the initial centroids table has rows."""
    centres = generate_edge_case_tables()["start_centroids"]
    return write_tables(tmp_path_factory.mktemp("empty"), {"start_centroids": centres})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
