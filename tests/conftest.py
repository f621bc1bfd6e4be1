"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from aidlens.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run each plan only once, so the optimising JIT compiler would just compete with them for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("aidlens-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the synthetic edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def executed_plans(spark):
    """Return a function that runs a job and captures all final physical plans, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    def capture_plans(job):
        spark.range(1).collect()
        baseline_id = list_executions().last().executionId()
        job().write.format("noop").mode("overwrite").save()
        executions = [
            status_store.execution(i)
            for i in range(baseline_id + 1, list_executions().last().executionId() + 1)
        ]
        return "\n".join(
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        )

    return capture_plans
