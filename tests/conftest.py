"""Shared test fixtures."""

import json
import os
from pathlib import Path

import pytest

from modelyard.flowers import FLOWERS
from modelyard.plans.workspace import Workspace
from modelyard.runtime import local_table, parse_schema
from modelyard.session import get_session
from modelyard.tracking.runs import start_run
from tests.examples import MODEL


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from tuples, repartitioned to exercise the merging of partial results."""

    def create_df(ddl: str, rows, n_partitions: int = 3):
        records = (dict(zip(parse_schema(ddl).names, row, strict=True)) for row in rows)
        return local_table(spark, records, ddl).repartition(n_partitions)

    return create_df


@pytest.fixture(scope="session")
def lines(frame):
    """Build a DataFrame with ``line_id`` and ``line`` columns."""
    return lambda texts: frame("line_id bigint, line string", enumerate(texts))


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Run a job and return its per-task metrics from the Spark event log."""

    def collect_metrics(job, *args) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        context = spark._jsc.sc()
        conf = context.getConf()
        for name in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{name}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            job(*args)
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_bytes().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


@pytest.fixture
def peak_task_memory(task_metrics):
    """Run a job and return the highest peak execution memory of any task, in bytes."""
    return lambda *args: max(
        task["Peak Execution Memory"] for task in task_metrics(*args)
    )


@pytest.fixture
def rows_read(task_metrics):
    """Run a job and return the total number of input records read by its tasks."""
    return lambda *args: sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics(*args)
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"), FLOWERS)


@pytest.fixture
def save(workspace):
    """Save a model under a new run in the workspace and return the run ID."""

    def save_model(model=MODEL) -> str:
        with start_run(
            workspace.runs, "saved", {"degree": model.features.degree}
        ) as run:
            run.save_scoring_model(model)
        return run.run_id

    return save_model
