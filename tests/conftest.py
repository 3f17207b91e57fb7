"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from loanloom.operators.skew import ROWS_PER_SALT_SETTING
from loanloom.runtime.session import session_settings
from loanloom.runtime.workspace import discard_working_folders
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables

TASK_ATTEMPTS = 2
# Tests run many short queries, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master(f"local[*,{TASK_ATTEMPTS}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    discard_working_folders(session)
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small data: shuffle joins, salting and many partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_SALT_SETTING: "4",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def stage_widths(spark: SparkSession) -> Iterator[Callable[[], list[int]]]:
    """Yield a function that returns the task count of each stage the test has run so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_stage_task_counts() -> list[int]:
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return [stage.numTasks for stage in stages if stage]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_stage_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
