import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mailsieve import catalogue
from mailsieve.operators.lookup import BROADCAST_CONFIG_KEY
from mailsieve.sources.folders import Folder
from tests.support import awkward
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")

# Query planning and code generation dominate test runtime. These settings do not affect query plans.
TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("mailsieve-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def nothing_fits_in_a_broadcast(spark):
    """Disable broadcast joins to force the join strategies used on large datasets."""
    overrides = {
        BROADCAST_CONFIG_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def partitions_stay_apart(spark):
    """Disable AQE partition coalescing, which would merge small test partitions and hide the key distribution."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def finished_runs() -> dict:
    return {}


@pytest.fixture
def result_of(spark, request, finished_runs):
    """Return a function that runs a job and caches its result for the session.

    Small jobs leave most cores idle, so all selected cases of a test run concurrently.
    """
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def run_job(name: str, data_dir: str):
        result_df = catalogue.discover_jobs()[name](spark, data_dir)
        return result_df.toArrow(), result_df.schema

    def get_result(name: str, data_dir: str):
        futures = finished_runs.setdefault(
            (data_dir, spark.conf.get(BROADCAST_CONFIG_KEY, None)), {}
        )
        with ThreadPoolExecutor(4) as pool:
            for job_name in dict.fromkeys(
                case.callspec.params["name"] for case in cases
            ):
                futures[job_name] = futures.get(job_name) or pool.submit(
                    run_job, job_name, data_dir
                )
        return spark.createDataFrame(*futures[name].result())

    return get_result
