from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from lotwatch.scaling.sizes import ROWS_PER_TASK_CONF
from lotwatch.session import build_session
from tests import odd_market
from tests.compare import Result

# Force terabyte-scale query plans on a few hundred rows: broadcast joins are disabled, any
# repeated key is treated as skewed, and sorted groups are split into multiple blocks.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_TASK_CONF: "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so the JVM's optimising JIT only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("lotwatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # PySpark starts this lazily on the first foreachBatch, so concurrent streams would race.
    ensure_callback_server_started(session.sparkContext._gateway)
    return session


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with configured(spark, AT_SCALE_SETTINGS):
        yield


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_market.write(
        tmp_path_factory.mktemp("odd"), odd_market.generate_market_data(seed=7)
    )


@pytest.fixture(scope="module", params=["sample", "odd at scale"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Provide sample data with default settings, then edge-case data with large-scale plans."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
    else:
        with configured(spark, AT_SCALE_SETTINGS):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture(scope="module")
def started(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict]:
    """Submit the ``query`` of each selected test in the module to a thread pool.

    On tables this small, runtime is dominated by query planning, which uses only one core.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    queries = dict.fromkeys(
        t.callspec.params["query"] for t in tests if "result" in t.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda q: Result.of(q(spark, data_dir)), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started: dict, query) -> Result:
    return started[query].result()
