from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tidetally.session import build_session

# Disable partition coalescing and automatic broadcast joins so that plans match those on large data.
_LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The tests run many tiny queries, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tidetally-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in _LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def side_by_side(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable]:
    """Run the cases of a test parametrised by ``name`` concurrently.

    Small Spark queries are dominated by scheduling overhead, so the first case submits the checks for
    all selected cases to a thread pool. Each case then waits for its own result.
    """
    # Pytest creates its base temp directory lazily, which is not thread-safe, so create it up front.
    tmp_path_factory.getbasetemp()
    futures: dict[tuple[Callable, str], Future] = {}

    def run_case(
        case_request: pytest.FixtureRequest, check: Callable[[str], object]
    ) -> None:
        for item in request.session.items:
            if item.function is case_request.function:
                name = item.callspec.params["name"]
                if (case_request.function, name) not in futures:
                    futures[case_request.function, name] = pool.submit(check, name)
        futures[
            case_request.function, case_request.node.callspec.params["name"]
        ].result()

    pool = ThreadPoolExecutor(max_workers=6)
    yield run_case
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
