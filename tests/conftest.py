"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext, suppress

import pytest

from frostline.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables

JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn512m {JVM_JIT_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("frostline tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory with one month of sample data for a small fleet."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def side_by_side(request, spark):
    """Run all selected cases of a parametrized test concurrently, each in its own Spark session.

    A single small job leaves most cores idle. A test passes its own request and a callback that
    takes a session, a new temporary directory and the test parameters. String parameters ending in
    `_dir` are resolved as fixtures.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    tmp_path_factory = request.getfixturevalue("tmp_path_factory")

    def resolve_param(value):
        is_dir_fixture = isinstance(value, str) and value.endswith("_dir")
        return request.getfixturevalue(value) if is_dir_fixture else value

    def run(test_request, check):
        node = test_request.node
        for item in [node, *request.session.items]:
            if item.function is node.function and item not in futures:
                with (
                    suppress(pytest.skip.Exception)
                    if item is not node
                    else nullcontext()
                ):
                    params = {
                        name: resolve_param(value)
                        for name, value in item.callspec.params.items()
                    }
                    case_dir = tmp_path_factory.mktemp("case")
                    futures[item] = pool.submit(
                        check, spark.newSession(), case_dir, **params
                    )
        futures[node].result()

    yield run
    pool.shutdown(cancel_futures=True)
