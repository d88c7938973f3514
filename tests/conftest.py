"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from trackrecord.session import build_session

# On inputs this small, the optimising JIT compiler costs more time than it saves.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            # Use a large, fractional-hour UTC offset to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def folders(awkward_dir: str, data_root: Path) -> dict[str, str]:
    """Map the dataset names used by ``parametrize_datasets`` to their directories."""
    return {"awkward": awkward_dir, "sample": str(data_root / "sf0.01")}


@pytest.fixture(scope="module")
def overlapping(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[dict]:
    """Run a module's tests concurrently, because a small Spark job leaves most cores idle.

    Tests may use parametrized arguments, ``tmp_path``, and fixtures of module scope or wider. A test that uses
    ``monkeypatch`` or ``capsys`` waits until the concurrent tests have finished.
    """

    def resolve_argument(item: pytest.Function, name: str):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        item: pool.submit(
            item.function,
            **{
                name: resolve_argument(item, name)
                for name in signature(item.function).parameters
            }
        )
        for item in items
        if {"monkeypatch", "capsys"}.isdisjoint(item.fixturenames)
    }
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test already submitted by ``overlapping`` instead of running it again."""
    futures = pyfuncitem.funcargs.get("overlapping", {})
    if pyfuncitem not in futures:
        wait(futures.values())
        return None
    futures[pyfuncitem].result()
    return True
