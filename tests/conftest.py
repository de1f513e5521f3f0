"""Fixtures for the Spark session, the test datasets and the catalog query results.

A test selects a query and datasets with ``@pytest.mark.query(name, "sf0.01", "awkward")`` and
requests the ``result`` fixture. Each result is computed once. Spark is mostly idle on tables this
small, so the results that the selected tests need are computed concurrently while other tests run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from gaugeline.operators.groups import TASK_ROWS_SETTING
from gaugeline.operators.relational import BROADCAST_BYTES_SETTING
from gaugeline.plans.catalog import QUERIES
from gaugeline.session import SHARED_FOLDER_SETTING, build_session
from gaugeline.settings import Run
from gaugeline.sources.feeds import REPLAY_BATCHES_SETTING
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.compare import to_pandas

CONCURRENT_QUERIES = 4
# Session settings for the edge-case tables: tiny blocks, no broadcast joins, enough micro-batches
# to exercise watermarks, and a time zone with a half-hour offset and daylight saving time.
EDGE_CASE_SETTINGS = {
    TASK_ROWS_SETTING: "97",
    BROADCAST_BYTES_SETTING: "0",
    REPLAY_BATCHES_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
}
DATASET_SETTINGS = {
    "awkward": EDGE_CASE_SETTINGS,
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@dataclass(frozen=True)
class QueryResult:
    """The output of a query and the directory of its input tables."""

    name: str
    data_dir: str
    table: pa.Table

    @property
    def frame(self) -> pd.DataFrame:
        return to_pandas(self.table)


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    marks = metafunc.definition.iter_markers("query")
    cases = [(mark.args[0], dataset) for mark in marks for dataset in mark.args[1:]]
    if cases:
        metafunc.parametrize("result", cases, indirect=True, ids="-".join)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    derby_log = tmp_path_factory.mktemp("database") / "derby.log"
    settings = {
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log}",
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("gaugeline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    data_root = os.environ["TEST_DATA_DIR"]
    recorded_datasets = {
        name: f"{data_root}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return recorded_datasets | {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    query_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    cases = dict.fromkeys(item.callspec.params["result"] for item in query_tests)
    if not cases:
        yield {}
        return
    spark = request.getfixturevalue("spark")
    datasets = request.getfixturevalue("datasets")

    def run_query(name: str, dataset: str) -> QueryResult:
        session = spark.newSession()
        for key, value in DATASET_SETTINGS.get(dataset, {}).items():
            session.conf.set(key, value)
        return QueryResult(
            name, datasets[dataset], QUERIES[name](session, datasets[dataset]).toArrow()
        )

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, results: dict[tuple[str, str], Future]
) -> QueryResult:
    return results[request.param].result()


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    """Return a session with two shuffle partitions whose config a test can safely change."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def run(tmp_path: Path) -> Run:
    """Return run settings that process all available data and resume from the checkpoint on reuse."""
    return Run(str(tmp_path / "checkpoints"), start="earliest", once=True)
