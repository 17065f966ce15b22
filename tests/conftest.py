"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from retailcast import catalog
from retailcast.sources.tables import STORE_CODES_SETTING
from tests import awkward_tables
from tests.support import table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("retailcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose any dependence on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def restores_store_codes(spark):
    """Unset the store codes config on teardown so it does not leak into later tests."""
    yield
    spark.conf.unset(STORE_CODES_SETTING)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the sample dataset: three years of sales for 20 stores."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a small dataset with nulls, duplicates, gaps, ties and degenerate store series."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def forty_days_dir(tmp_path_factory):
    """Create a dataset with one store, one product and too little history to train on."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("forty_days"), awkward_tables.forty_days()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a dataset in which every table is empty."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def started_queries(spark, request):
    """Start the selected tests' queries concurrently; yield futures keyed by ``(folder, name)``."""
    queries = catalog.discover_queries()
    cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    paths = {folder: request.getfixturevalue(folder) for folder, _ in cases}

    def run_query(folder, name):
        return table(queries[name](spark, paths[folder]))

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, folder, name):
    """Return the result of query ``name`` on the dataset from the fixture named by ``folder``."""
    return started_queries[folder, name].result()
