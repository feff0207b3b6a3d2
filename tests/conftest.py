"""Shared fixtures: a session-scoped SparkSession and input table directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagweave.operators import adjacency, joins, related
from tagweave.operators.mining import stretches
from tagweave.session import build_session
from tagweave.sources import scratch
from tests import made_up_tables
from tests.support import THREADS


class TableFolders(dict):
    def __missing__(self, name):
        pytest.skip(f"set TEST_DATA_DIR to run this test on the {name} tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional-hour UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_folders(tmp_path_factory):
    """Return directories of sample, edge-case (nulls, duplicates, unusual text) and empty tables."""
    folders = TableFolders(
        awkward=made_up_tables.write(
            made_up_tables.make_skewed_tables(), tmp_path_factory.mktemp("odd")
        ),
        empty=made_up_tables.write({}, tmp_path_factory.mktemp("empty")),
    )
    if "TEST_DATA_DIR" in os.environ:
        folders["sample"] = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folders


@pytest.fixture(scope="session")
def query_runs(request, spark, table_folders):
    """Return a completed future for each ``(query, tables)`` pair used by the selected tests.

    Queries run concurrently because Spark planning dominates their runtime on small tables.
    """
    run_keys = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "result" in item.fixturenames
        and item.callspec.params["tables"] in table_folders
    ]

    def run_query(query, tables):
        return query(spark.newSession(), table_folders[tables]).toArrow()

    with ThreadPoolExecutor(THREADS) as pool:
        return {
            key: pool.submit(run_query, *key)
            for key in dict.fromkeys(reversed(run_keys))
        }


@pytest.fixture
def result(data_dir, query_runs, query, tables):
    """Return the result of running ``query`` on ``tables`` as an Arrow table."""
    return query_runs[query, tables].result()


@pytest.fixture
def data_dir(table_folders, tables):
    return table_folders[tables]


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Force the large-input code paths: disable broadcasts, trigger salting and use tiny tasks."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 3)
    monkeypatch.setattr(related, "WIDE_POST_TAGS", 4)
    monkeypatch.setattr(adjacency, "RESCAN_EDGES", 0)
    monkeypatch.setattr(stretches, "TASK_LOAD", 150)
