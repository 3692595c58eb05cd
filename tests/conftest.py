"""Shared fixtures: one local session for the whole run, the data folder
from TEST_DATA_DIR, and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater import build_session

TABLES = ["text_lines", "word_lines", "number_lines", "timed_lines", "ticks", "rule_rows",
          "persons", "person_cities", "person_ages", "keyed_values"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidewater-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck():
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


def duck_views(con, data_dir):
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
