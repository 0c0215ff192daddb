import os
from pathlib import Path

import pytest

from regionlens.context import local_session

TABLES = ["web_events", "tv_region_map", "households", "stores", "flights"]


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = local_session("regionlens-tests", "*", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(data_dir: str, lookup_dir: str | None = None):
    import duckdb

    con = duckdb.connect()
    for table in TABLES:
        source = lookup_dir if (lookup_dir and table == "tv_region_map") else data_dir
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{source}/{table}.parquet'")
    return con
