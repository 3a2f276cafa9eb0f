import os
import tempfile

import duckdb
import pytest

from bazaarflow.session import build_session

TABLES = (
    "shoppers sellers categories products shop_orders order_lines payments "
    "shipments carts cart_lines reviews order_requests"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bazaarflow-test-")
    session = build_session(
        master="local[8]",
        app_name="bazaarflow-tests",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.driver.memory": "8g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


def duck_for(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
