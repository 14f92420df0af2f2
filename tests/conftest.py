import os
import tempfile

import pytest

from mixmodel.session import build_session

TABLES = ("order_lines", "nps_sheet", "media_sheet", "product_sheet", "sale_days")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="mixmodel-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="mixmodel-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {request.param}")
    return path


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
