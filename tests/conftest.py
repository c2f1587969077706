import os
import tempfile

import pytest

from touchline.session import get_spark

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = get_spark(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ckpt-"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="wh-"),
    })
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_DIR}/odd"
