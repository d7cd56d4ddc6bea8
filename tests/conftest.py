import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from enrichflow.session import DEFAULT_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine; a fresh local folder is the shared folder here.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="enrichflow-test-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="enrichflow-run-")
