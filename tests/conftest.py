import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def build_session() -> SparkSession:
    work = tempfile.mkdtemp(prefix="creditcast-test-")
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("creditcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def spark():
    session = build_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")
