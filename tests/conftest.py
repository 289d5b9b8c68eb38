from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from logsieve.session import build_session
from logsieve.sources.store import Store
from tests.awkward import EdgeCaseTables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with a half-hour offset and DST to catch code that assumes UTC.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("logsieve-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(tmp_path) -> Store:
    return Store(str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["given", "awkward"])
def any_dir(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")
