import os

import pytest

from tallyhouse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyhouse-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def source_folder(data_root):
    """Path of a test folder below TEST_DATA_DIR; skips when it is absent."""
    def resolve(name: str) -> str:
        path = f"{data_root}/{name}"
        if not os.path.exists(f"{path}/pos_checks.parquet"):
            pytest.skip(f"no tables in {path}")
        return path
    return resolve
