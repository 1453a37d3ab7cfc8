import os
import tempfile

import pytest

from rentlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="rentlens-tests", shuffle_partitions=4, extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
