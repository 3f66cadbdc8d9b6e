import os
import tempfile

import pytest

from termwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="termwise-tests-")
    session = local_session(
        cores=8, shuffle_partitions=8, app="termwise-tests", extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"}
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
