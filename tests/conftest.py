import os
import tempfile

import pytest

from tweetlab.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tweetlab-tests-")
    session = local_session("tweetlab-tests", cores="4", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": work})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
