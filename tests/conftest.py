import os
import tempfile

import pytest

from tierflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tierflow-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tierflow-t-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
