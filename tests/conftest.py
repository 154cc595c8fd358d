import os
import tempfile

import pytest

from syncweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="syncweave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="syncweave-case-")
