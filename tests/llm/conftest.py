import os
import tempfile

import pytest

from keyedflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
