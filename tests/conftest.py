import os
import tempfile

import pytest

from trestle.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="trestle-tests-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=work)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_tables(tmp_path):
    """A folder for tables a test builds itself."""
    return str(tmp_path)
