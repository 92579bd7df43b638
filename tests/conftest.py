import os

import pytest

from crashlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, memory="4g")


@pytest.fixture(scope="session")
def data_root() -> str:
    # Folder holding sf0.001, sf0.01 and sf0.1; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
