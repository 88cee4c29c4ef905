import os

import pytest

from modelherd.session import local_session


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
