import os

import pytest

from trialcart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="trialcart-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
