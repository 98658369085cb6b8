import os

import pytest

from shopflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shopflow-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def sf_small(request):
    """The smallest scale, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)
