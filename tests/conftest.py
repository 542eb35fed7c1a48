import os

import pytest

from oracle import DATA_ROOT
from tidemill.session import build_session


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        extra_conf={"spark.ui.enabled": "false", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return data_dir("0.01")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("0.001")
