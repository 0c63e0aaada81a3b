import os
import tempfile
from pathlib import Path

import pytest

from pagewright.session import get_session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pagewright-tests-")
    session = get_session("local[4]", shuffle_partitions=4,
                          extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_dir() / "odd"
    if not path.is_dir():
        pytest.skip("no odd tables (nulls, repeated rows and keys) beside the scale folders")
    return str(path)
