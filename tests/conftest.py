import os
import tempfile

import pytest

from strata.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("strata-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir() and \
            not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="strata-out-")
