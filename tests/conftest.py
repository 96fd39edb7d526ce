import os
import tempfile

import pytest

from hostalerts.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stopTimeout": "30s",
    }
    session = build_session("hostalerts-tests", master="local[8]", conf=conf)
    # Jobs cut lineage into the folder named by spark.checkpoint.dir; tests
    # provide a private one when the environment names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="hostalerts-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small tables with nulls, repeated rows and repeated keys."""
    inside = os.path.join(data_root(), "odd")
    beside = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return inside if os.path.isdir(inside) else beside
