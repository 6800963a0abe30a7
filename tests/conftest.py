import os
import tempfile

import pytest

from storelens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "storelens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "storelens.output.dir": f"{work}/out",
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.sql.ansi.enabled": "true",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
