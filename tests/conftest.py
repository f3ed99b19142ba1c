import os
import tempfile

import pytest

from lakeloom.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeloom-test-")
    session = build_session(
        "lakeloom-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    alt = os.path.join(DATA_ROOT, "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd data set next to the test data")
