import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tidelog.session import build_session
    ckpt = tempfile.mkdtemp(prefix="tidelog-test-ckpt-")
    s = build_session("local[4]", app_name="tidelog-tests", shuffle_partitions=4,
                      extra={"spark.ui.enabled": "false", "spark.checkpoint.dir": ckpt,
                             "spark.sql.streaming.stopActiveRunOnRestart": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")
