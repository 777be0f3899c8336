import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from failcast.session import build_session

    extra = {"spark.driver.memory": "6g"}
    spark = build_session("local[4]", app_name="failcast-tests", shuffle_partitions=8, extra=extra)
    if not (spark.sparkContext.getCheckpointDir()
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="failcast-test-"))
    yield spark


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
