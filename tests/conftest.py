import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tillsight.session import local_session

    shared = str(tmp_path_factory.mktemp("shared"))
    s = local_session(cores=4, shuffle_partitions=4, app="tillsight-tests", conf={"spark.checkpoint.dir": shared})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(shared + "/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return scale_dir("sf0.001")
