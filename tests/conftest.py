import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from scigraph.session import build_session

    scratch = tempfile.mkdtemp(prefix="scigraph-tests-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    from compare import data_root
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from compare import data_root
    root = data_root("sf0.001")
    return os.path.join(os.path.dirname(root), "odd")
