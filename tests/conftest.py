import os

import pytest

from cinestat.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # The work folder comes from spark.checkpoint.dir when the installation sets
    # it; cinestat.session.checkpoint_root makes a local one otherwise.
    session = build_session("local[*]", "cinestat-tests", 8, {"spark.driver.memory": "6g"})
    yield session
    session.stop()
