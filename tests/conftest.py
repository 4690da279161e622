import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session(
        "tessera-tests", master="local[4]", shuffle_partitions=4,
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
