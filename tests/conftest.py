import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tokenpulse.session import build_session

    session = build_session("local[4]", shuffle_partitions=4)
    # Tests run locally, so they get a private checkpoint folder.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tokenpulse-test-"))
    yield session
    session.stop()
