import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tidewatch.session import build_session
    s = build_session("local[4]", "tidewatch-tests", shuffle_partitions=4)
    yield s
    s.stop()
