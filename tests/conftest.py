import os

import pytest

from brisa.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "brisa-tests", 8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(spark):
    from brisa.session import new_run_dir

    return new_run_dir(spark, "test")
