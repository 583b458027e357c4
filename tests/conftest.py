import os

import pytest

from reelmart.sinks.warehouse import Warehouse
from tests.helpers import simulate_large_tables, start_session, write_catalogue
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_catalogue(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture
def catalogue(tmp_path):
    """Return a factory that writes a catalogue from the given rows and returns its folder."""
    return lambda **tables: write_catalogue(tmp_path / "data", **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large(spark):
    """Force a test to use the code paths for large, skewed tables."""
    with simulate_large_tables(spark):
        yield
