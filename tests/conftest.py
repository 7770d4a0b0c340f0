"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from stargauge.operators import lookup, tiles
from stargauge.runtime.session import build_session
from stargauge.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.tables import GROWING_TABLES, generate_edge_case_tables, write_tables


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data '{name}'.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Path to a dataset with a few hundred reviews and full-size stored models."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_data():
    """Path to a dataset with a few thousand reviews, enough to fit meaningful models."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def reviewless_data(tmp_path_factory):
    tables = generate_edge_case_tables() | dict.fromkeys(GROWING_TABLES, [])
    return write_tables(tmp_path_factory.mktemp("reviewless"), tables)


@pytest.fixture
def nothing_fits_broadcast(spark, monkeypatch):
    """Force small tables through the code paths for tables that are too large to broadcast."""
    monkeypatch.setattr(lookup, "MAX_HOT_WORDS", 15)
    monkeypatch.setattr(tiles, "TILE_ROWS", 3)
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
