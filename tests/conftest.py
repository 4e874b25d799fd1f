import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelgrade.session import SESSION_SETTINGS
from panelgrade.sources.model_catalog import CATALOG_TABLES
from tests import learnable_tables, odd_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.maxMetadataStringLength", "10000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A large UTC offset exposes any use of the session time zone on naive timestamps.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_generated_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir():
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd tables")
    for name, rows in odd_tables.build().items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("learnable")
    for name, rows in learnable_tables.build_tables().items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with a populated model catalog and all other tables empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name, rows in odd_tables.build().items():
        write_table(folder, name, rows if name in CATALOG_TABLES else [])
    return str(folder)
