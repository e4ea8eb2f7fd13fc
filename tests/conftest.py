import os

import pytest

from tests import messy_fleet
from tests.helpers import write_table
from wattweave.schemas import TABLE_SCHEMAS
from wattweave.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Deliberately neither UTC nor the fleet's time zone: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn700m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Sample dataset with one month of readings from thirteen sites."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(data_root, tmp_path_factory):
    """Dataset with a few sites that combine every kind of data quality issue."""
    data_dir = tmp_path_factory.mktemp("messy")
    messy_fleet.write(data_dir, os.path.join(data_root, "sf0.001"))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, [])
    return str(data_dir)
