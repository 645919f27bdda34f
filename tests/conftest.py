import os
import tempfile
import time

# Collected timestamps are rendered in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from changeflow.session import build_session
from changeflow.sources.schemas import TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="changeflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark):
    """Write small hand-built tables into a fresh folder and return the folder."""

    def make(**rows_by_table):
        folder = tempfile.mkdtemp(prefix="changeflow-test-")
        for name, schema in TABLES.items():
            rows = rows_by_table.get(name, [])
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    return make
