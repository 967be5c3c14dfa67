import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from panelflow.plans.store import StarStore


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_dir(), name)


def odd_dir() -> str:
    # The small copy with nulls, repeated rows and repeated keys sits beside the scale folders.
    return os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def new_store(spark):
    """Makes stores with empty tables, each in a folder and database of its own."""
    def make() -> StarStore:
        store = StarStore(spark, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/store", database=f"t_{uuid.uuid4().hex[:8]}")
        store.create_tables()
        return store

    return make
