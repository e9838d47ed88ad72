import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexiframe-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="lexiframe-test-")


@pytest.fixture()
def make_lines(spark):
    """Landed-line rows from plain strings, one file, offsets by UTF-8 length."""

    from lexiframe.sources.lines import LINES_SCHEMA

    def build(lines, file_name="plot_summaries/dt=2026-01-01/part-0.txt"):
        rows, offset = [], 0
        loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
        for line in lines:
            rows.append((file_name, offset, line, loaded))
            offset += len(line.encode("utf-8")) + 1
        return spark.createDataFrame(rows, LINES_SCHEMA)

    return build
