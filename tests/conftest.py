from __future__ import annotations

import os
import tempfile

import pytest

from tagtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tagtally-tests-", dir="/tmp")
    session = build_session(
        app_name="tagtally-tests",
        master="local[4]",
        shuffle_partitions=8,
        checkpoint_dir=f"{work}/shared",
        extra_conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="tagtally-t-", dir="/tmp")


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def lines_df(spark, lines, path="/in/part-0.xml"):
    """Dump lines as the ingest table stores them, one file, offsets rising."""
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line))
        offset += len((line or "").encode()) + 1
    return spark.createDataFrame(rows, "path STRING, byte_offset BIGINT, line STRING")


def count_lines_df(spark, lines, path="/counts/part-r-00000"):
    rows = [(path, i * 100, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path STRING, byte_offset BIGINT, line STRING")


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())
