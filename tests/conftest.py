"""Shared fixtures: one local Spark session, data folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("stationwx-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationwx-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="stationwx-test-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("observations", "station_lines", "places", "reading_feed"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, NULLs ordered first."""
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is not None, str(type(x)), x) for x in r))


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = spark_df.select(*(columns or spark_df.columns)).collect()
    assert len(got) == len(duck_rows), (len(got), len(duck_rows))
    assert rows_of(got) == rows_of(duck_rows)
