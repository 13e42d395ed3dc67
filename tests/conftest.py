"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from staylens.session import build_session

RAW_TABLES = (
    "icustays", "patients", "admissions", "d_items", "chartevents", "labevents",
    "inputevents", "outputevents", "procedureevents", "prescriptions", "radiology",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the raw tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="staylens-tests-")
    session = build_session(
        master="local[4]", app_name="staylens-tests", shuffle_partitions=4, checkpoint_dir=folder
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


def duckdb_frame(root: str, sql: str, tables=RAW_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if type(value) is datetime.date:
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_normal(v, digits) for v in value)
    return value


def normalised_rows(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    frame = frame.astype(object).where(pd.notna(frame), None)
    rows = [tuple(_normal(v, digits) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Multiset equality of a Spark result and a pandas frame, columns by position."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    left, right = normalised_rows(got, digits), normalised_rows(expected, digits)
    assert len(left) == len(right), (len(left), len(right))
    assert left == right
