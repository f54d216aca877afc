"""Shared fixtures: one local Spark session, the table folders, a DuckDB view set."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from panelspark.session import build_session, use_checkpoint_dir_if_unset

TABLES = ("clubs", "raters", "library_exports", "meetings", "overlay_ratings", "export_text")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "panelspark-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="panelspark-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="panelspark-run-")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
